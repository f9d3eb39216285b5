"""A lasting ledger of lookups, so that later runs call only keys without a stored success.

Each run writes its outcomes as one folder of the ledger. A run that was stopped has no finished
folder and is repeated as a whole; finished runs are never called again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LEDGER_SCHEMA = "key_id bigint, ok boolean, calls bigint, data string, run_week date"


def is_finished(spark: SparkSession, run_dir: str) -> bool:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{run_dir}/_SUCCESS")
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def record_run(keys: DataFrame, look_up: Callable[[DataFrame], DataFrame], earlier: DataFrame,
               run_dir: str) -> None:
    """Answer ``keys`` (key_id) from ``earlier`` ledger rows, or by ``look_up``, and store the outcomes.

    ``look_up`` takes the keys to call with ``calls_before``, the calls made for each so far, and
    returns key_id, ok, attempts and data.
    """
    known = earlier.groupBy("key_id").agg(F.max("ok").alias("ok"), F.sum("calls").alias("calls_before"),
                                          F.max("data").alias("data"))
    keys = keys.select("key_id").distinct().join(known, "key_id", "left")
    done = F.coalesce("ok", F.lit(False))
    called = look_up(keys.where(~done).select("key_id", F.coalesce("calls_before", F.lit(0)).alias("calls_before")))
    stored = keys.where(done).select("key_id", "ok", F.lit(0).cast("bigint").alias("calls"), "data")
    (called.select("key_id", "ok", F.col("attempts").cast("bigint").alias("calls"), "data").unionByName(stored)
     .write.mode("overwrite").parquet(run_dir))


def collect_weekly(requests: DataFrame, look_up: Callable[[DataFrame], DataFrame], ledger_dir: str) -> DataFrame:
    """Collect ``requests`` (key_id, requested_at) in one run per calendar week, oldest first.

    Returns one row per run and key: ``run_week`` (its Monday), ``key_id``, ``ok`` (succeeded by
    then), ``calls`` made in the run (0 if the ledger had the answer) and ``data``. Called again with
    the same ``ledger_dir``, it goes on after the last finished run.
    """
    spark = requests.sparkSession
    requests = requests.select("key_id", F.trunc("requested_at", "week").alias("run_week"))
    ledger = lambda: spark.read.schema(LEDGER_SCHEMA).parquet(ledger_dir)
    weeks = [row[0] for row in requests.select("run_week").distinct().orderBy("run_week").collect()]
    none = spark.createDataFrame([], LEDGER_SCHEMA)
    for i, week in enumerate(weeks):
        run_dir = f"{ledger_dir}/run_week={week}"
        if not is_finished(spark, run_dir):
            earlier = ledger().where(F.col("run_week") < F.lit(week)) if i else none
            record_run(requests.where(F.col("run_week") == F.lit(week)), look_up, earlier, run_dir)
    return (ledger() if weeks else none).select("run_week", "key_id", "ok", "calls", "data")
