"""Visits kept current while access-log lines arrive, late ones included.

A visit is closed once no line still to come can belong to it: lines that arrive more than
``max_delay_hours`` after their own time are set aside. Each micro-batch joins its lines to the
visits left open by the batch before and writes the result as ``visits/batch_id=<n>``, split into
closed visits, which are never read by a later batch, and open ones. A repeated batch starts from
the same open visits and rewrites the same folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sluice.plans.visits import VISITOR, daily_spans, join_spans, line_time
from sluice.streaming.published import latest_batch_path

VISIT_SCHEMA = ("ip string, user_agent string, started_at timestamp_ntz, ended_at timestamp_ntz, requests bigint, "
                "errors bigint, closed boolean")


def hours(number: float):
    return F.make_dt_interval(secs=F.lit(number * 3600).cast("decimal(18,6)"))


def start_visits(spark: SparkSession, landing_dir: str, schema: T.StructType, work_dir: str, *,
                 gap_minutes: int = 30, max_delay_hours: int = 48, files_per_batch: int | None = None,
                 processing_time: str | None = None) -> StreamingQuery:
    """Start grouping the lines of Parquet log files, which arrive in ``landing_dir`` by received_at."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)

    def update(batch: DataFrame, batch_id: int) -> None:
        lines = batch.withColumn("started_at", line_time())
        late = F.col("received_at") > F.col("started_at") + hours(max_delay_hours)
        lines.where(late).select(*batch.columns).write.mode("overwrite").parquet(f"{work_dir}/late/batch_id={batch_id}")
        received = batch.select(F.max("received_at").cast("timestamp_ntz").alias("received_at"))
        before = latest_batch_path(spark, f"{work_dir}/received", batch_id)
        if before:
            received = received.unionByName(spark.read.parquet(before)).agg(F.max("received_at").alias("received_at"))
        received.write.mode("overwrite").parquet(f"{work_dir}/received/batch_id={batch_id}")
        newest = spark.read.parquet(f"{work_dir}/received/batch_id={batch_id}").select(
            F.col("received_at").cast("string")).first()[0]
        spans = daily_spans(lines.where("started_at IS NOT NULL").where(~late), gap_minutes)
        visits = join_spans(spans.unionByName(open_visits(spark, work_dir, batch_id)), VISITOR, gap_minutes * 60)
        over = F.col("ended_at") + hours(max_delay_hours + gap_minutes / 60) < F.lit(newest).cast("timestamp_ntz")
        (visits.withColumn("closed", F.coalesce(over, F.lit(False))).write.mode("overwrite").partitionBy("closed")
         .parquet(f"{work_dir}/visits/batch_id={batch_id}"))

    writer = (reader.parquet(landing_dir).writeStream.foreachBatch(update)
              .option("checkpointLocation", f"{work_dir}/checkpoint"))
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def open_visits(spark: SparkSession, work_dir: str, before: int | None = None) -> DataFrame:
    """Visits that may still grow, after the last batch or after the last one below ``before``."""
    last = latest_batch_path(spark, f"{work_dir}/visits", before)
    visits = spark.read.schema(VISIT_SCHEMA).parquet(last) if last else spark.createDataFrame([], VISIT_SCHEMA)
    return visits.where("NOT closed").drop("closed")


def closed_visits(spark: SparkSession, work_dir: str) -> DataFrame:
    """All visits that no further line can change, each published once."""
    if latest_batch_path(spark, f"{work_dir}/visits") is None:
        return spark.createDataFrame([], VISIT_SCHEMA).drop("closed")
    return spark.read.schema(VISIT_SCHEMA).parquet(f"{work_dir}/visits").where("closed").drop("closed", "batch_id")


def read_visits(spark: SparkSession, work_dir: str) -> DataFrame:
    return (closed_visits(spark, work_dir).withColumn("closed", F.lit(True))
            .unionByName(open_visits(spark, work_dir).withColumn("closed", F.lit(False))))
