"""A stored table with one current row per key, kept up to date while deliveries arrive.

Each micro-batch stores its own newest rows as ``changes/batch_id=<n>``; every few batches the
changes are merged into a new ``merged/batch_id=<n>``. The current rows are the newest of the last
merged table and the changes behind it. Choosing the newest row gives the same result in any order
and however often a row arrives, so a repeated batch or a restart changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sluice.operators.latest import latest_rows
from sluice.streaming.published import latest_batch_path


def start_current_rows(spark: SparkSession, landing_dir: str, schema: T.StructType, work_dir: str, key: str,
                       time: str, *, files_per_batch: int | None = None, merge_every: int = 10,
                       processing_time: str | None = None) -> StreamingQuery:
    """Start keeping the latest row (by ``time``) of each ``key`` in Parquet files of ``landing_dir``."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)

    def update(batch: DataFrame, batch_id: int) -> None:
        latest_rows(batch, key, time).write.mode("overwrite").parquet(f"{work_dir}/changes/batch_id={batch_id}")
        if batch_id % merge_every == merge_every - 1:
            current = read_current_rows(spark, work_dir, schema, key, time, before=batch_id)
            changes = spark.read.schema(schema).parquet(f"{work_dir}/changes/batch_id={batch_id}")
            (latest_rows(current.unionByName(changes), key, time)
             .write.mode("overwrite").parquet(f"{work_dir}/merged/batch_id={batch_id}"))

    writer = (reader.parquet(landing_dir).writeStream.foreachBatch(update)
              .option("checkpointLocation", f"{work_dir}/checkpoint"))
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def read_current_rows(spark: SparkSession, work_dir: str, schema: T.StructType, key: str, time: str,
                      before: int | None = None) -> DataFrame:
    """The current row of each key, or what it was before batch ``before``."""
    merged = latest_batch_path(spark, f"{work_dir}/merged", before)
    after = -1 if merged is None else int(merged.rsplit("=", 1)[1])
    rows = spark.createDataFrame([], schema) if merged is None else spark.read.schema(schema).parquet(merged)
    if latest_batch_path(spark, f"{work_dir}/changes", before):
        with_batch = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
        changes = spark.read.schema(with_batch).parquet(f"{work_dir}/changes").where(F.col("batch_id") > after)
        changes = changes if before is None else changes.where(F.col("batch_id") < before)
        rows = rows.unionByName(changes.select(*rows.columns))
    return latest_rows(rows, key, time)
