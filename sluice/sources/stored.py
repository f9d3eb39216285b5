"""Intermediate tables written once to shared storage and read back.

Writing a derived table as Parquet under the session's shared checkpoint folder computes
it exactly once (an eager checkpoint computes its input twice, and the in-memory cache
can serve stale rows to a later read of the same path), cuts its lineage, and keeps it
safe when executors are lost. Every table gets a folder of its own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from sluice.session import shared_path


def store(df: DataFrame, name: str = "table") -> DataFrame:
    """Write ``df`` to a new folder in shared storage and return the stored table."""
    spark = df.sparkSession
    path = shared_path(spark, "sluice-tables", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def store_counted(df: DataFrame, name: str = "table") -> tuple[DataFrame, int]:
    """:func:`store`, and the stored row count (read from Parquet metadata)."""
    stored = store(df, name)
    return stored, stored.count()
