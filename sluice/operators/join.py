"""Keyed lookups against dimension tables, with the audit that guards them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.small import BROADCAST_MAX_ROWS


class JoinAuditError(RuntimeError):
    """A lookup join would duplicate or lose rows."""


def lookup_left_join(df: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Left equi-join on exact key text; every left row appears once when keys are unique.

    The dimension table is counted first (a stored table: the count comes from file
    metadata) and broadcast when small, so the fact table is never shuffled for the
    lookup; a large dimension falls back to a shuffled join.
    """
    right = F.broadcast(dim) if dim.count() <= BROADCAST_MAX_ROWS else dim
    return df.join(right, on=key, how="left")


def duplicate_keys(dim: DataFrame, key: str) -> DataFrame:
    """Key values that occur more than once in ``dim``."""
    return dim.groupBy(key).count().where(F.col("count") > 1).select(key)


def join_audit(left: DataFrame, dim: DataFrame, key: str, value_col: str,
               raise_on_failure: bool = True) -> DataFrame:
    """One row: rows before and after the lookup, repeated dimension keys, unmatched rows."""
    spark = left.sparkSession
    dup = duplicate_keys(dim, key).count()
    before = left.count()
    joined = lookup_left_join(left, dim, key)
    after_row = joined.agg(F.count(F.lit(1)).alias("rows_after"),
                           F.count_if(F.col(value_col).isNull()).alias("unmatched")).first()
    values = (before, after_row["rows_after"], dup, after_row["unmatched"])
    if raise_on_failure and (dup > 0 or values[1] != before):
        raise JoinAuditError(
            f"lookup on {key!r} is not many-to-one or changes the row count: "
            f"rows_before={before}, rows_after={values[1]}, duplicate_keys={dup}")
    schema = T.StructType([T.StructField(n, T.LongType()) for n in
                           ("rows_before", "rows_after", "duplicate_keys", "unmatched")])
    return spark.createDataFrame([values], schema)
