"""Size-checked broadcasting of small, derived tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Derived lookup tables up to this many rows are broadcast to every task.
BROADCAST_MAX_ROWS = 200_000


def broadcast_if_small(table: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Materialise ``table`` once and mark it for broadcast when its row count allows.

    The table is computed a single time (one job that also counts it). Above
    ``max_rows`` it is returned unmarked and Spark shuffles both sides of the join instead.
    """
    from sluice.functions.quantiles import materialize
    table, rows = materialize(table)
    if rows <= max_rows:
        return F.broadcast(table)
    return table


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over the cluster when it has fewer partitions than cores.

    Row-wise heavy work (JSON splitting, validation) on a table stored as a few large
    files would otherwise run in a few tasks; tables already split finer are untouched.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
