"""Exact, linearly interpolated quantiles that scale past a single task.

Spark's ``percentile`` keeps every distinct value of a group in one in-memory buffer and
``percentile_approx`` is not exact. Here rows are first reduced to ``(group, value, weight)``
counts with a map-side combine, so a hot group is pre-aggregated before any shuffle. The
counts are then ranked:

* when the count table is small, by a running sum over each group's values;
* otherwise the counts are range-partitioned on ``(group, value)``, each partition takes a
  running sum of its own slice, and per-partition totals (at most partitions + groups rows)
  give every slice its offset. No task then holds more than one range partition, however
  large a single group is.

A quantile at probability ``p`` of ``n`` values sits at 0-based position ``p * (n - 1)``;
the two neighbouring order statistics are picked by rank and interpolated. The median of
an even count is the mean of the two middle values.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Count tables up to this many rows are ranked with one running sum per group.
SMALL_COUNT_TABLE_ROWS = 2_000_000


def materialize(df: DataFrame) -> tuple[DataFrame, int]:
    """Compute a derived table once into shared storage; return it and its row count."""
    from sluice.sources.stored import store_counted
    return store_counted(df, "derived")


def null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column | None:
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond


def value_counts(df: DataFrame, value_col: str, group_cols: Sequence[str] = ()) -> DataFrame:
    """``(group..., value, weight)`` over the non-null values of ``value_col``."""
    return (df.where(F.col(value_col).isNotNull())
            .groupBy(*group_cols, F.col(value_col).cast("double").alias("value"))
            .agg(F.count(F.lit(1)).alias("weight")))


def running_total(df: DataFrame, order_col: str, weight_col: str,
                  group_cols: Sequence[str] = (), *, small_rows: int | None = None,
                  partitions: int | None = None, rows_hint: int | None = None) -> DataFrame:
    """Add ``cum_after`` (inclusive running sum of ``weight_col`` in ``order_col`` order
    within each group) and ``n`` (the group's total weight) to every row of ``df``.

    ``order_col`` should be unique within a group (a table of distinct values). The table
    is materialised first (one job), so it is computed once; a caller that derived ``df``
    from an already materialised table of at most ``rows_hint`` rows may pass that bound
    instead. Small tables take one running window per group; large ones are
    range-partitioned so that a single huge group is split across tasks, with
    per-partition totals giving each slice its offset.
    """
    group_cols = list(group_cols)
    spark = df.sparkSession
    if rows_hint is None:
        df, n_rows = materialize(df)
    else:
        n_rows = rows_hint
    limit = SMALL_COUNT_TABLE_ROWS if small_rows is None else small_rows
    if n_rows <= limit:
        by_group = Window.partitionBy(*group_cols)
        running = by_group.orderBy(order_col).rowsBetween(Window.unboundedPreceding,
                                                          Window.currentRow)
        return (df.withColumn("cum_after", F.sum(weight_col).over(running))
                .withColumn("n", F.sum(weight_col).over(by_group)))
    nparts = max(partitions or int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    parts = (df.repartitionByRange(nparts, *group_cols, order_col)
             .withColumn("__pid", F.spark_partition_id()))
    parts, _ = materialize(parts)
    totals = parts.groupBy("__pid", *group_cols).agg(F.sum(weight_col).alias("__pw"))
    before = Window.partitionBy(*group_cols).orderBy("__pid").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = (totals
               .withColumn("__off", F.coalesce(F.sum("__pw").over(before), F.lit(0)))
               .withColumn("n", F.sum("__pw").over(Window.partitionBy(*group_cols)))
               .drop("__pw"))
    slice_running = Window.partitionBy("__pid", *group_cols).orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ranked = parts.withColumn("__cum_in", F.sum(weight_col).over(slice_running))
    cond = null_safe_on(ranked, offsets, ["__pid", *group_cols])
    joined = ranked.join(offsets, cond, "inner")
    keep = [ranked[c] for c in df.columns]
    return joined.select(*keep, (offsets["__off"] + ranked["__cum_in"]).alias("cum_after"),
                         offsets["n"])


def weighted_quantiles(counts: DataFrame, probs: Mapping[str, float],
                       group_cols: Sequence[str] = (), *, small_rows: int | None = None,
                       partitions: int | None = None, rows_hint: int | None = None) -> DataFrame:
    """Exact quantiles from a ``(group..., value, weight)`` table.

    Returns one row per group with ``n`` (the total weight) and one double column per
    entry of ``probs``. The count table is materialised once.
    """
    group_cols = list(group_cols)
    counts = counts.select(*group_cols, "value", "weight")
    ranked = running_total(counts, "value", "weight", group_cols, small_rows=small_rows,
                           partitions=partitions, rows_hint=rows_hint)
    ranked = ranked.withColumn("cum_before", F.col("cum_after") - F.col("weight"))

    picks = []
    for name, p in probs.items():
        pos = F.lit(float(p)) * (F.col("n") - F.lit(1)).cast("double")
        lo = F.floor(pos)
        hi = F.ceil(pos)
        hit_lo = (F.col("cum_before") <= lo) & (lo < F.col("cum_after"))
        hit_hi = (F.col("cum_before") <= hi) & (hi < F.col("cum_after"))
        picks.append(F.max(F.when(hit_lo, F.col("value"))).alias(f"__{name}_lo"))
        picks.append(F.max(F.when(hit_hi, F.col("value"))).alias(f"__{name}_hi"))
        picks.append(F.first(pos - lo).alias(f"__{name}_frac"))
    agg = ranked.groupBy(*group_cols).agg(F.first("n").alias("n"), *picks)
    outs = []
    for name in probs:
        a, b, t = F.col(f"__{name}_lo"), F.col(f"__{name}_hi"), F.col(f"__{name}_frac")
        lerp = (F.when(t == F.lit(0.0), a)
                .when(t == F.lit(0.5), (a + b) / F.lit(2.0))
                .when(t < F.lit(0.5), a + (b - a) * t)
                .otherwise(b - (b - a) * (F.lit(1.0) - t)))
        outs.append(lerp.alias(name))
    return agg.select(*group_cols, F.col("n").cast("bigint").alias("n"), *outs)


def exact_quantiles(df: DataFrame, value_col: str, probs: Mapping[str, float],
                    group_cols: Sequence[str] = (), **kwargs) -> DataFrame:
    """Exact interpolated quantiles of ``value_col`` per group (nulls ignored)."""
    return weighted_quantiles(value_counts(df, value_col, group_cols), probs, group_cols,
                              **kwargs)


def long_values(df: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = (),
                name_col: str = "column_name") -> DataFrame:
    """Stack ``columns`` into ``(group..., column_name, value)`` rows in one pass."""
    entries = F.explode(F.array(*[
        F.struct(F.lit(c).alias(name_col), F.col(c).cast("double").alias("value"))
        for c in columns]))
    return df.select(*group_cols, entries.alias("__e")).select(
        *group_cols, f"__e.{name_col}", "__e.value")


def approx_quantiles(df: DataFrame, value_col: str, probs: Mapping[str, float],
                     group_cols: Sequence[str] = (), accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles: each is an input value within ``n / accuracy`` ranks."""
    names = list(probs)
    arr = F.percentile_approx(F.col(value_col).cast("double"),
                              F.array(*[F.lit(float(probs[k])) for k in names]), accuracy)
    agg = (df.where(F.col(value_col).isNotNull())
           .groupBy(*group_cols)
           .agg(F.count(F.lit(1)).alias("n"), arr.alias("__q")))
    return agg.select(*group_cols, "n", *[F.col("__q")[i].alias(k) for i, k in enumerate(names)])
