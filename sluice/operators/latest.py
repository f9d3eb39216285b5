"""One row per key out of many deliveries of it, and the difference between two such tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_rows(rows: DataFrame, key: str, time: str) -> DataFrame:
    """The row with the latest ``time`` of each ``key``, taken whole.

    Of rows with equal time the last in order of the other columns counts, compared from left to
    right, texts by code point and nulls first. The choice can be repeated on its own results in any
    grouping and order.
    """
    others = [name for name in rows.columns if name not in (key, time)]
    return (rows.groupBy(key).agg(F.max(F.struct(time, *others)).alias("latest"))
            .select(*[key if name == key else f"latest.{name}" for name in rows.columns]))


def changed_buckets(old: DataFrame, new: DataFrame, key: str, columns: Sequence[str], buckets: int) -> DataFrame:
    """The buckets of keys whose rows differ between two tables, by count and checksums."""
    def sums(table: DataFrame, side: str) -> DataFrame:
        # Nulls leave a hash as it is, so their places are hashed too.
        row = F.xxhash64(key, *columns, *[F.col(name).isNull() for name in columns])
        return table.groupBy(F.pmod(F.xxhash64(key), F.lit(buckets)).alias("bucket")).agg(
            F.struct(F.count(F.lit(1)), F.sum(row.cast("decimal(20,0)")), F.bit_xor(row)).alias(side))

    return (sums(old, "old").join(sums(new, "new"), "bucket", "full")
            .where(~F.col("old").eqNullSafe(F.col("new"))).select("bucket"))


def row_changes(old: DataFrame, new: DataFrame, key: str, columns: Sequence[str], buckets: int = 65_536) -> DataFrame:
    """One row per ``key`` that was added, removed or changed from ``old`` to ``new``.

    Both tables hold each key once. Returns the key, ``change``, ``changed_columns`` (empty unless
    changed) and the compared columns of either table as ``old_row`` and ``new_row``. Values are
    compared exactly; null equals only null. Rows are only shuffled where a bucket's checksums differ.
    """
    differing = F.broadcast(changed_buckets(old, new, key, columns, buckets))  # at most ``buckets`` numbers

    def side(table: DataFrame, name: str) -> DataFrame:
        return (table.withColumn("bucket", F.pmod(F.xxhash64(key), F.lit(buckets)))
                .join(differing, "bucket", "left_semi").select(key, F.struct(*columns).alias(name)))

    differs = F.array_compact(F.array(*[
        F.when(~F.col(f"old_row.{name}").eqNullSafe(F.col(f"new_row.{name}")), F.lit(name)) for name in columns]))
    change = (F.when(F.col("old_row").isNull(), "added").when(F.col("new_row").isNull(), "removed")
              .when(F.size(differs) > 0, "changed"))
    return (side(old, "old_row").join(side(new, "new_row"), key, "full").withColumn("change", change)
            .where("change IS NOT NULL")
            .select(key, "change", F.when(F.col("change") == "changed", differs)
                    .otherwise(F.array().cast("array<string>")).alias("changed_columns"), "old_row", "new_row"))
