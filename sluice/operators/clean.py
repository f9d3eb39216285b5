"""Cleaning operators for order rows: type parsing, imputation, outlier capping, amounts.

Every operator is ``DataFrame -> DataFrame`` and keeps one output row per input row.
Statistics (medians, quartile fences) are computed as small tables and joined back, never
collected row by row; group statistics are broadcast only after their size is checked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions.numbers import clip, parse_decimal, round_half_even
from sluice.functions.quantiles import exact_quantiles, long_values
from sluice.functions.small import broadcast_if_small
from sluice.functions.text import MISSING_TOKENS, is_missing, null_tokens

ORDER_NUMBERS = ("quantity", "unit_price", "discount")
# A year of four digits, then month and day of one or two digits, separated by '-'.
ORDER_DATE_TEXT = r"\A([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\z"


def parse_order_date(col):
    """Midnight ``timestamp_ntz`` of a real calendar date written as year-month-day."""
    def part(i):
        return F.regexp_extract(col, ORDER_DATE_TEXT, i).cast("int")
    return F.when(col.rlike(ORDER_DATE_TEXT),
                  F.try_make_timestamp_ntz(part(1), part(2), part(3), F.lit(0), F.lit(0),
                                           F.lit(0)))


def normalize_types(df: DataFrame) -> DataFrame:
    """Typed order rows; text that does not parse becomes NULL and never fails the job."""
    out = df.withColumn("order_date", parse_order_date(F.col("order_date")))
    for c in ORDER_NUMBERS:
        if c in df.columns:
            out = out.withColumn(c, parse_decimal(F.col(c)))
    for c in ("region", "category"):
        if c in df.columns:
            out = out.withColumn(c, null_tokens(F.col(c), MISSING_TOKENS))
    return out


def fill_constant(df: DataFrame, column: str, value: str,
                  tokens: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """Replace a missing text value (NULL or one of ``tokens``) with ``value``."""
    return df.withColumn(column, F.when(is_missing(F.col(column), tokens), F.lit(value))
                         .otherwise(F.col(column)))


def impute_group_median(df: DataFrame, columns: Sequence[str] = ORDER_NUMBERS,
                        group_col: str = "category", fallback: bool = True) -> DataFrame:
    """Fill NULLs with the group median, then (optionally) with the filled column's median.

    The group step uses only rows whose group is not NULL. The fallback median is taken
    over the column after the group step, so filled values take part in it. All medians
    come from one scan (see :func:`cleaning_statistics`).
    """
    columns = list(columns)
    by_group, overall = cleaning_statistics(df, columns=columns, group_col=group_col,
                                            fence_cols=(), date_col=None, fallback=fallback)
    return apply_cleaning(df, by_group, overall, fill_cols=columns, group_col=group_col,
                          fence_cols=(), date_col=None, floor_col=None, region_col=None,
                          fallback=fallback)


def impute_median_timestamp(df: DataFrame, column: str = "order_date") -> DataFrame:
    """Fill NULL times with the median time; two middle values give their midpoint."""
    epoch = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
    micros = df.select(F.expr(f"timestampdiff(MICROSECOND, {epoch}, {column})").alias("m"))
    row = exact_quantiles(micros, "m", {"median": 0.5}).first()
    if row is None or row["median"] is None:
        return df
    median = F.expr(f"timestampadd(MICROSECOND, {int(row['median'])}, {epoch})")
    return df.withColumn(column, F.coalesce(F.col(column), median))


def clean_price(df: DataFrame, column: str = "unit_price", group_col: str = "category") -> DataFrame:
    """Treat prices <= 0 as missing, then fill by group median and overall median."""
    out = df.withColumn(column, F.when(F.col(column) > 0, F.col(column)))
    return impute_group_median(out, [column], group_col, fallback=True)


def iqr_fences(df: DataFrame, columns: Sequence[str], k: float = 1.5,
               approximate: bool = False, accuracy: int = 10_000) -> dict:
    """``{column: (lo, hi)}`` fences from each column's quartiles (one small job)."""
    long = long_values(df, columns)
    probs = {"q1": 0.25, "q3": 0.75}
    if approximate:
        from sluice.functions.quantiles import approx_quantiles
        q = approx_quantiles(long, "value", probs, ["column_name"], accuracy=accuracy)
    else:
        q = exact_quantiles(long, "value", probs, ["column_name"])
    fences = {}
    for r in q.collect():
        if r["q1"] is not None:
            iqr = r["q3"] - r["q1"]
            fences[r["column_name"]] = (r["q1"] - k * iqr, r["q3"] + k * iqr)
    return fences


def winsorize(df: DataFrame, columns: Sequence[str], k: float = 1.5,
              approximate: bool = False) -> DataFrame:
    """Clip each column to ``[Q1 - k*IQR, Q3 + k*IQR]``; every row and every NULL is kept."""
    fences = iqr_fences(df, list(columns), k, approximate=approximate)
    out = df
    for c, (lo, hi) in fences.items():
        out = out.withColumn(c, clip(F.col(c), F.lit(lo), F.lit(hi)))
    return out


def floor_at_zero(df: DataFrame, column: str) -> DataFrame:
    return df.withColumn(column, F.when(F.col(column) < 0, F.lit(0.0)).otherwise(F.col(column)))


def handle_outliers(df: DataFrame) -> DataFrame:
    """Winsorize quantity and unit price together, then floor prices at zero."""
    return floor_at_zero(winsorize(df, ["quantity", "unit_price"]), "unit_price")


def impute_and_cap(df: DataFrame) -> DataFrame:
    """Fill quantity, price and discount as :func:`impute_group_median`, then cap quantity
    and price at the fences of the filled columns and floor prices at zero; one scan for
    all statistics."""
    by_group, overall = cleaning_statistics(df, date_col=None)
    return apply_cleaning(df, by_group, overall, date_col=None, region_col=None)


def remove_outliers(df: DataFrame) -> DataFrame:
    """Outlier handling, then quantity rounded half to even as a whole number."""
    out = handle_outliers(df)
    return out.withColumn("quantity", F.rint(F.col("quantity")).cast("bigint"))


def net_amount(df: DataFrame) -> DataFrame:
    """``amount = rint(quantity * unit_price * (1 - discount))``."""
    amount = F.col("quantity") * F.col("unit_price") * (F.lit(1.0) - F.col("discount"))
    return df.withColumn("amount", round_half_even(amount, 0))


def gross_amount(df: DataFrame) -> DataFrame:
    """``amount = quantity * unit_price`` with no discount and no rounding."""
    return df.withColumn("amount", F.col("quantity") * F.col("unit_price"))


# ---- the whole recipe's statistics from one scan ---------------------------------------

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _recount(rows: DataFrame, keys) -> DataFrame:
    return rows.groupBy(*keys, "value").agg(F.sum("weight").alias("weight"))


def cleaning_statistics(typed: DataFrame, columns=ORDER_NUMBERS, group_col: str = "category",
                        fence_cols=("quantity", "unit_price"), date_col: str | None = "order_date",
                        k: float = 1.5, fill_cols=None, fallback: bool = True,
                        weight_col: str | None = None):
    """All statistics of a cleaning recipe from one scan of the typed rows.

    The rows are reduced once to ``(column, group, value, count)``, NULL values included,
    and that table is written to shared storage; everything else is derived from it.
    Group medians of ``fill_cols`` (default: all ``columns``) come from the known values;
    the overall medians of the group-filled columns (when ``fallback``) and the fences of
    the filled columns are then derived from that small table alone (a filled value is
    just a median repeated ``count`` times), as is the median of ``date_col``. Returns
    ``(by_group, overall)``: one row per group with each filled column's group median, and
    a dict of the overall medians, fences and median date (a handful of scalars, fetched
    by small jobs over the count table and applied as literals). With ``weight_col``, each
    row stands for that many equal rows.
    """
    from sluice.functions.quantiles import materialize, weighted_quantiles
    columns, fence_cols = list(columns), list(fence_cols)
    fill_cols = columns if fill_cols is None else list(fill_cols)
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
               for c in columns]
    if date_col:
        entries.append(F.struct(F.lit(date_col).alias("column_name"),
                                F.expr(f"timestampdiff(MICROSECOND, {_EPOCH}, {date_col})")
                                .cast("double").alias("value")))
    weight = F.lit(1) if weight_col is None else F.col(weight_col)
    long = typed.select(group_col, weight.cast("bigint").alias("weight"),
                        F.explode(F.array(*entries)).alias("e")).select(
        group_col, "weight", "e.column_name", "e.value")
    counts, n = materialize(_recount(long, ["column_name", group_col]))
    bound = 2 * n + 1  # every derived table below has at most this many rows
    num = counts.where(F.col("column_name").isin(*columns))
    known = num.where(F.col("value").isNotNull())
    fillable = F.col("column_name").isin(*fill_cols)
    gm = weighted_quantiles(known.where(F.col(group_col).isNotNull() & fillable),
                            {"median": 0.5}, ["column_name", group_col], rows_hint=bound)
    gm = gm.select("column_name", group_col, F.col("median").alias("gmed"))
    missing = (num.where(F.col("value").isNull() & fillable)
               .join(gm, ["column_name", group_col], "left"))
    by_group_fill = missing.where(F.col("gmed").isNotNull()).select(
        "column_name", group_col, F.col("gmed").alias("value"), "weight")
    after_all = known.unionByName(by_group_fill)
    overall: dict = {}
    if fallback:
        om = weighted_quantiles(_recount(after_all.where(fillable), ["column_name"]),
                                {"median": 0.5}, ["column_name"], rows_hint=bound)
        om = om.select("column_name", F.col("median").alias("omed"))
        still = missing.where(F.col("gmed").isNull()).join(om, "column_name")
        overall_fill = still.where(F.col("omed").isNotNull()).select(
            "column_name", group_col, F.col("omed").alias("value"), "weight")
        after_all = after_all.unionByName(overall_fill)
        overall.update({f"__overall_{r['column_name']}": r["omed"] for r in om.collect()})
    if fence_cols:
        fence_rows = _recount(after_all.where(F.col("column_name").isin(*fence_cols)),
                              ["column_name"])
        q = weighted_quantiles(fence_rows, {"q1": 0.25, "q3": 0.75}, ["column_name"],
                               rows_hint=bound)
        for r in q.collect():
            if r["q1"] is not None:
                iqr = r["q3"] - r["q1"]
                overall[f"__lo_{r['column_name']}"] = r["q1"] - k * iqr
                overall[f"__hi_{r['column_name']}"] = r["q3"] + k * iqr
    if date_col:
        dates = _recount(counts.where((F.col("column_name") == date_col)
                                      & F.col("value").isNotNull()), [])
        dmed = weighted_quantiles(dates, {"median": 0.5}, rows_hint=bound)
        row = dmed.first()
        if row is not None and row["median"] is not None:
            overall["__median_micros"] = int(row["median"])
    by_group = (gm.groupBy(group_col).pivot("column_name", fill_cols).agg(F.first("gmed"))
                .select(group_col, *[F.col(c).alias(f"__median_{c}") for c in fill_cols]))
    # One row per group: broadcast unless there are very many groups, however many rows or
    # distinct values the groups hold.
    return broadcast_if_small(by_group), overall


def apply_cleaning(typed: DataFrame, by_group: DataFrame, overall: dict,
                   fill_cols=ORDER_NUMBERS, group_col: str = "category",
                   fence_cols=("quantity", "unit_price"), date_col: str | None = "order_date",
                   floor_col: str | None = "unit_price", region_col: str | None = "region",
                   fallback: bool = True) -> DataFrame:
    """Fill, cap and floor the typed rows with :func:`cleaning_statistics`, in one pass."""
    def scalar(name):
        value = overall.get(name)
        return F.lit(value).cast("double") if value is not None else F.lit(None).cast("double")

    out = typed.join(by_group, group_col, "left")
    cols = {}
    for c in fill_cols:
        parts = [F.col(c), F.col(f"__median_{c}")]
        if fallback:
            parts.append(scalar(f"__overall_{c}"))
        cols[c] = F.coalesce(*parts)
    for c in fence_cols:
        if f"__lo_{c}" in overall:
            cols[c] = clip(cols.get(c, F.col(c)), scalar(f"__lo_{c}"), scalar(f"__hi_{c}"))
    if floor_col:
        cols[floor_col] = F.when(cols[floor_col] < 0, F.lit(0.0)).otherwise(cols[floor_col])
    if date_col and "__median_micros" in overall:
        cols[date_col] = F.coalesce(F.col(date_col), F.expr(
            f"timestampadd(MICROSECOND, {overall['__median_micros']}, {_EPOCH})"))
    if region_col:
        cols[region_col] = F.coalesce(F.col(region_col), F.lit("Unknown"))
    return out.select(*[cols.get(c, F.col(c)).alias(c) for c in typed.columns])
