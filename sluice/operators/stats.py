"""Hypothesis tests and ranking metrics as distributed aggregates.

Sums, means and variances come from one aggregate pass; p-values are evaluated in the
JVM with the regularized incomplete beta and gamma functions of Apache Commons Math,
which ships with Spark, so no row leaves the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.quantiles import exact_quantiles, running_total
from sluice.sources.stored import store


def _reflect_double(cls: str, method: str, *args: Column) -> Column:
    return F.reflect(F.lit(cls), F.lit(method), *[a.cast("double") for a in args]).cast("double")


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    """I_x(a, b)."""
    return _reflect_double("org.apache.commons.math3.special.Beta", "regularizedBeta", x, a, b)


def regularized_gamma_q(a: Column, x: Column) -> Column:
    """Q(a, x) = 1 - P(a, x), the upper regularized incomplete gamma."""
    return _reflect_double("org.apache.commons.math3.special.Gamma", "regularizedGammaQ", a, x)


def welch_t_test(df: DataFrame, value_col: str, label_col: str, first=1, second=0) -> DataFrame:
    """Two-sided unequal-variance t-test of ``value_col``: group ``first`` minus ``second``."""
    rows = df.where(F.col(value_col).isNotNull())
    g1 = F.col(label_col) == F.lit(first)
    g2 = F.col(label_col) == F.lit(second)
    v = F.col(value_col)
    agg = rows.agg(F.count_if(g1).alias("n1"), F.count_if(g2).alias("n2"),
                   F.avg(F.when(g1, v)).alias("m1"), F.avg(F.when(g2, v)).alias("m2"),
                   F.var_samp(F.when(g1, v)).alias("v1"), F.var_samp(F.when(g2, v)).alias("v2"))
    a = F.col("v1") / F.col("n1")
    b = F.col("v2") / F.col("n2")
    t = (F.col("m1") - F.col("m2")) / F.sqrt(a + b)
    dof = (a + b) * (a + b) / (a * a / (F.col("n1") - 1) + b * b / (F.col("n2") - 1))
    out = agg.select("n1", "n2", t.alias("t_stat"), dof.alias("df"))
    p = regularized_beta(F.col("df") / (F.col("df") + F.col("t_stat") * F.col("t_stat")),
                         F.col("df") / F.lit(2.0), F.lit(0.5))
    return out.select("n1", "n2", "t_stat", "df", p.alias("p_value"))


def contingency_cells(df: DataFrame, row_col: str, col_col: str) -> DataFrame:
    """``(row, col, cnt)`` for every pair of observed values, zero cells included.

    Rows with a NULL in either column are left out. Cell counts are aggregated once into a
    small stored table; the grid is pivoted from it and stacked back to long form.
    """
    rows = df.where(F.col(row_col).isNotNull() & F.col(col_col).isNotNull())
    cells = store(rows.groupBy(row_col, col_col).agg(F.count(F.lit(1)).alias("__n")), "cells")
    values = [r[0] for r in cells.select(col_col).distinct().orderBy(col_col).collect()]
    if not values:
        return cells.select(row_col, col_col, F.lit(0).cast("bigint").alias("cnt")).limit(0)
    wide = cells.groupBy(row_col).pivot(col_col, values).agg(F.first("__n"))
    names = [c for c in wide.columns if c != row_col]
    col_type = dict(rows.dtypes)[col_col]
    stack = F.explode(F.array(*[
        F.struct(F.lit(v).cast(col_type).alias(col_col),
                 F.coalesce(F.col(f"`{n}`"), F.lit(0)).cast("bigint").alias("cnt"))
        for v, n in zip(values, names)]))
    return wide.select(row_col, stack.alias("e")).select(row_col, f"e.{col_col}", "e.cnt")


def chi_square_test(cells: DataFrame, row_col: str, col_col: str) -> DataFrame:
    """Chi-square test of independence over a long table of cells (zeros included).

    With one degree of freedom each ``|observed - expected|`` is first reduced by 0.5
    (not below 0), as in Yates' correction.
    """
    cells = store(cells, "cells")
    rows = cells.groupBy(row_col).agg(F.sum("cnt").alias("row_total"))
    cols = cells.groupBy(col_col).agg(F.sum("cnt").alias("col_total"))
    shape = cells.agg(F.countDistinct(row_col).alias("r"), F.countDistinct(col_col).alias("c"),
                      F.sum("cnt").alias("grand")).first()
    joined = cells.join(rows, row_col).join(cols, col_col)
    dof = F.lit((shape["r"] - 1) * (shape["c"] - 1)) if shape["grand"] else F.lit(None)
    expected = F.col("row_total") * F.col("col_total") / F.lit(shape["grand"])
    dev = F.abs(F.col("cnt") - expected)
    dev = F.when(dof == 1, F.greatest(dev - F.lit(0.5), F.lit(0.0))).otherwise(dev)
    stat = joined.agg(F.sum(dev * dev / expected).alias("chi2"),
                      F.first(dof).cast("bigint").alias("dof"))
    p = regularized_gamma_q(F.col("dof") / F.lit(2.0), F.col("chi2") / F.lit(2.0))
    return stat.select("chi2", "dof", p.alias("p_value"))


def auc_of_counts(per_score: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Exact area under the ROC curve per group, from the positives (pos) and negatives (neg) of each score.

    Ties count one half; NULL when a class is empty. A distributed running sum of negatives
    gives, for each score, how many negatives rank below it.
    """
    ranked = running_total(per_score, "score", "neg", group_cols)
    dec = "decimal(38,0)"
    pairs = (F.col("pos").cast(dec) * (F.lit(2) * (F.col("cum_after") - F.col("neg"))
                                       + F.col("neg")).cast(dec))
    agg = ranked.groupBy(*group_cols).agg(F.sum(pairs).alias("twice_wins"), F.sum("pos").alias("n_pos"),
                                          F.sum("neg").alias("n_neg"))
    denom = F.lit(2).cast(dec) * F.col("n_pos").cast(dec) * F.col("n_neg").cast(dec)
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                 F.col("twice_wins").cast("double") / denom.cast("double"))
    return agg.select(*group_cols, auc.alias("auc"), F.coalesce(F.col("n_pos"), F.lit(0)).cast("bigint")
                      .alias("n_pos"),
                      F.coalesce(F.col("n_neg"), F.lit(0)).cast("bigint").alias("n_neg"))


def roc_auc(df: DataFrame, score_col: str, label_col: str, group_cols: Sequence[str] = ()) -> DataFrame:
    """:func:`auc_of_counts` of rows with a score and a label."""
    rows = df.where(F.col(score_col).isNotNull() & F.col(label_col).isNotNull())
    per_score = rows.groupBy(*group_cols, F.col(score_col).cast("double").alias("score")).agg(
        F.count_if(F.col(label_col) == 1).alias("pos"),
        F.count_if(F.col(label_col) == 0).alias("neg"))
    return auc_of_counts(per_score, group_cols)


def five_numbers(df: DataFrame, value_col: str, group_cols: Sequence[str]) -> DataFrame:
    """min, q1, median, q3, max per group; exact, interpolated quartiles."""
    rows = df.where(F.col(value_col).isNotNull())
    for g in group_cols:
        rows = rows.where(F.col(g).isNotNull())
    q = exact_quantiles(rows, value_col, {"min": 0.0, "q1": 0.25, "median": 0.5, "q3": 0.75,
                                          "max": 1.0}, group_cols)
    return q.select(*group_cols, "min", "q1", "median", "q3", "max")
