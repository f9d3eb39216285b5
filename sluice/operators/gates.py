"""Checks that stop a job before it writes bad results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class MissingColumnsError(ValueError):
    """The input table lacks columns a job needs."""


class QualityGateError(RuntimeError):
    """Rule violations remain after cleaning."""


def missing_columns(df: DataFrame, required: Sequence[str]) -> list[str]:
    """Required column names absent from ``df``, in code-point order. Runs no job."""
    have = set(df.columns)
    return sorted(c for c in set(required) if c not in have)


def require_columns(df: DataFrame, required: Sequence[str], job: str = "job") -> DataFrame:
    """Fail with the sorted list of missing columns; otherwise return ``df`` unchanged."""
    missing = missing_columns(df, required)
    if missing:
        raise MissingColumnsError(f"{job} needs columns that are missing: {missing}")
    return df


def missing_columns_table(spark, checks: Sequence[tuple[str, DataFrame, Sequence[str]]]):
    """``(job, missing_column)`` rows for several checks; no data rows are read."""
    rows = [(job, c) for job, df, req in checks for c in missing_columns(df, req)]
    schema = T.StructType([T.StructField("job", T.StringType()),
                           T.StructField("missing_column", T.StringType())])
    return spark.createDataFrame(rows, schema)


def sales_quality(df: DataFrame) -> DataFrame:
    """One row of rule violations after cleaning, and whether the table passes."""
    agg = df.agg(F.count_if(F.col("region").isNull()).alias("null_region"),
                 F.count_if(F.col("unit_price").isNull()).alias("null_price"),
                 F.count_if(F.col("unit_price") < 0).alias("negative_price"))
    return agg.withColumn("passed", (F.col("null_region") == 0) & (F.col("null_price") == 0)
                          & (F.col("negative_price") == 0))


def quality_gate(df: DataFrame) -> DataFrame:
    """Compute the violations once and raise when any remain; returns the one-row table."""
    row = sales_quality(df).first()
    if not row["passed"]:
        raise QualityGateError(
            f"cleaned orders break the rules: null_region={row['null_region']}, "
            f"null_price={row['null_price']}, negative_price={row['negative_price']}")
    return df.sparkSession.createDataFrame([tuple(row)], sales_quality(df).schema)


def no_nulls_gate(df: DataFrame, columns: Sequence[str], job: str, weight_col: str | None = None) -> None:
    """Raise when any of ``columns`` holds a NULL; one aggregate job.

    With ``weight_col``, each row stands for that many equal rows in the message's counts.
    """
    weight = F.lit(1) if weight_col is None else F.col(weight_col)
    row = df.agg(*[F.sum(F.when(F.col(c).isNull(), weight)).alias(c) for c in columns]).first()
    bad = {c: row[c] for c in columns if row[c]}
    if bad:
        raise QualityGateError(f"{job}: NULLs left after preparation: {bad}")
