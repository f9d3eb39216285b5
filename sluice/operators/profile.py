"""Profiling operators: shape, missing counts and numeric summaries, each in one pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.quantiles import exact_quantiles, long_values
from sluice.functions.text import MISSING_TOKENS


def table_shape(df: DataFrame) -> DataFrame:
    """One row per column: position, name, Spark type name and the table's row count."""
    return shape_of(df.sparkSession, df.schema, df.count())


def shape_of(spark, schema: T.StructType, rows: int) -> DataFrame:
    """:func:`table_shape` for a schema whose row count is already known."""
    out = T.StructType([T.StructField("position", T.IntegerType()),
                        T.StructField("column_name", T.StringType()),
                        T.StructField("data_type", T.StringType()),
                        T.StructField("row_count", T.LongType())])
    return spark.createDataFrame(
        [(i + 1, f.name, f.dataType.simpleString(), rows) for i, f in enumerate(schema.fields)],
        out)


def missing_count_columns(fields: Sequence[T.StructField],
                          tokens: Sequence[str] = MISSING_TOKENS,
                          columns: Sequence | None = None) -> list:
    """Aggregate columns ``__missing_<i>``: NULLs (and, for text, ``tokens``) per field.

    ``columns`` may name other columns holding the fields' values, so the counts can share
    one aggregate with other statistics of a derived projection.
    """
    columns = columns or [F.col(f"`{f.name}`") for f in fields]
    aggs = []
    for i, (f, c) in enumerate(zip(fields, columns)):
        missing = c.isNull()
        if isinstance(f.dataType, T.StringType):
            missing = missing | c.isin(*tokens)
        aggs.append(F.count_if(missing).alias(f"__missing_{i}"))
    return aggs


def null_counts_from(wide: DataFrame, fields: Sequence[T.StructField]) -> DataFrame:
    """The :func:`null_counts` table from a row holding :func:`missing_count_columns`."""
    stack = F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("pos"), F.lit(f.name).alias("column_name"),
                 F.col(f"__missing_{i}").cast("bigint").alias("missing"))
        for i, f in enumerate(fields)]))
    return (wide.select(stack.alias("e"))
            .select("e.pos", "e.column_name", "e.missing")
            .orderBy("pos").drop("pos"))


def null_counts(df: DataFrame, tokens: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """Missing values per column in table order; text columns also count ``tokens``."""
    fields = df.schema.fields
    return null_counts_from(df.agg(*missing_count_columns(fields, tokens)), fields)


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max per column."""
    long = long_values(df, columns)
    moments = (long.groupBy("column_name")
               .agg(F.count("value").alias("cnt"), F.avg("value").alias("mean"),
                    F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
                    F.max("value").alias("max")))
    quart = exact_quantiles(long, "value", {"q25": 0.25, "q50": 0.5, "q75": 0.75},
                            ["column_name"]).drop("n")
    names = df.sparkSession.createDataFrame(
        [(i, c) for i, c in enumerate(columns)], "pos int, column_name string")
    out = (names.join(moments, "column_name", "left")
           .join(quart, "column_name", "left")
           .orderBy("pos"))
    return out.select("column_name", F.coalesce("cnt", F.lit(0)).cast("bigint").alias("cnt"),
                      "mean", "std", "min", "q25", "q50", "q75", "max")
