"""CSV files without a given schema: the type of each column from all of its values.

A column gets the narrowest type that every value fits, found by one aggregate over all rows, so
neither row order nor the number of files changes it, and no value is lost by a wrong guess.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.numbers import DECIMAL_TEXT
from sluice.functions.text import MISSING_TOKENS_WITH_BLANK, is_missing, null_tokens
from sluice.sources.files import read_csv_text

WHOLE_TEXT = r"\A[+-]?[0-9]+\z"
DAY_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIME_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?\z"


def real_day(text: Column) -> Column:
    return F.substring(text, 1, 10).try_cast("date").isNotNull()


# Narrowest first: a type's name in results and in Spark.
TYPES = {"bigint": "bigint", "double": "double", "date": "date", "timestamp": "timestamp_ntz"}


def fitting_types(text: Column) -> Column:
    """The types that a text fits, as a number with one bit per entry of ``TYPES``."""
    return (F.when(text.rlike(WHOLE_TEXT) & text.try_cast("bigint").isNotNull(), 0b0011)
            .when(text.rlike(DECIMAL_TEXT), 0b0010)
            .when(text.rlike(DAY_TEXT) & real_day(text), 0b0100)
            .when(text.rlike(TIME_TEXT) & real_day(text), 0b1000).otherwise(0))


def infer_types(text: DataFrame, tokens=MISSING_TOKENS_WITH_BLANK) -> list[tuple[str, str, int]]:
    """``(column, type, missing values)`` for each column of a table read as text.

    A value is missing if it is null or one of ``tokens``. All others must fit the type: bigint,
    double (no exponent), date, timestamp or, failing these, string. A column without any value is
    a string. White space is not removed.
    """
    values = text.select(F.posexplode(F.array(*[F.col(f"`{name}`") for name in text.columns])).alias("place", "value"))
    missing = is_missing(F.col("value"), tokens)
    found = {row.place: row for row in values.groupBy("place").agg(
        F.count_if(missing).alias("missing"),
        F.bit_and(F.when(~missing, fitting_types(F.col("value")))).alias("fits")).collect()}
    types = []
    for place, name in enumerate(text.columns):
        missing, fits = (found[place].missing, found[place].fits or 0) if place in found else (0, 0)
        types.append((name, next((kind for bit, kind in enumerate(TYPES) if fits >> bit & 1), "string"), missing))
    return types


def with_types(text: DataFrame, types: list[tuple[str, str, int]], tokens=MISSING_TOKENS_WITH_BLANK) -> DataFrame:
    """The table with its columns in the types found by :func:`infer_types`, missing values as null."""
    return text.select(*[
        null_tokens(F.col(f"`{name}`"), tokens).cast(TYPES.get(kind, "string")).alias(name)
        for name, kind, _ in types])


def read_csv_inferred(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """A headed CSV with the column types that fit all its values. Reads the files twice."""
    text = read_csv_text(spark, path, multiline)
    return with_types(text, infer_types(text))
