"""Order intake: raw order text checked against a declared schema, bad rows kept apart."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.numbers import parse_decimal
from sluice.functions.text import null_tokens, strip_space
from sluice.operators.clean import parse_order_date
from sluice.operators.validate import INT_TEXT, Declared, check_records, error, value_names
from sluice.session import new_run_dir
from sluice.sources.stored import store
from sluice.sources.tables import read_table


def whole_number(text: Column) -> Column:
    """A 64-bit integer from text such as '3' or '3.0'; NULL for anything else."""
    return F.when(text.rlike(INT_TEXT), F.regexp_replace(strip_space(text), r"\.0+$", "").try_cast("bigint"))


def text_field(name: str, parse: Callable[[Column], Column], problem: str = "parsing",
               default=None, above: float | None = None) -> Declared:
    """A field delivered as text: required unless it has a ``default``, read by ``parse``.

    ``problem`` is the error of text that ``parse`` turns into NULL; values must exceed ``above``.
    """
    def rule(f):
        text = null_tokens(f.get("string"))
        found = (F.when(text.isNull(), error(name, "missing") if default is None else F.lit(None))
                 .when(parse(text).isNull(), error(name, problem)))
        return found if above is None else found.when(parse(text) <= above, error(name, "greater_than"))

    def value(f):
        parsed = parse(null_tokens(f.get("string")))
        return parsed if default is None else F.coalesce(parsed, F.lit(default))

    return Declared(name, rule, value)


ORDER_SCHEMA = (
    text_field("order_date", lambda text: parse_order_date(text).cast("date"), "date_parsing"),
    text_field("region", lambda text: text),
    text_field("category", lambda text: F.lower(strip_space(text))),
    text_field("quantity", whole_number, "int_parsing"),
    text_field("unit_price", parse_decimal, "float_parsing", above=0),
    text_field("discount", parse_decimal, "float_parsing", default=0.0),
)


def check_orders(raw: DataFrame, out_dir: str, schema: Sequence[Declared] = ORDER_SCHEMA) -> DataFrame:
    """Check every row of ``raw`` against ``schema``; store valid rows and rejects apart.

    ``out_dir`` gets ``valid`` (typed rows) and ``rejects`` (the original columns and all errors).
    Returns one row per input row: order_id, ingested_at, the typed fields, which are all null when
    any of them fails, and ``errors`` in order of the schema.
    """
    rows = raw.select(F.struct("*").alias("original")).withColumn("record", F.to_json("original"))
    checked = store(check_records(rows, schema, "record").drop("record"), "orders")
    fine = F.size("errors") == 0
    names = value_names(schema)
    out = checked.select("original.order_id", "original.ingested_at",
                         *[F.when(fine, F.col(f"v_{n}")).alias(n) for n in names], "errors")
    out.where(fine).drop("errors").write.parquet(f"{out_dir}/valid")
    checked.where(~fine).select("original", "errors").write.parquet(f"{out_dir}/rejects")
    return out


def validate_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return check_orders(read_table(spark, tables_dir, "shop_orders"), new_run_dir(spark, "validate_orders"))
