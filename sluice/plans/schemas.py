"""Column types of delivered CSV tables that come without a schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.session import new_run_dir
from sluice.sources.files import read_csv_text, write_csv
from sluice.sources.inferred import infer_types, with_types
from sluice.sources.tables import read_table

DELIVERED = ("web_logs", "shop_orders", "app_events", "subscribers")


def as_csv_text(table: DataFrame) -> DataFrame:
    """Every column as the text that a CSV export holds: times in ISO form, numbers without exponents."""
    def text(name: str, kind: str):
        value = F.col(f"`{name}`").cast("string")
        if kind == "double":
            plain = F.rtrim(value.try_cast("decimal(38,16)").cast("string"), F.lit("0"))
            return F.when(value.contains("E"), F.coalesce(F.concat(plain, F.lit("0")), value)).otherwise(value)
        return F.translate(value, " ", "T") if kind.startswith("timestamp") else value

    return table.select(*[text(name, kind).alias(name) for name, kind in table.dtypes])


def infer_csv_types(spark: SparkSession, tables_dir: str, tables: Sequence[str] = DELIVERED) -> DataFrame:
    """Export each table as CSV, read it without a schema and store it again with the types found.

    Returns one row per table and column: its type and how many values are missing.
    """
    out_dir, found = new_run_dir(spark, "infer_csv_types"), []
    for table in tables:
        write_csv(as_csv_text(read_table(spark, tables_dir, table)), f"{out_dir}/csv/{table}")
        text = read_csv_text(spark, f"{out_dir}/csv/{table}", multiline=True)
        types = infer_types(text)
        with_types(text, types).write.parquet(f"{out_dir}/typed/{table}")
        found += [(table, *column) for column in types]
    return (spark.createDataFrame(found, "table_name string, column_name string, column_type string, missing bigint"))
