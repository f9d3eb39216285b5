"""Delivery audits: repeated deliveries of identical rows, and log lines that arrived late.

The raw tables are delivered with exact copies (re-sent lines, re-exported order rows,
replayed events) and some log lines reach the collector hours after they were written.
These jobs measure both, so a data team can track how dirty each delivery is.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.sources.tables import read_table

# Log time text: yyyy-MM-ddTHH:mm:ss.
LOG_TIME_TEXT = r"\A([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})\z"
DELIVERED_TABLES = ("web_logs", "shop_orders", "app_events", "subscribers", "product_service")


def copy_counts(df: DataFrame, name: str) -> DataFrame:
    """One row: ``table_name``, rows, distinct rows and the extra copies among them.

    Identical rows are combined map-side before the shuffle, so a row repeated many
    times costs no more than one.
    """
    per_row = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(
        F.count(F.lit(1)).alias("__n"))
    return per_row.agg(F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("rows"),
                       F.count(F.lit(1)).alias("distinct_rows")).select(
        F.lit(name).alias("table_name"), "rows", "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("extra_copies"))


def duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    parts = [copy_counts(read_table(spark, tables_dir, t), t) for t in DELIVERED_TABLES]
    return reduce(DataFrame.unionByName, parts)


def late_lines(logs: DataFrame, min_hours: int = 1) -> DataFrame:
    """Lines received at least ``min_hours`` after their own timestamp, by whole hours late.

    ``timestamp`` is the line's text time (``yyyy-MM-ddTHH:mm:ss``), ``received_at`` the
    collector's time; lines whose text time does not parse are left out.
    """
    parts = [F.regexp_extract(F.col("timestamp"), LOG_TIME_TEXT, i).cast("int")
             for i in range(1, 7)]
    written = F.when(F.col("timestamp").rlike(LOG_TIME_TEXT),
                     F.try_make_timestamp_ntz(*parts))
    seconds = F.timestamp_diff("SECOND", written, F.col("received_at").cast("timestamp_ntz"))
    hours = F.floor(seconds / 3600).cast("bigint")
    return (logs.select(hours.alias("hours_late"))
            .where(F.col("hours_late") >= min_hours)
            .groupBy("hours_late").agg(F.count(F.lit(1)).alias("lines"))
            .orderBy("hours_late"))


def late_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_lines(read_table(spark, tables_dir, "web_logs"))


# ---- reference SQL (DuckDB dialect) over the same tables, for checking the jobs above --

DUPLICATE_ROWS_REFERENCE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS rows, "
    f"CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT) AS distinct_rows, "
    f"CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT) "
    f"AS extra_copies FROM {t}" for t in DELIVERED_TABLES)

LATE_LOG_LINES_REFERENCE_SQL = """
SELECT CAST(floor((epoch(received_at) - epoch(strptime("timestamp", '%Y-%m-%dT%H:%M:%S')))
                  / 3600) AS BIGINT) AS hours_late,
       CAST(count(*) AS BIGINT) AS lines
FROM web_logs WHERE hours_late >= 1 GROUP BY hours_late ORDER BY hours_late
"""
