"""Visits: access-log lines of one client grouped by the pauses between them.

A client with very many lines is never sorted in one task: lines are first counted per client
and second, then joined to visits within each day, and only the few visits of each day are
compared across midnight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.sources.tables import read_table

LINE_TIME_TEXT = r"\A([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-5][0-9])\z"
VISITOR = ["ip", "user_agent"]


def join_spans(spans: DataFrame, within: list[str], gap_seconds: int) -> DataFrame:
    """Join spans (started_at, ended_at, requests, errors) that overlap or are at most ``gap_seconds`` apart."""
    in_order = Window.partitionBy(*within).orderBy("started_at")
    ended = F.max("ended_at").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    pause = F.timestamp_diff("SECOND", ended, F.col("started_at"))
    begins = F.when(pause <= gap_seconds, 0).otherwise(1)
    return (spans.withColumn("begins", begins).withColumn("visit", F.sum("begins").over(in_order))
            .groupBy(*within, "visit")
            .agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
                 F.sum("requests").alias("requests"), F.sum("errors").alias("errors"))
            .drop("visit"))


def line_time() -> Column:
    """When a log line was written, by its own timestamp; NULL if that isn't readable."""
    parts = [F.regexp_extract("timestamp", LINE_TIME_TEXT, i).cast("int") for i in range(1, 7)]
    return F.when(F.col("timestamp").rlike(LINE_TIME_TEXT), F.try_make_timestamp_ntz(*parts))


def daily_spans(lines: DataFrame, gap_minutes: int) -> DataFrame:
    """Lines (ip, user_agent, started_at, status) as visits within each day."""
    seconds = (lines.groupBy(*VISITOR, "started_at")
               .agg(F.count(F.lit(1)).alias("requests"),
                    F.count_if(F.col("status").startswith("5")).alias("errors"))
               .withColumn("ended_at", F.col("started_at"))
               .withColumn("day", F.to_date("started_at")))
    return join_spans(seconds, [*VISITOR, "day"], gap_minutes * 60).select(
        *VISITOR, "started_at", "ended_at", "requests", "errors")


def group_visits(logs: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """One row per visit: a client's lines with no pause longer than ``gap_minutes``.

    A client is a pair of ip and user agent, where a missing agent equals only another missing
    one. Repeated lines count each time; lines without a readable timestamp belong to no visit.
    ``errors`` counts lines with a 5xx status.
    """
    lines = logs.select(*VISITOR, line_time().alias("started_at"), "status").where("started_at IS NOT NULL")
    return join_spans(daily_spans(lines, gap_minutes), VISITOR, gap_minutes * 60).select(
        *VISITOR, "started_at", "ended_at", "requests", "errors")


def site_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return group_visits(read_table(spark, tables_dir, "web_logs"))


# ---- reference SQL (DuckDB dialect) over the same tables, for checking the job above ---

SITE_VISITS_REFERENCE_SQL = """
WITH t AS (SELECT ip, user_agent, status, CAST(try_strptime("timestamp", '%Y-%m-%dT%H:%M:%S') AS TIMESTAMP) AS seen_at
           FROM web_logs
           WHERE regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')),
p AS (SELECT *, lag(seen_at) OVER (PARTITION BY ip, user_agent ORDER BY seen_at) AS previous FROM t WHERE seen_at IS NOT NULL),
v AS (SELECT *, sum(CASE WHEN seen_at - previous <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END)
                OVER (PARTITION BY ip, user_agent ORDER BY seen_at) AS visit FROM p)
SELECT ip, user_agent, min(seen_at), max(seen_at), count(*), count(*) FILTER (status LIKE '5%')
FROM v GROUP BY ip, user_agent, visit
"""
