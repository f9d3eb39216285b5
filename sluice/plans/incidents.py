"""Incident report on access logs: pages that return unusually many server errors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.plans.visits import line_time
from sluice.sources.tables import read_table


def find_error_spikes(logs: DataFrame, past_hours: int = 168, deviations: int = 3) -> DataFrame:
    """Hours in which a page failed more often than its own past explains.

    A page is the path without its query string. With n requests in an hour and error rate b over
    the ``past_hours`` before it, more than ``n * b`` errors are expected to stay within ``deviations``
    standard deviations, ``sqrt(n * b * (1 - b))``; an hour beyond that is returned. The comparison
    is done in whole numbers, so it is exact. A page without requests in that past has no spike. Lines
    count in the hour of their own timestamp; those without a readable one are left out.
    """
    at = line_time()
    hour = at - F.make_dt_interval(mins=F.minute(at), secs=F.second(at).cast("decimal(18,6)"))
    hourly = (logs.select(F.substring_index("path", "?", 1).alias("page"), hour.alias("hour"), "status")
              .where("hour IS NOT NULL").groupBy("page", "hour")
              .agg(F.count(F.lit(1)).alias("requests"),
                   F.count_if(F.col("status").startswith("5")).alias("errors")))
    number = F.timestamp_diff("HOUR", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("hour"))
    past = Window.partitionBy("page").orderBy("number").rangeBetween(-past_hours, -1)
    rows = (hourly.withColumn("number", number)
            .withColumn("past_requests", F.sum("requests").over(past))
            .withColumn("past_errors", F.sum("errors").over(past)))
    n, e, past_n, past_e = [F.col(c).cast("decimal(18,0)") for c in ("requests", "errors", "past_requests", "past_errors")]
    # Both sides times past_requests, then squared.
    excess = (e * past_n - n * past_e).cast("decimal(19,0)")
    variance = (n * past_e).cast("decimal(19,0)") * (past_n - past_e).cast("decimal(18,0)")
    return (rows.where((excess > 0) & (excess * excess > variance * deviations ** 2))
            .select("page", "hour", "requests", "errors", (F.col("past_errors") / F.col("past_requests")).alias("base_rate")))


def error_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return find_error_spikes(read_table(spark, tables_dir, "web_logs"))


# ---- reference SQL (DuckDB dialect) over the same tables, for checking the job above ---

ERROR_SPIKES_REFERENCE_SQL = """
WITH t AS (SELECT split_part(path, '?', 1) AS page, status,
                  date_trunc('hour', CAST(try_strptime("timestamp", '%Y-%m-%dT%H:%M:%S') AS TIMESTAMP)) AS hour
           FROM web_logs
           WHERE regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')),
h AS (SELECT page, hour, count(*) AS n, count(*) FILTER (status LIKE '5%') AS e FROM t WHERE hour IS NOT NULL GROUP BY ALL),
p AS (SELECT a.page, a.hour, a.n, a.e, CAST(sum(b.n) AS HUGEINT) AS pn, CAST(sum(b.e) AS HUGEINT) AS pe
      FROM h a JOIN h b ON a.page = b.page AND b.hour < a.hour AND b.hour >= a.hour - INTERVAL 168 HOUR GROUP BY ALL)
SELECT page, hour, n, e, pe / pn FROM p
WHERE e * pn > n * pe AND (e * pn - n * pe) * (e * pn - n * pe) > 9 * n * pe * (pn - pe)
"""
