"""Access-log jobs over ``web_logs``: every column is kept as the text that was read."""

from __future__ import annotations

from sluice.operators import logs
from sluice.sources.tables import read_table


def web_logs(spark, tables_dir):
    return read_table(spark, tables_dir, "web_logs")


def log_counters(spark, tables_dir):
    return logs.log_counters(web_logs(spark, tables_dir))


def hourly_counts(spark, tables_dir):
    return logs.hourly_counts(web_logs(spark, tables_dir))


def error_rate(spark, tables_dir):
    return logs.error_rate(web_logs(spark, tables_dir))


def top_paths(spark, tables_dir):
    return logs.top_keys(web_logs(spark, tables_dir), "path")


def top_ips(spark, tables_dir):
    return logs.top_keys(web_logs(spark, tables_dir), "ip")


def log_report(spark, tables_dir):
    return logs.log_report(web_logs(spark, tables_dir))


# Reference SQL (DuckDB dialect) over the same tables, for checking the jobs above.
HOURLY_COUNTS_REFERENCE_SQL = """
SELECT substr("timestamp", 12, 2) AS hour, CAST(count(*) AS BIGINT) AS cnt
FROM web_logs GROUP BY 1 ORDER BY 1
"""

ERROR_RATE_REFERENCE_SQL = """
SELECT CAST(count(*) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE starts_with(status, '5')) AS BIGINT) AS errors,
       CASE WHEN count(*) = 0 THEN 0.0
            ELSE 100.0 * count(*) FILTER (WHERE starts_with(status, '5')) / count(*) END
         AS rate_pct
FROM web_logs
"""

TOP_PATHS_REFERENCE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, first_seen, path) AS INTEGER) AS rank,
       path, cnt
FROM (SELECT path, CAST(count(*) AS BIGINT) AS cnt, min(received_at) AS first_seen
      FROM web_logs GROUP BY path)
QUALIFY rank <= 5 ORDER BY rank
"""

TOP_IPS_REFERENCE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, first_seen, ip) AS INTEGER) AS rank,
       ip, cnt
FROM (SELECT ip, CAST(count(*) AS BIGINT) AS cnt, min(received_at) AS first_seen
      FROM web_logs GROUP BY ip)
QUALIFY rank <= 5 ORDER BY rank
"""

LOG_COUNTERS_REFERENCE_SQL = """
SELECT 'status' AS dimension, status AS key, CAST(count(*) AS BIGINT) AS cnt
  FROM web_logs GROUP BY status
UNION ALL SELECT 'path', path, CAST(count(*) AS BIGINT) FROM web_logs GROUP BY path
UNION ALL SELECT 'hour', substr("timestamp", 12, 2), CAST(count(*) AS BIGINT)
  FROM web_logs GROUP BY 2
UNION ALL SELECT 'ip', ip, CAST(count(*) AS BIGINT) FROM web_logs GROUP BY ip
UNION ALL SELECT 'total', NULL, CAST(count(*) AS BIGINT) FROM web_logs
"""

LOG_REPORT_REFERENCE_SQL = """
WITH t AS (SELECT count(*) AS n,
                  count(*) FILTER (WHERE starts_with(status, '5')) AS e FROM web_logs),
p AS (SELECT path AS key, count(*) AS cnt, min(received_at) AS f FROM web_logs GROUP BY path),
i AS (SELECT ip AS key, count(*) AS cnt, min(received_at) AS f FROM web_logs GROUP BY ip)
SELECT 'total' AS section, CAST(NULL AS VARCHAR) AS key, CAST(n AS BIGINT) AS cnt,
       CAST(NULL AS DOUBLE) AS rate FROM t
UNION ALL SELECT 'errors', NULL, CAST(e AS BIGINT),
       CASE WHEN n = 0 THEN 0.0 ELSE 100.0 * e / n END FROM t
UNION ALL SELECT 'top_path', key, CAST(cnt AS BIGINT), NULL FROM p
  QUALIFY row_number() OVER (ORDER BY cnt DESC, f, key) <= 5
UNION ALL SELECT 'top_ip', key, CAST(cnt AS BIGINT), NULL FROM i
  QUALIFY row_number() OVER (ORDER BY cnt DESC, f, key) <= 5
UNION ALL SELECT 'hour', substr("timestamp", 12, 2), CAST(count(*) AS BIGINT), NULL
  FROM web_logs GROUP BY 2
"""
