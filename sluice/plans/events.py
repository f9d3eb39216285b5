"""Event-statistics jobs over ``app_events`` and their cross-check."""

from __future__ import annotations

from sluice.operators import events as ev
from sluice.operators.reconcile import assert_agree, reconcile
from sluice.sources.tables import read_table
from sluice.sources.stored import store


def app_events(spark, tables_dir):
    return read_table(spark, tables_dir, "app_events")


def event_stats(spark, tables_dir):
    return ev.event_stats(app_events(spark, tables_dir))


def event_stats_sql(spark, tables_dir):
    return ev.event_stats_sql(app_events(spark, tables_dir))


def event_type_counts(spark, tables_dir):
    return ev.event_type_counts(app_events(spark, tables_dir))


def reconcile_results(spark, tables_dir):
    """Differences between the DataFrame and the SQL front end (empty when they agree)."""
    events = app_events(spark, tables_dir)
    return reconcile(ev.event_stats(events), ev.event_stats_sql(events), ["event_type"])


def event_query_check(spark, tables_dir):
    """Event statistics, checked against the SQL front end; raises when they disagree."""
    events = app_events(spark, tables_dir)
    stats = store(ev.event_stats(events), "event_stats")
    assert_agree(stats, ev.event_stats_sql(events), ["event_type"])
    return stats.orderBy(stats["cnt"].desc(), stats["event_type"].asc_nulls_last())


# Reference SQL (DuckDB dialect) over the same tables, for checking the jobs above.
EVENT_STATS_REFERENCE_SQL = """
SELECT event_type, CAST(count(*) AS BIGINT) AS cnt, avg(amount) AS avg_amount
FROM app_events WHERE amount > 0 GROUP BY event_type
ORDER BY cnt DESC, event_type ASC NULLS LAST
"""

EVENT_TYPE_COUNTS_REFERENCE_SQL = """
SELECT event_type, CAST(count(*) AS BIGINT) AS cnt FROM app_events GROUP BY event_type
"""
