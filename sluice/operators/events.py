"""Event statistics through two query front ends: the DataFrame API and SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Positive-amount events per type, most frequent first; the same query as SQL text.
EVENT_STATS_SQL = """
SELECT event_type, count(*) AS cnt, avg(amount) AS avg_amount
FROM {events}
WHERE amount > 0
GROUP BY event_type
ORDER BY cnt DESC, event_type ASC NULLS LAST
"""


def event_stats(events: DataFrame) -> DataFrame:
    """Count and mean amount per exact event type over rows with ``amount > 0``."""
    return (events.where(F.col("amount") > 0)
            .groupBy("event_type")
            .agg(F.count(F.lit(1)).alias("cnt"), F.avg("amount").alias("avg_amount"))
            .orderBy(F.col("cnt").desc(), F.col("event_type").asc_nulls_last()))


def event_stats_sql(events: DataFrame) -> DataFrame:
    """:func:`event_stats` written as one SQL statement over the event table."""
    return events.sparkSession.sql(EVENT_STATS_SQL, events=events)


def event_type_counts(events: DataFrame) -> DataFrame:
    """Rows per exact event type, every amount included; NULL is its own type."""
    return events.groupBy("event_type").agg(F.count(F.lit(1)).alias("cnt"))
