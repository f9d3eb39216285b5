"""Purchase funnel: how many users take each step towards a purchase, in order and in time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.sources.tables import read_table

STEPS = ("view", "click", "add_to_cart", "purchase")


def count_funnel(events: DataFrame, steps: Sequence[str] = STEPS, window_days: int = 7) -> DataFrame:
    """One row per step: the users who reach it, and their share of those of the first step.

    A user reaches a step with one event for it and for each step before it, every one later than
    the last and all within ``window_days`` of the first; other events may lie between. A repeated
    event_id counts once. For each event the latest possible first event of such a chain is carried
    along. A chain spans at most two windows' lengths counted from a fixed day, so a very active
    user is split into as many groups as there are windows.
    """
    length = window_days * 86_400_000_000
    at = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("ts"))
    rows = (events.where(F.col("event_type").isin(*steps)).dropDuplicates(["event_id"])
            .select("user_id", "event_type", at.alias("at")).distinct()
            .withColumn("block", F.floor(F.col("at") / length)))
    rows = rows.withColumn("block", F.explode(F.array(F.col("block"), F.col("block") + 1)))
    earlier = Window.partitionBy("user_id", "block").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    for i, step in enumerate(steps):
        begun = F.col("at") if i == 0 else F.max(f"first_{i - 1}").over(earlier)
        rows = rows.withColumn(f"first_{i}", F.when((F.col("event_type") == step) & (F.col("at") - begun <= length), begun))
    reached = rows.groupBy("user_id").agg(*[F.count(f"first_{i}").alias(f"n_{i}") for i in range(len(steps))])
    users = reached.agg(*[F.count_if(F.col(f"n_{i}") > 0).alias(f"u_{i}") for i in range(len(steps))])
    lines = F.array(*[F.struct(F.lit(i + 1).alias("step"), F.lit(step).alias("event_type"), F.col(f"u_{i}").alias("users"),
                               F.try_divide(F.col(f"u_{i}"), F.col("u_0")).alias("rate")) for i, step in enumerate(steps)])
    return users.select(F.inline(lines))


def purchase_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return count_funnel(read_table(spark, tables_dir, "app_events"))


# ---- reference SQL (DuckDB dialect) over the same tables, for checking the job above ---

PURCHASE_FUNNEL_REFERENCE_SQL = """
WITH e AS (SELECT DISTINCT user_id, event_type, ts FROM app_events),
c1 AS (SELECT user_id, ts AS first, ts FROM e WHERE event_type = 'view'),
c2 AS (SELECT e.user_id, max(first) AS first, e.ts FROM e JOIN c1 ON e.user_id = c1.user_id AND e.ts > c1.ts
       WHERE event_type = 'click' GROUP BY ALL),
c3 AS (SELECT e.user_id, max(first) AS first, e.ts FROM e JOIN c2 ON e.user_id = c2.user_id AND e.ts > c2.ts
       WHERE event_type = 'add_to_cart' GROUP BY ALL),
c4 AS (SELECT e.user_id, max(first) AS first, e.ts FROM e JOIN c3 ON e.user_id = c3.user_id AND e.ts > c3.ts
       WHERE event_type = 'purchase' GROUP BY ALL),
u AS (SELECT 1 AS step, 'view' AS event_type, count(DISTINCT user_id) AS users FROM c1
      UNION ALL SELECT 2, 'click', count(DISTINCT user_id) FROM c2 WHERE ts - first <= INTERVAL 7 DAY
      UNION ALL SELECT 3, 'add_to_cart', count(DISTINCT user_id) FROM c3 WHERE ts - first <= INTERVAL 7 DAY
      UNION ALL SELECT 4, 'purchase', count(DISTINCT user_id) FROM c4 WHERE ts - first <= INTERVAL 7 DAY)
SELECT step, event_type, users, users / nullif(first_value(users) OVER (ORDER BY step), 0) FROM u
"""
