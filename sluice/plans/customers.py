"""Customer activity: product events matched to validated user profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.plans import users
from sluice.sources.tables import read_table


def current_profiles(valid: DataFrame, pages: DataFrame) -> DataFrame:
    """``(id, country, tier)`` of each valid user, from the page fetched last.

    Ties go to the larger page_id, then to the later record of a page.
    """
    newest = F.struct("fetched_at", "page_id", "record_index")
    return (valid.join(pages.select("page_id", "fetched_at"), "page_id")
            .groupBy("id").agg(F.max_by(F.struct("country", "tier"), newest).alias("profile"))
            .select("id", "profile.country", "profile.tier"))


def activity_by_profile(profiles: DataFrame, events: DataFrame) -> DataFrame:
    """Users, events, purchases and refunds per country and tier.

    Events of nobody in ``profiles`` form a row whose country and tier are null. An event
    delivered repeatedly counts once. Events are summed per user before the join, so a very
    active user is one row there.
    """
    def spent(kind: str):
        return F.sum(F.when(F.col("event_type") == kind, F.col("amount")))

    per_user = (events.dropDuplicates(["event_id"]).groupBy("user_id")
                .agg(F.count(F.lit(1)).alias("events"), spent("purchase").alias("purchases"),
                     spent("refund").alias("refunds")))
    both = profiles.join(per_user, F.col("id") == F.col("user_id"), "full")
    return both.groupBy("country", "tier").agg(
        F.count(F.coalesce("id", "user_id")).alias("users"), F.count("events").alias("active_users"),
        F.coalesce(F.sum("events"), F.lit(0)).cast("bigint").alias("events"),
        F.coalesce(F.sum("purchases"), F.lit(0.0)).alias("purchase_amount"),
        F.coalesce(F.sum("refunds"), F.lit(0.0)).alias("refund_amount"))


def spend_by_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    profiles = current_profiles(users.valid_users(spark, tables_dir), users.pages(spark, tables_dir))
    return activity_by_profile(profiles, read_table(spark, tables_dir, "app_events"))
