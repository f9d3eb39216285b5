"""Visits and customer activity on small tables made up for these tests."""

from datetime import datetime

from sluice.plans import customers, visits
from tests.helpers import assert_same_rows, duckdb_rows


def test_visits_match_reference_sql(spark, tables_dir):
    assert_same_rows(visits.site_visits(spark, tables_dir),
                     duckdb_rows(tables_dir, visits.SITE_VISITS_REFERENCE_SQL, ["web_logs"]))


def test_visit_crosses_midnight_and_ends_after_the_gap(spark):
    lines = [("a", None, "2024-05-01T23:50:00", "200"), ("a", None, "2024-05-02T00:20:00", "503"),
             ("a", None, "2024-05-02T00:20:00", "503"), ("a", None, "2024-05-02T00:50:01", "200"),
             ("a", "x", "2024-05-02T00:00:00", "500"), ("a", "x", "2024-02-30T00:00:00", "500"),
             ("a", "x", "2024-05-02T00:00:60", "500"), ("a", "x", None, "500")]
    logs = spark.createDataFrame(lines, "ip string, user_agent string, timestamp string, status string")
    at = datetime.fromisoformat
    assert_same_rows(visits.group_visits(logs), [
        ("a", None, at("2024-05-01T23:50:00"), at("2024-05-02T00:20:00"), 3, 2),
        ("a", None, at("2024-05-02T00:50:01"), at("2024-05-02T00:50:01"), 1, 0),
        ("a", "x", at("2024-05-02T00:00:00"), at("2024-05-02T00:00:00"), 1, 1)])


def test_activity_uses_the_latest_profile_and_each_event_once(spark):
    valid = spark.createDataFrame([(1, 0, 7, "NO", "free"), (2, 0, 7, "NO", "pro"), (2, 1, 8, "NO", "pro")],
                                  "page_id long, record_index long, id long, country string, tier string")
    pages = spark.createDataFrame([(1, datetime(2024, 1, 1)), (2, datetime(2024, 1, 2))],
                                  "page_id long, fetched_at timestamp")
    events = spark.createDataFrame(
        [(1, 7, "purchase", 5.0), (1, 7, "purchase", 5.0), (2, 7, "refund", None), (3, 9, "PURCHASE", 4.0),
         (4, 9, None, 1.0)], "event_id long, user_id long, event_type string, amount double")
    out = customers.activity_by_profile(customers.current_profiles(valid, pages), events)
    assert_same_rows(out, [("NO", "pro", 2, 1, 2, 5.0, 0.0), (None, None, 1, 1, 2, 0.0, 0.0)])
