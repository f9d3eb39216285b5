"""Whole jobs on a few made-up rows with answers worked out by hand."""

import json

import pytest

from sluice.operators.gates import MissingColumnsError, missing_columns, require_columns
from sluice.plans import sales, users


@pytest.fixture()
def tables(spark, scratch):
    """A folder of tables with two user pages, six product keys and a few orders."""
    user = {"id": 1, "username": "ann", "email": "ann@example.org", "age": 30, "is_active": True, "signup_date": "2026-01-02",
            "profile": {"country": "NO", "tier": "free", "score": 5}, "tags": ["x"]}
    page = {"status": "ok", "count": 3, "results": [user, {**user, "age": 130, "email": "ann"}, {**user, "id": "2"}]}
    spark.createDataFrame([(1, json.dumps(page)), (2, "[]")], "page_id long, payload string").selectExpr(
        "page_id", "TIMESTAMP_NTZ '2026-02-01 00:00:00' AS fetched_at", "payload").write.parquet(f"{scratch}/user_pages.parquet")
    spark.createDataFrame([(i, k) for i, k in enumerate((1, 2, 2, 3, 4))], "request_id long, key_id long").selectExpr(
        "*", "TIMESTAMP_NTZ '2026-02-01 00:00:00' AS requested_at").write.parquet(f"{scratch}/fetch_keys.parquet")
    body = '{"id": %d, "name": "Pot", "category": " Home ", "price": %s}'
    spark.createDataFrame([(1, 1, 200, body % (1, "2.5"), 9), (2, 1, 503, None, 9), (2, 2, 200, body % (2, "3"), 9),
                           (3, 1, 200, body % (3, "-1"), 9)],
                          "product_id long, attempt int, status int, body string, latency_ms int").write.parquet(
        f"{scratch}/product_service.parquet")
    spark.createDataFrame([("o1", "2026-01-01\n", "1\n"), ("o2", "2026-01-01", "2")], "order_id string, order_date string, quantity string") \
        .selectExpr("*", "'' AS region", "'Tea' AS category", "'5' AS unit_price", "'0' AS discount",
                    "TIMESTAMP_NTZ '2026-02-01 00:00:00' AS ingested_at").write.parquet(
        f"{scratch}/shop_orders.parquet")
    return scratch


def test_users(spark, tables):
    assert sorted((r.record_index, r.loc, r.type) for r in users.validation_errors(spark, tables).collect()) == [
        (1, "age", "less_than_equal"), (1, "email", "value_error"), (2, "id", "int_type")]
    assert tuple(users.validation_summary(spark, tables).first()) == (3, 1, 2)
    assert tuple(users.validation_report(spark, tables).first()) == (2, 1, 3, 1, 2)


def test_orders(spark, tables):
    assert [tuple(r) for r in sales.table_shape(spark, tables).collect()] == [
        (i, name, "string", 2) for i, name in enumerate(
            ("order_id", "order_date", "quantity", "region", "category", "unit_price", "discount"), 1)] + [
        (8, "ingested_at", "timestamp_ntz", 2)]
    rows = {r.order_id: r for r in sales.normalize_types(spark, tables).collect()}
    assert rows["o1"].order_date is None and rows["o2"].order_date is not None  # a date with a line end is none
    assert (rows["o1"].quantity, rows["o2"].quantity) == (1.0, 2.0)  # white space around a number is removed


def test_required_columns(spark):
    table = spark.range(1)
    assert missing_columns(table, ["id", "b", "a", "b"]) == ["a", "b"]
    assert require_columns(table, ["id"]) is table
    with pytest.raises(MissingColumnsError, match="report needs columns that are missing: .'day'."):
        require_columns(table, ["day", "id"], "report")


def test_approximate_variants_agree_on_few_values(spark, tables_dir):
    exact = {r.category: tuple(r)[1:] for r in sales.category_summary(spark, tables_dir).collect()}
    near = {r.category: tuple(r)[1:] for r in sales.category_summary_approx(spark, tables_dir).collect()}
    assert exact.keys() == near.keys()
    for category, row in exact.items():
        assert near[category] == pytest.approx(row, rel=0.05)
    clipped = [r.quantity for r in sales.winsorize(spark, tables_dir).collect() if r.quantity is not None]
    about = [r.quantity for r in sales.winsorize_approx(spark, tables_dir).collect() if r.quantity is not None]
    assert len(clipped) == len(about) and max(about) == pytest.approx(max(clipped), rel=0.05)
