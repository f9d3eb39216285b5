"""Order intake on order rows made up for this test."""

from datetime import date

from sluice.plans.intake import check_orders, validate_orders
from sluice.sources.tables import read_table

SCHEMA = ("order_id string, order_date string, region string, category string, quantity string, "
          "unit_price string, discount string, ingested_at timestamp_ntz")


def test_bad_values_fail_their_row_only(spark, scratch):
    rows = [("1", "2024-2-9", "East", " Tea ", "3.0", " 4.5", None, None),
            ("2", "2024-02-30", "NA", "Tea", "99999999999999999999", "0", "5%", None),
            ("3", None, None, None, "2.5", "two", "null", None)]
    out = check_orders(spark.createDataFrame(rows, SCHEMA), f"{scratch}/out").orderBy("order_id").collect()
    assert tuple(out[0]) == ("1", None, date(2024, 2, 9), "East", "tea", 3, 4.5, 0.0, [])
    assert [tuple(e) for e in out[1]["errors"]] == [
        ("order_date", "date_parsing"), ("region", "missing"), ("quantity", "int_parsing"),
        ("unit_price", "greater_than"), ("discount", "float_parsing")]
    assert [tuple(e) for e in out[2]["errors"]] == [
        ("order_date", "missing"), ("region", "missing"), ("category", "missing"),
        ("quantity", "int_parsing"), ("unit_price", "float_parsing")]
    assert set(out[1][2:8]) == {None}
    rejects = spark.read.parquet(f"{scratch}/out/rejects").select("original.*")
    assert sorted(map(tuple, rejects.collect())) == rows[1:]
    assert spark.read.parquet(f"{scratch}/out/valid").count() == 1


def test_every_order_is_returned(spark, tables_dir):
    out = validate_orders(spark, tables_dir)
    assert out.count() == read_table(spark, tables_dir, "shop_orders").count()
    assert 0 < out.where("size(errors) = 0").count() < out.count()
