"""Cleaning operators on small hand-made order tables with known answers."""

import datetime

from pyspark.sql import functions as F

from sluice.operators import clean
from sluice.plans.sales import clean_orders

# Made up for the tests: two categories with gaps, a negative price and one far too large order.
ORDERS = [
    ("T1", "2026-05-01", "Oslo", "Tea", "1", "20", "0"),
    ("T2", "2026-05-02", "Lyon", "Tea", "3", "24", "0.5"),
    ("T3", "2026-05-03", None, "Tea", None, None, None),
    ("T4", "2026-05-04", "Oslo", "Tea", "5", "28", "0.25"),
    ("T5", "2026-05-06", "Lyon", "Tea", "7", None, "0"),
    ("L1", "2026-05-08", "Oslo", "Lamp", "2", "30", "0.5"),
    ("L2", "2026-05-09", "Lyon", "Lamp", "6", "-90", "0"),
    ("L3", None, "Oslo", "Lamp", "8", "32", None),
    ("L4", "2026-05-10", "Lyon", "Lamp", "200", "900", "0"),
]
SCHEMA = ("order_id string, order_date string, region string, category string, "
          "quantity string, unit_price string, discount string")


def small(spark):
    return spark.createDataFrame(ORDERS, SCHEMA)


def by_id(df, col):
    return {r["order_id"]: r[col] for r in df.collect()}


def test_normalize_types_parses_and_never_fails(spark):
    rows = [("X1", "2026-2-3", " 4 ", "3.0", "5%"), ("X2", "2026-02-30", "two", "12,500", "0.1"),
            ("X3", "2026/02/03", "", "-125000", None), ("X4", "unknown", "NaN", "1d", "0")]
    df = spark.createDataFrame(rows, "order_id string, order_date string, quantity string, "
                                     "unit_price string, discount string")
    out = {r["order_id"]: r for r in clean.normalize_types(df).collect()}
    assert out["X1"]["order_date"] == datetime.datetime(2026, 2, 3)
    assert out["X1"]["quantity"] == 4.0 and out["X1"]["unit_price"] == 3.0
    assert out["X1"]["discount"] is None
    assert out["X2"]["order_date"] is None and out["X2"]["quantity"] is None
    assert out["X2"]["unit_price"] is None
    assert out["X3"]["order_date"] is None and out["X3"]["unit_price"] == -125000.0
    assert out["X4"]["quantity"] is None and out["X4"]["unit_price"] is None


def test_clean_price_fills_non_positive_with_group_median(spark):
    typed = clean.normalize_types(small(spark))
    prices = by_id(clean.clean_price(typed), "unit_price")
    assert (prices["T3"], prices["T5"]) == (24.0, 24.0)  # of 20, 24, 28
    assert prices["L2"] == 32.0  # of 30, 32, 900


def test_imputation_fills_region_discount_and_date(spark):
    filled = clean.impute_group_median(clean.normalize_types(small(spark)), ["discount"])
    filled = clean.fill_constant(filled, "region", "elsewhere")
    filled = clean.impute_median_timestamp(filled, "order_date")
    rows = {r["order_id"]: r for r in filled.collect()}
    assert (rows["T3"]["region"], rows["T3"]["discount"]) == ("elsewhere", 0.125)
    assert rows["L3"]["discount"] == 0.0
    assert rows["L3"]["order_date"] == datetime.datetime(2026, 5, 5)


def test_median_date_can_fall_at_noon(spark):
    df = spark.createDataFrame([("p", None), ("q", "2026-07-13"), ("r", "2026-07-10")],
                               "order_id string, order_date string")
    out = by_id(clean.impute_median_timestamp(clean.normalize_types(df), "order_date"),
                "order_date")
    assert out["p"] == datetime.datetime(2026, 7, 11, 12, 0)


def test_winsorize_moves_both_tails_to_the_fences(spark):
    # Quartiles 6 and 10, so the fences are 0 and 16.
    df = spark.createDataFrame([(float(v),) for v in (8, 60, 5, 11, -70, 6, 9, 7, 10)] + [(None,)],
                               "q double")
    values = [r["q"] for r in clean.winsorize(df, ["q"]).collect()]
    assert values.count(None) == 1
    assert sorted(v for v in values if v is not None) == [0, 5, 6, 7, 8, 9, 10, 11, 16]


def test_remove_outliers_caps_prices_and_whole_quantities(spark):
    # Price quartiles 42 and 46, quantity quartiles 12 and 16: nothing may pass 52 and 22.
    rows = [(f"r{i}", float(10 + i), float(40 + i)) for i in range(8)] + [("big", 500.0, 9000.0)]
    out = clean.remove_outliers(spark.createDataFrame(
        rows, "order_id string, quantity double, unit_price double"))
    assert dict(out.dtypes)["quantity"] == "bigint"
    big = out.where("order_id = 'big'").first()
    assert (big["unit_price"], big["quantity"]) == (52.0, 22)
    assert by_id(out, "unit_price")["r3"] == 43.0


def test_whole_cleaning_recipe(spark):
    """Medians fill the gaps by category, then prices stay in 15 to 39 and quantities below 13."""
    managers = spark.createDataFrame([("Oslo", "Ida")], "region string, manager string")
    out = {r["order_id"]: r for r in clean_orders(small(spark), managers).collect()}
    want = {"T1": (20, 1, 20), "T2": (24, 3, 36), "T3": (24, 4, 84), "T4": (28, 5, 105),
            "T5": (24, 7, 168), "L1": (30, 2, 30), "L2": (15, 6, 90), "L3": (32, 8, 256),
            "L4": (39, 13, 507)}
    assert {k: (r["unit_price"], r["quantity"], r["amount"]) for k, r in out.items()} == want
    assert out["L3"]["order_date"] == datetime.datetime(2026, 5, 5)
    assert (out["T1"]["manager"], out["T2"]["manager"], out["T3"]["manager"]) == ("Ida", None, None)


def test_clipping_keeps_nulls(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (None,), (3.0,)], "q double")
    assert [r["q"] for r in clean.winsorize(df, ["q"]).collect()].count(None) == 1


def test_rounding_is_half_to_even(spark):
    from sluice.functions.numbers import round_half_even
    df = spark.createDataFrame([(0.5,), (1.5,), (2.5,), (2.675,)], "x double")
    got = [r[0] for r in df.select(round_half_even(F.col("x"))).collect()]
    assert got == [0.0, 2.0, 2.0, 3.0]
