"""Statistics and modelling operators on small made-up tables."""

import math

import pytest
from pyspark.sql import functions as F

from sluice.operators import ml, stats


def _t_two_sided(t, nu, steps=20000):
    """Two-sided Student-t tail by Simpson integration of the density over [0, |t|]."""
    c = math.exp(math.lgamma((nu + 1) / 2) - math.lgamma(nu / 2)) / math.sqrt(nu * math.pi)
    h = abs(t) / steps
    f = [c * (1 + (i * h) ** 2 / nu) ** (-(nu + 1) / 2) for i in range(steps + 1)]
    area = h / 3 * (f[0] + f[-1] + 4 * sum(f[1:-1:2]) + 2 * sum(f[2:-1:2]))
    return 1 - 2 * area


def test_welch_statistics_and_p_value(spark):
    rows = [(1, v) for v in (1.0, 2.0, 3.0, 4.0)] + [(0, v) for v in (2.0, 4.0, 6.0, 8.0, 10.0)]
    df = spark.createDataFrame(rows, "churn int, x double")
    r = stats.welch_t_test(df, "x", "churn").first()
    a, b = (5 / 3) / 4, 10 / 5
    assert r["n1"] == 4 and r["n2"] == 5
    assert r["t_stat"] == pytest.approx(-3.5 / math.sqrt(a + b), rel=1e-12)
    assert r["df"] == pytest.approx((a + b) ** 2 / (a * a / 3 + b * b / 4), rel=1e-12)
    assert r["p_value"] == pytest.approx(_t_two_sided(r["t_stat"], r["df"]), rel=1e-6)


def test_chi_square_with_and_without_correction(spark):
    rows = [("a", 0)] * 10 + [("a", 1)] * 20 + [("b", 0)] * 30 + [("b", 1)] * 40
    cells = stats.contingency_cells(spark.createDataFrame(rows, "k string, y int"), "k", "y")
    r = stats.chi_square_test(cells, "k", "y").first()
    assert r["dof"] == 1
    assert r["chi2"] == pytest.approx(0.4464, rel=1e-3)  # Yates-corrected statistic
    rows3 = rows + [("c", 0)] * 5 + [("c", 1)] * 25
    cells3 = stats.contingency_cells(spark.createDataFrame(rows3, "k string, y int"), "k", "y")
    r3 = stats.chi_square_test(cells3, "k", "y").first()
    assert r3["dof"] == 2 and 0.0 <= r3["p_value"] <= 1.0


def test_zero_cells_are_kept(spark):
    rows = [("a", 0), ("a", 1), ("b", 0)]
    cells = {(r[0], r[1]): r[2] for r in stats.contingency_cells(
        spark.createDataFrame(rows, "k string, y int"), "k", "y").collect()}
    assert cells[("b", 1)] == 0 and len(cells) == 4


def test_roc_auc_matches_pair_count(spark):
    rows = [(0.1, 0), (0.4, 0), (0.35, 1), (0.8, 1), (0.4, 1), (0.4, 0)]
    r = stats.roc_auc(spark.createDataFrame(rows, "s double, y int"), "s", "y").first()
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    assert r["auc"] == pytest.approx(wins / (len(pos) * len(neg)))


def test_stratified_split_sizes_and_determinism(spark):
    rows = [(f"id{i:04d}", 1 if i % 5 == 0 else 0) for i in range(997)] + [("dup", 0), ("dup", 0)]
    df = spark.createDataFrame(rows, "customer_id string, churn int")
    a = ml.stratified_split(df)
    test = a.where(F.col("split") == "test")
    n = len(rows)
    assert test.count() == -(-2 * n // 10)
    for c in (0, 1):
        n_c = sum(1 for _, y in rows if y == c)
        share = test.where(F.col("churn") == c).count()
        exact = -(-2 * n // 10) * n_c / n
        assert int(exact) <= share <= int(exact) + 1
    b = ml.stratified_split(df.repartition(7))
    key = ["customer_id", "split"]
    assert sorted(a.select(key).collect()) == sorted(b.select(key).collect())


def test_folds_balanced_within_class(spark):
    rows = [(f"id{i}", i % 3 == 0) for i in range(301)]
    df = spark.createDataFrame([(k, int(y)) for k, y in rows], "customer_id string, churn int")
    folds = ml.stratified_folds(df).groupBy("churn", "fold").count().collect()
    for c in (0, 1):
        sizes = [r["count"] for r in folds if r["churn"] == c]
        assert len(sizes) == 3 and max(sizes) - min(sizes) <= 1


def test_feature_fit_uses_fitting_rows_only(spark):
    rows = [("a", 0, 1.0, "M", "x"), ("b", 1, 3.0, "F", None), ("c", 0, None, "F", "y")]
    df = spark.createDataFrame(rows, "customer_id string, churn int, v double, g string, "
                                     "p string")
    st = ml.fit_feature_stats(df, ["v"], ["g", "p"])
    assert st["medians"]["v"] == 2.0
    assert st["modes"] == {"g": "F", "p": "x"}
    assert st["categories"] == {"g": ["F", "M"], "p": ["x", "y"]}
    unseen = spark.createDataFrame([("z", 0, None, "Q", None)], df.schema)
    enc = unseen.select(ml.one_hot_array(st).alias("e")).first()["e"]
    assert enc == [0.0, 0.0, 1.0, 0.0]


def test_classification_report_zero_division(spark):
    df = spark.createDataFrame([(0, 0), (0, 0), (1, 0)], "churn int, prediction int")
    rows = {r[0]: r for r in ml.confusion_report(df)}
    assert rows["1"][1] == 0.0 and rows["1"][3] == 0.0
    assert rows["accuracy"][3] == pytest.approx(2 / 3)


def test_hot_copy_group_is_split_exactly(spark):
    rows = [(f"id{i:04d}", i % 4 == 0) for i in range(400)] + [("hot", False)] * 200
    df = spark.createDataFrame([(k, int(y)) for k, y in rows], "customer_id string, churn int")
    split = ml.stratified_split(df)
    assert split.count() == len(rows)
    test = split.where(F.col("split") == "test")
    assert test.count() == -(-2 * len(rows) // 10)
    folds = ml.stratified_folds(split.where(F.col("split") == "train").drop("split"))
    assert folds.count() == len(rows) - test.count()
    sizes = folds.groupBy("churn", "fold").count().collect()
    for c in (0, 1):
        s = [r["count"] for r in sizes if r["churn"] == c]
        assert max(s) - min(s) <= 1


def test_expand_copies_in_chunks(spark):
    df = spark.createDataFrame([("a", 23), ("b", 1), ("c", 0)], "k string, n bigint")
    out = ml.expand_copies(df, "n", chunk=7)
    got = {r["k"]: r["count"] for r in out.groupBy("k").count().collect()}
    assert got == {"a": 23, "b": 1}
