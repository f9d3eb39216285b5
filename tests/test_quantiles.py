"""Exact quantiles agree with NumPy's linear interpolation on both ranking paths."""

import numpy as np
import pytest

from sluice.functions.quantiles import exact_quantiles, running_total

PROBS = {"q0": 0.0, "q1": 0.25, "med": 0.5, "q3": 0.75, "q4": 1.0}


@pytest.mark.parametrize("small_rows", [None, 1])
def test_grouped_quantiles_match_numpy(spark, small_rows):
    rng = np.random.default_rng(7)
    rows = []
    for g, n in (("hot", 3000), ("b", 7), ("c", 2), ("d", 1)):
        vals = rng.integers(0, 50, size=n).astype(float)
        rows += [(g, float(v)) for v in vals]
    rows += [("b", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r for r in exact_quantiles(df, "v", PROBS, ["g"],
                                              small_rows=small_rows).collect()}
    for g in ("hot", "b", "c", "d"):
        vals = np.array([v for gg, v in rows if gg == g and v is not None])
        for name, p in PROBS.items():
            assert got[g][name] == pytest.approx(np.quantile(vals, p), rel=1e-12, abs=1e-12)
        assert got[g]["n"] == len(vals)


def test_even_count_median_is_mean_of_middle(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "v double")
    assert exact_quantiles(df, "v", {"m": 0.5}).first()["m"] == 2.5


def test_running_total_split_path_matches_single_window(spark):
    df = spark.createDataFrame([(i, i % 7) for i in range(500)], "k int, w int")
    a = {r["k"]: r["cum_after"] for r in running_total(df, "k", "w").collect()}
    b = {r["k"]: r["cum_after"] for r in running_total(df, "k", "w", small_rows=1,
                                                       partitions=5).collect()}
    assert a == b
