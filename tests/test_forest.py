"""Forests whose trees are a table: large nodes, depth limits and leaf sizes, on made-up rows."""

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from sluice.operators import forest, ml


@pytest.fixture(scope="module")
def rows(spark):
    draw = [F.pmod(F.xxhash64("id", F.lit(i)), F.lit(40)).cast("double") for i in range(5)]
    table = spark.range(3000).select(array_to_vector(F.array(*draw)).alias("features"),
                                     (draw[0] + draw[1] + draw[2] > 60).cast("double").alias("label"))
    bins = forest.fit_bins(table)
    return forest.counted(forest.binned(table, bins)).localCheckpoint()


def scores(rows, trees, setting, num_trees=6):
    return {bytes(r.code): r.p0 for r in forest.votes(rows, trees, [setting], num_trees).collect()}


def test_nodes_split_over_all_tasks_give_the_same_forest(rows, monkeypatch):
    whole = scores(rows, forest.grow_forest(rows, 5, [2], 30, 6, 42), (30, 2))
    monkeypatch.setattr(forest, "NODE_ROWS", 400)
    trees = forest.grow_forest(rows.repartition(5), 5, [2], 30, 6, 42)
    assert trees.where("root > 0").count() > 6 and trees.agg(F.max(F.length("nodes"))).first()[0] < 400 * 2 * forest.NODE.itemsize
    assert scores(rows, trees, (30, 2)) == whole and len(set(whole.values())) > 3
    ones = {bytes(r.code): r.ones / r.copies for r in rows.collect()}
    assert np.mean([(whole[code] > 0.5) == (share > 0.5) for code, share in ones.items()]) > 0.9


def test_a_forest_cut_at_a_depth_is_the_forest_of_that_limit(rows):
    deep, flat = (forest.grow_forest(rows, 5, [1, 20], depth, 6, 42) for depth in (30, 3))
    for leaf in (1, 20):
        assert scores(rows, deep, (3, leaf)) == scores(rows, flat, (3, leaf)) != scores(rows, deep, (30, leaf))


def test_leaves_keep_their_least_size_and_samples_their_mean():
    draw = forest.hashed(7, np.arange(20_000))
    codes = (forest.hashed(draw[:, None], np.arange(4)) % np.uint64(32)).astype(np.uint8)
    count = forest.drawn(draw, np.full(len(draw), 3))
    assert abs(count.mean() - 3) < 0.05 and abs(count.var() - 3) < 0.15
    assert abs(forest.drawn(draw, np.full(len(draw), 1000)).mean() - 1000) < 1
    nodes, = forest.grow(codes, count, count * (draw % np.uint64(3) == 0), forest.hashed(1), 0, [10], 30)
    at, = forest.walk(nodes, codes, [30])
    held = np.bincount(at, count, len(nodes))
    assert (held[nodes["left"] < 0] >= 10).all() and (nodes["left"] < 0).sum() > 100


def test_tuning_grows_one_forest_per_fold_for_all_depths(spark, monkeypatch):
    grown, grow = [], forest.grow_forest
    monkeypatch.setattr(forest, "grow_forest", lambda *args: grown.append(args[2:4]) or grow(*args))
    # Made-up subscribers, whose label follows their months.
    train = spark.range(300).selectExpr(
        "CAST(id % 3 AS INT) AS fold", "CAST(id % 7 < 3 AS DOUBLE) AS label", "id % 7 AS tenure_months", "id % 2 AS senior",
        "CAST(id % 11 AS DOUBLE) AS monthly_charges", "CAST(id % 13 AS DOUBLE) AS total_charges", "id % 5 AS num_services",
        "'a' AS gender", "'b' AS contract", "'c' AS payment_method")
    rows, _ = ml.grid_search(train, depths=(2, None), leaves=(2, 5), num_trees=5)
    assert grown[:3] == [((2, 5), 30)] * 3 and len(grown) == 4
    assert [r[:2] for r in rows] == [(2, 2), (2, 5), (None, 2), (None, 5)] and max(r[2] for r in rows) > 0.9
    assert [r[3] for r in rows].count(True) == 1


def test_leaf_sizes_grown_together_give_the_trees_of_each():
    draw = forest.hashed(11, np.arange(5_000))
    codes = (forest.hashed(draw[:, None], np.arange(6)) % np.uint64(32)).astype(np.uint8)
    count = forest.drawn(draw, np.ones(len(draw)))
    given = codes, count, count * (codes[:, 0] + codes[:, 1] + draw % np.uint64(16) > 40), forest.hashed(3), 0
    together = forest.grow(*given, [1, 5, 20], 30)
    for leaf, nodes in zip([1, 5, 20], together):
        alone, = forest.grow(*given, [leaf], 30)
        assert len(nodes) == len(alone) > 50
        for at, same in zip(forest.walk(nodes, codes, [2, 7, 30]), forest.walk(alone, codes, [2, 7, 30])):
            assert (nodes["vote"][at] == alone["vote"][same]).all()


def test_features_of_two_values_split_like_those_of_many():
    draw = forest.hashed(5, np.arange(5_000))
    codes = (forest.hashed(draw[:, None], np.arange(6)) % np.array([2, 2, 2, 2, 32, 32], np.uint64)).astype(np.uint8)
    count = forest.drawn(draw, np.ones(len(draw)))
    given = count, count * (codes[:, 4] + 20 * codes[:, 0] + draw % np.uint64(16) > 40), forest.hashed(3), 0, [1, 10], 30
    apart = np.where(codes[:, :4] == 1, 9, 0).astype(np.uint8)
    many = np.concatenate([apart, codes[:, 4:]], axis=1)
    for nodes, same in zip(forest.grow(codes, *given), forest.grow(many, *given)):
        assert len(nodes) > 50 and (nodes == same).all()
