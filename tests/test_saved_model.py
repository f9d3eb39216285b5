"""The churn model from tuning to scoring with its saved copy, with forests small enough for a test."""

import os

import pytest

from sluice.operators import ml
from sluice.plans import churn


@pytest.fixture(scope="module")
def small_grid():
    with pytest.MonkeyPatch.context() as patch:
        calls = []

        def grid_search(train):
            calls.append(1)
            return full(train, depths=(2, 4), leaves=(5,), num_trees=10)

        full = ml.grid_search
        patch.setattr(ml, "grid_search", grid_search)
        yield calls


@pytest.fixture(scope="module")
def model_dir(spark, small_grid):
    return churn.saved_model(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


def test_unlabelled_rows_are_scored_alone(spark, tables_dir, model_dir):
    rows = churn.subscribers(spark, tables_dir)
    one = rows.where("churn IS NULL").limit(1)
    # Made-up subscribers: one with nothing known, one with a contract never seen in training.
    odd = rows.limit(2).selectExpr(
        "concat('odd-', row_number() OVER (ORDER BY customer_id)) AS customer_id", "NULL AS gender", "senior", "tenure_months",
        "CAST(NULL AS DOUBLE) AS monthly_charges", "CAST(NULL AS DOUBLE) AS total_charges", "'Weekly' AS contract",
        "NULL AS payment_method", "num_services", "CAST(NULL AS BIGINT) AS churn")
    together = {r.customer_id: r for r in churn.score_unknown(rows.unionByName(odd).unionByName(one), model_dir).collect()}
    unknown = {r.customer_id for r in rows.where("churn IS NULL").collect()}
    assert set(together) == unknown | {"odd-1", "odd-2"} and unknown
    assert all(0 <= r.probability <= 1 and r.prediction == (r.probability > 0.5) for r in together.values())
    alone = churn.score_unknown(one, model_dir).first()
    assert alone.probability == together[alone.customer_id].probability
    assert churn.score_unknown(rows.where("churn IS NOT NULL"), model_dir).count() == 0


def test_contract_matters_more_than_gender(spark, tables_dir, model_dir):
    test = churn.split_rows(spark, tables_dir).where("split = 'test'").selectExpr("* EXCEPT (senior)", "0L AS senior")
    drops = {r.feature: r.auc_drop for r in churn.feature_reliance(test, model_dir, repeats=2).collect()}
    again = {r.feature: r.auc_drop for r in churn.feature_reliance(test, model_dir, ["contract"], repeats=2).collect()}
    assert len(drops) == 8 and drops["senior"] == 0 and drops["contract"] > max(drops["gender"], 0.01)
    assert again["contract"] > 0.01


def test_reloaded_model_scores_alike_and_the_study_tunes_once(spark, tables_dir, small_grid, scratch):
    before = len(small_grid)
    row = churn.churn_study_job(spark, tables_dir, f"{scratch}/study").first()
    assert len(small_grid) == before + 1
    assert row.test_auc > 0.6 and row.best_max_depth in (2, 4) and row.train_rows > 3 * row.test_rows
    both = spark.read.parquet(f"{scratch}/study/reload_check").collect()
    assert len(both) == row.test_rows and all(r.probability_fitted == r.probability_reloaded for r in both)
    report = {r.label: r for r in spark.read.parquet(f"{scratch}/study/classification_report").collect()}
    assert report["accuracy"].support == row.test_rows and 0.5 < report["accuracy"].f1 <= 1
