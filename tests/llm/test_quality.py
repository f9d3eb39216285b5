import os

import duckdb
import numpy as np

from sluice.llm.quality import Trees, fit_quality, fit_trees, score_quality, text_features
from sluice.llm.queries import quality_scores


def test_held_out_accuracy(spark, tables_dir):
    path = os.path.join(tables_dir, "labels.parquet")
    labels = dict(duckdb.connect().execute(f"SELECT doc_id, quality FROM read_parquet('{path}')").fetchall())
    rows = quality_scores(spark, tables_dir).collect()
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
    test = [(r.predicted, labels[r.doc_id]) for r in rows if r.held_out and r.doc_id in labels]
    assert len(test) > 50 and np.mean([a == b for a, b in test]) > 0.95


def test_trees_learn_an_interaction():
    rows = np.random.default_rng(1).uniform(size=(4_000, 3))
    labels = ((rows[:, 0] > 0.5) != (rows[:, 2] > 0.3)).astype(float)
    model = fit_trees(rows[:3_000], labels[:3_000])
    assert np.mean((model.score(rows[3_000:]) > 0.5) == labels[3_000:]) > 0.95


def test_flat_trees_are_walked_as_written():
    trees = Trees(np.array([[0, 1, 0]]), np.array([[0.5, 0.5, 0.8]]), np.array([[1.0, 2.0, 3.0, 4.0]]), 0.0)
    rows = np.array([[0.1, 0.1], [0.1, 0.9], [0.7, 0.0], [0.9, 0.0]])
    assert np.allclose(np.log(trees.score(rows) / (1 - trees.score(rows))), [1, 2, 3, 4])


def test_odd_rows(spark, odd_docs, no_docs):
    assert text_features([None, b""]).tolist() == np.zeros((2, text_features([]).shape[1])).tolist()
    no_labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, quality int")
    model = fit_quality(odd_docs, no_labels)
    rows = score_quality(odd_docs, model).collect()
    assert len(rows) == 9 and {r.score for r in rows} == {0.5}
    one_class = spark.createDataFrame([(i, 1) for i in range(9)], "doc_id long, quality int")
    assert all(r.predicted == 1 for r in score_quality(odd_docs, fit_quality(odd_docs, one_class)).collect())
    assert score_quality(no_docs, model).count() == 0
