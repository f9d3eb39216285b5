import os
import sys

import duckdb

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

from corpus_pipeline import STAGES, drop_copies, drop_near_copies, mix_to_weights, run
from sluice.sources.stored import store
from sluice.sources.tables import read_table


def test_stages_take_and_return_documents(spark, tables_dir):
    docs = read_table(spark, tables_dir, "documents")
    sizes = [docs.count()]
    for _, stage in STAGES[:-1]:
        kept = store(stage(spark, docs, tables_dir))
        assert kept.columns == docs.columns
        docs = kept
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] > sizes[2] > sizes[3] > 0.5 * sizes[0] and sizes[4] != sizes[3]
    path = os.path.join(tables_dir, "labels.parquet")
    good = {i for i, in duckdb.connect().execute(f"SELECT doc_id FROM read_parquet('{path}') WHERE quality = 1").fetchall()}
    kept = {r.doc_id for r in STAGES[0][1](spark, read_table(spark, tables_dir, "documents"), tables_dir).collect()}
    assert len(good - kept) <= 0.01 * len(good)


def test_run_packs_every_token(spark, tables_dir):
    pieces = run(spark, tables_dir)
    assert pieces.where("length * 4 != octet_length(ids)").count() == 0
    assert pieces.groupBy("sequence_id").sum("length").where("`sum(length)` > 2048").count() == 0
    assert pieces.count() > 0


def test_repeated_rows(spark, tables_dir):
    """Made-up documents, of which one was delivered four times."""
    text = lambda i: " ".join(f"w{i}x{n}" for n in range(20))
    rows = [(i, text(i), "a") for i in range(6)] + [(3, text(3), "a")] * 3
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for stage in (drop_copies, drop_near_copies):
        assert sorted(r.doc_id for r in stage(spark, docs, tables_dir).collect()) == list(range(6))
    # One source is its own target, so each row is taken once.
    mixed = mix_to_weights(spark, docs, tables_dir).collect()
    assert sorted(tuple(r) for r in mixed) == sorted(rows)


def test_documents_without_ids_stay(spark, tables_dir):
    """Made-up documents, most without an id; two of those are the same row."""
    text = lambda i: " ".join(f"w{i}x{n}" for n in range(20))
    rows = [(1, text(1), "a"), (None, text(2), "a"), (None, text(3), None), (None, text(3), None), (None, text(1), "a"), (2, None, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for stage in (drop_copies, drop_near_copies):
        kept = stage(spark, docs, tables_dir)
        assert kept.columns == docs.columns
        rows = sorted((r.text or "", r.doc_id) for r in kept.collect())
        assert [t for t, _ in rows] == ["", text(1), text(2), text(3)] and rows[1][1] == 1
    for _, stage in STAGES[1:]:
        assert stage(spark, docs.where("false"), tables_dir).count() == 0
