import os

import duckdb
import pytest


@pytest.fixture(scope="session")
def documents(tables_dir):
    """All (doc_id, text, source) of the small documents table."""
    path = os.path.join(tables_dir, "documents.parquet")
    return duckdb.connect().execute(
        f"SELECT doc_id, text, source FROM read_parquet('{path}') ORDER BY doc_id").fetchall()


@pytest.fixture()
def odd_docs(spark):
    """Made-up rows: nulls, empty and blank texts, repeated rows, a long text, clashing columns."""
    rows = [(1, "one two  three", "b", "x"), (2, "one two\nthree", "b", "x"), (3, None, None, None),
            (4, "", "a", "x"), (5, " ", "a", "x"), (6, "word " * 30_000, "a", "x"),
            (7, "one two three four five six", "a", "x"), (7, "one two three four five six", "a", "x"),
            (None, "one two three", "c", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size string") \
        .selectExpr("*", "'y' AS keep_id", "'y' AS digest", "0 AS shard", "'z' AS target", "1 AS label")


@pytest.fixture()
def no_docs(odd_docs):
    return odd_docs.where("false")
