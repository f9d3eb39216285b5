import zlib
from collections import Counter, defaultdict
from dataclasses import replace

from pyspark.sql import functions as F

from sluice.llm.queries import document_shards
from sluice.llm.sharding import even_tree, place, shard_documents


def test_every_document_has_a_slot(spark, tables_dir, documents):
    rows = document_shards(spark, tables_dir).collect()
    texts = {i: (text or "").encode() for i, text, _ in documents}
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    slots = defaultdict(list)
    for row in rows:
        assert (row.size, row.text_crc32) == (len(texts[row.doc_id]) + 1, zlib.crc32(texts[row.doc_id]))
        assert row.grown_shard in (row.shard, 8)
        slots[row.shard].append(row.slot)
    assert sorted(slots) == list(range(8))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_changes_move_rows_only_where_weights_change(spark):
    keys = spark.range(40_000)
    for n in (8, 9, 10, 13):
        tree, grown = even_tree(n), even_tree(n + 1)
        moved = keys.select(place(F.col("id"), tree).alias("a"), place(F.col("id"), grown).alias("b"))
        moved = moved.where("a != b").groupBy("b").count().collect()
        assert [r.b for r in moved] == [n] and abs(moved[0]["count"] * (n + 1) / 40_000 - 1) < 0.1
    tree = even_tree(6)
    heavier = [replace(s, weight=3.0) if s.number == 2 else s for s in tree]
    rows = keys.select(place(F.col("id"), tree).alias("a"), place(F.col("id"), heavier).alias("b")).collect()
    assert {r.b for r in rows if r.a != r.b} == {2}
    assert abs(Counter(r.b for r in rows)[2] / 40_000 - 3 / 8) < 0.01


def test_odd_rows(odd_docs, no_docs):
    rows = shard_documents(odd_docs, even_tree(2), even_tree(3), buckets=4).collect()
    assert len(rows) == 9
    for shard in (0, 1):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert shard_documents(no_docs, even_tree(2), even_tree(3)).count() == 0
