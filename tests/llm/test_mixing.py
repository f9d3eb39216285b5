import re
from collections import Counter, defaultdict

import pytest

from sluice.llm.mixing import mix_sources
from sluice.llm.queries import source_mix


def targets(sizes, weights=(5, 2, 1), most=3):
    """Share all words by weight; cap, and share the excess again until none is above."""
    weight = {s: weights[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    target, left, open_sources = dict.fromkeys(sizes, 0.0), sum(sizes.values()), set(sizes)
    while left > 1e-9 and open_sources:
        total = sum(weight[s] for s in open_sources)
        for s in open_sources:
            target[s] += left * weight[s] / total
        left = sum(max(0, target[s] - most * sizes[s]) for s in sizes)
        target = {s: min(t, most * sizes[s]) for s, t in target.items()}
        open_sources = {s for s in sizes if target[s] < most * sizes[s]}
    return target


def check(rows, texts, near):
    sizes, taken = Counter(), Counter()
    for doc_id, text, source in texts:
        sizes[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    want = targets(sizes)
    assert len(rows) == len(texts)
    largest = defaultdict(int)
    for row in rows:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(want[row.source])
        assert row.taken == row.size * row.copies <= 3 * row.size
        taken[row.source] += row.taken
        largest[row.source] = max(largest[row.source], row.size)
    for source in sizes:
        assert abs(taken[source] - want[source]) <= max(near * want[source], 0 if near else largest[source]) + 1


def test_targets_are_met(spark, tables_dir, documents):
    rows = source_mix(spark, tables_dir).collect()
    check(rows, documents, near=0.01)
    again = source_mix(spark, tables_dir).collect()
    assert {r.doc_id: r.copies for r in rows} == {r.doc_id: r.copies for r in again}


def test_documents_are_balanced_too(spark):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "IF(id % 3 = 0, 'a', 'b') AS source", "repeat('w ', CAST(id % 50 + 1 AS INT)) AS text")
    rows = mix_sources(docs, weights=(1, 3)).collect()
    for source in "ab":
        own = [r for r in rows if r.source == source]
        times = own[0].target / own[0].source_size
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, rel=2e-4)
        assert sum(r.copies for r in own) == pytest.approx(times * len(own), rel=2e-3)


def test_odd_rows(odd_docs, no_docs):
    texts = [(r.doc_id, r.text, r.source) for r in odd_docs.collect()]
    check(mix_sources(odd_docs).collect(), texts, near=0)
    assert mix_sources(no_docs).count() == 0
    assert [r.taken for r in mix_sources(odd_docs.where("doc_id = 3")).collect()] == [0]
