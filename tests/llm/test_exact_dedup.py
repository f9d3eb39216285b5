import hashlib
import re
from collections import defaultdict

from sluice.llm.exact_dedup import DigestIndex, deduplicate
from sluice.llm.queries import exact_duplicates


def expected(docs):
    digest = {doc_id: hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()).hexdigest()
              for doc_id, text, *_ in docs}
    groups = defaultdict(list)
    for doc_id, value in digest.items():
        groups[value].append(doc_id)
    return {(i, min(groups[v]), len(groups[v]), i == min(groups[v]), v) for i, v in digest.items()}


def test_matches_brute_force(spark, tables_dir, documents):
    assert {tuple(r) for r in exact_duplicates(spark, tables_dir).collect()} == expected(documents)


def test_odd_rows(odd_docs, no_docs):
    rows = deduplicate(odd_docs).collect()
    assert len(rows) == 9
    by_id = defaultdict(list)
    for row in rows:
        by_id[row.doc_id].append((row.keep_id, row.group_size, row.kept))
    assert by_id[1] == [(1, 3, True)] and by_id[2] == [(1, 3, False)] and by_id[None] == [(1, 3, False)]
    assert by_id[3] == [(3, 2, True)] and by_id[4] == [(3, 2, False)] and by_id[5] == [(5, 1, True)]
    assert by_id[7] == [(7, 2, True)] * 2
    assert deduplicate(no_docs).count() == 0


def test_later_batches_meet_the_index(spark, scratch):
    index = DigestIndex(spark, f"{scratch}/index", buckets=4)
    batch = lambda *rows: spark.createDataFrame(rows, "doc_id long, text string")
    assert [r.kept for r in deduplicate(batch((10, "a b"), (11, "c")), index).collect()] == [True, True]
    again = DigestIndex(spark, f"{scratch}/index", buckets=4)
    rows = {r.doc_id: (r.keep_id, r.kept) for r in deduplicate(batch((1, "a  b"), (2, "d")), again).collect()}
    assert rows == {1: (10, False), 2: (2, True)}
    assert index.table().count() == 3
