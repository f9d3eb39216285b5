import random
from collections import defaultdict

import numpy as np

from sluice.llm import near_dedup
from sluice.llm.components import connected_components
from sluice.llm.near_dedup import common_words, near_duplicates, within_edits
from sluice.llm.queries import near_duplicate_groups


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i] + [0] * len(b)
        for j, y in enumerate(b, 1):
            row[j] = min(last[j - 1] + (x != y), last[j] + 1, row[j - 1] + 1)
    return row[-1]


def test_banded_alignment_equals_full_alignment():
    rng = random.Random(3)
    for _ in range(1500):
        a = [rng.randrange(4) for _ in range(rng.randrange(14))]
        b = list(a) if rng.random() < 0.6 else [rng.randrange(4) for _ in range(rng.randrange(14))]
        for _ in range(rng.randrange(5)):
            at = rng.randrange(len(b) + 1)
            b[at:at + rng.randrange(2)] = [rng.randrange(4)] * rng.randrange(2)
        distance = edits(a, b)
        for most in range(7):
            assert within_edits(np.array(a, np.uint32), np.array(b, np.uint32), most) == (distance <= most), (a, b, most)


def test_groups_match_brute_force(spark, tables_dir, documents):
    """Every pair of documents is aligned unless a bound on shared words rules it out."""
    words = {i: (text or "").split() for i, text, _ in documents}
    bags = defaultdict(list)
    for i, w in words.items():
        bags[tuple(w)].append(i)
    texts = [(min(ids), w, set(w)) for w, ids in bags.items()]
    parent = {i: i for i in words}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for ids in bags.values():
        for i in ids:
            parent[root(i)] = min(ids)
    texts.sort(key=lambda t: len(t[1]))
    for n, (i, a, set_a) in enumerate(texts):
        for j, b, set_b in texts[n + 1:]:
            most = int(0.2 * len(b) + 1e-9)
            if len(b) - len(a) > most:
                break
            if len(set_b - set_a) <= most and within_edits(
                    np.array([hash(w) for w in a]), np.array([hash(w) for w in b]), most):
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    want = {i: root(i) for i in words}
    got = {r.doc_id: r.group_id for r in near_duplicate_groups(spark, tables_dir).collect()}
    assert got.keys() == want.keys()
    grouped = [i for i in want if want[i] != i]
    assert len(grouped) > 20
    assert sum(got[i] == want[i] for i in grouped) >= 0.97 * len(grouped)
    assert all(got[i] == i or want[got[i]] == want[i] for i in got)


def test_copies_around_a_common_passage_are_found(spark, monkeypatch):
    """Made-up texts in pairs: all quote one passage of 150 words, and a pair differs in 8 of its own words."""
    monkeypatch.setattr(near_dedup, "BLOCK", 400)
    rng = random.Random(5)
    word = lambda: f"w{rng.randrange(10 ** 9)}"
    passage, rows = [word() for _ in range(150)], []
    for pair in range(700):
        own = [word() for _ in range(50)]
        edited = list(own)
        for at in rng.sample(range(50), 8):
            edited[at] = word()
        rows += [(pair, " ".join(passage + own)), (10_000 - pair, " ".join(passage + edited))]
    found = {r.doc_id: (r.group_id, r.n_links) for r in near_duplicates(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {i: (min(i, 10_000 - i), 1) for i, _ in rows}


def test_common_words_counts_repeats():
    texts = [np.array(t, np.uint32) for t in ([1, 1, 2, 3], [1, 1, 1, 3], [], [2, 9])]
    assert common_words(texts, slice(0, 2), slice(2, 4)).tolist() == [[0, 1], [0, 0]]
    assert common_words(texts, slice(0, 1), slice(1, 4)).tolist() == [[3, 0, 1]]


def test_odd_rows(odd_docs, no_docs):
    rows = sorted((r.doc_id or 0, r.group_id, r.kept) for r in near_duplicates(odd_docs).collect())
    assert rows == [(0, None, False), (1, 1, True), (2, 1, False), (3, 3, True), (4, 3, False), (5, 3, False),
                    (6, 6, True), (7, 7, True), (7, 7, True)]
    assert near_duplicates(no_docs).count() == 0


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(1, 60)] + [(100, 90), (90, 90), (None, 1), (70, 80), (80, 70)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert dict(map(tuple, found)) == {**{i: 1 for i in range(2, 61)}, 100: 90, 80: 70}
