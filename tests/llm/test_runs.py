import random

import numpy as np

from sluice.llm.runs import SuffixTree, collapse_runs, summarize_runs, text_runs


def plain_runs(words):
    """Every maximal stretch that keeps a smallest period, found by comparing words."""
    found = set()
    for period in range(1, len(words) // 3 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - at
            smaller = any(all(words[at + k] == words[at + k + p] for k in range(length - p)) for p in range(1, period))
            if length >= max(24, 3 * period) and not smaller:
                found.add((at, length, period))
            at = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def random_words(rng, size):
    words = [b"%d" % rng.randrange(rng.choice([2, 4, 50])) for _ in range(size)]
    for _ in range(rng.randrange(4)):
        start, period = rng.randrange(size), rng.randrange(1, 12)
        for i in range(start + period, min(size, start + rng.randrange(10, 80))):
            words[i] = words[i - period]
    return words


def test_runs_equal_plain_comparison():
    rng, total = random.Random(3), 0
    for _ in range(1_500):
        words = random_words(rng, rng.randrange(1, 150))
        want = plain_runs(words)
        assert text_runs(words) == want, words
        total += len(want)
    assert total > 500


def test_common_extensions():
    rng = random.Random(4)
    words = [rng.randrange(1, 3) for _ in range(200)]
    tree = SuffixTree(words)
    assert tree.suffixes.tolist() == sorted(range(201), key=lambda i: words[i:] + [0])
    for a, b in (rng.sample(range(200), 2) for _ in range(500)):
        shared = 0
        while max(a, b) + shared < 200 and words[a + shared] == words[b + shared]:
            shared += 1
        assert tree.common(np.array([a]), np.array([b])) == [shared]


def test_collapsing_keeps_one_period(spark):
    loop = "the cat sat\n" * 9
    rows = {r.doc_id: r for r in collapse_runs(spark.createDataFrame(
        [(1, f"So  {loop}\tdown é"), (2, "a b " * 11), (3, "no loop")], "doc_id long, text string")).collect()}
    assert [tuple(run) for run in rows[1].runs] == [(1, 27, 3)] and rows[1].collapsed == "So the cat sat down é"
    assert not rows[2].runs and rows[2].collapsed == ("a b " * 11).strip() and rows[3].collapsed == "no loop"


def test_odd_rows(odd_docs, no_docs):
    found = collapse_runs(odd_docs.selectExpr("*", "1 AS runs", "2 AS collapsed"))
    rows = sorted(found.collect(), key=str)
    assert len(rows) == 9
    assert {(r.doc_id, r.collapsed) for r in rows if r.doc_id in (3, 4, 5)} == {(3, ""), (4, ""), (5, "")}
    assert [(r.collapsed, [tuple(run) for run in r.runs]) for r in rows if r.doc_id == 6] == [("word", [(0, 30_000, 1)])]
    best = {r.doc_id: (r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in summarize_runs(found).collect()}
    assert best[6] == (1, 0, 30_000, 1, 30_000_000) and best[4] == (0, None, None, None, None)
    assert collapse_runs(no_docs).count() == 0
