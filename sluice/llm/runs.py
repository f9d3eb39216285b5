"""Runs: stretches of words that repeat with a period, such as looping generated text.

Every run holds a Lyndon word that spans one period and begins where no longer Lyndon word does,
in the usual order of words or in the reversed one. The longest Lyndon word at each position
ends where the next smaller suffix begins, so there are only two candidates a position. Each is
extended in both directions by longest common extensions, which a suffix tree answers as the
depth of the lowest common ancestor of two leaves: one tree of the text for the right, one of its
reversal for the left.

Trees are only built where they can find something. In a run of at least 24 words and three
periods every nine words in a row occur twice, so stretches without such repeats hold none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_WORDS, LEAST_PERIODS = 24, 3
REPEATED_WORDS = 9
RUN_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
RUN_SCHEMA = "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string"


class SuffixTree:
    """Ukkonen's tree of a sequence of integers, with constant-time lowest common ancestors."""

    def __init__(self, words: list[int]):
        """``words`` are numbers from 1 on; a final 0, smaller than all, ends every suffix."""
        words = words + [0]
        size, width = len(words), max(words) + 1
        self.size = size
        # Edges by (node, first word); an edge's end None grows with the text.
        edges, begin, end, link = {}, [0], [0], [0]
        node, edge, length, waiting = 0, 0, 0, 0
        for at, word in enumerate(words):
            waiting += 1
            last = 0
            while waiting:
                if not length:
                    edge = at
                key = node * width + words[edge]
                child = edges.get(key)
                if child is None:
                    edges[key] = len(begin)
                    begin.append(at)
                    end.append(size)
                    link.append(0)
                    if last:
                        link[last] = node
                    last = 0
                else:
                    span = min(end[child], at + 1) - begin[child]
                    if length >= span:
                        node, edge, length = child, edge + span, length - span
                        continue
                    if words[begin[child] + length] == word:
                        length += 1
                        if last:
                            link[last] = node
                        break
                    split, leaf = len(begin), len(begin) + 1
                    edges[key] = split
                    begin += [begin[child], at]
                    end += [begin[child] + length, size]
                    link += [0, 0]
                    begin[child] += length
                    edges[split * width + word] = leaf
                    edges[split * width + words[begin[child]]] = child
                    if last:
                        link[last] = split
                    last = split
                waiting -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = at - waiting + 1
        self._tour(edges, np.array(begin), np.array(end), width)

    def _tour(self, edges: dict[int, int], begin: np.ndarray, end: np.ndarray, width: int) -> None:
        """Visit leaves in order of their suffixes, noting the depth between neighbours."""
        keys = np.fromiter(edges.keys(), np.int64, len(edges))
        kids = np.fromiter(edges.values(), np.int64, len(edges))
        order = np.argsort(keys)
        parents, kids = keys[order] // width, kids[order]
        first = np.searchsorted(parents, np.arange(len(begin) + 1)).tolist()
        spans, kids = (end - begin).tolist(), kids.tolist()
        suffixes, between = [], []
        stack, low = [(0, 0)], 0
        # The tour's depth falls to that of the common ancestor between two leaves.
        while stack:
            node, depth = stack.pop()
            if node < 0:
                low = min(low, depth)
                continue
            a, b = first[node], first[node + 1]
            if a == b:
                between.append(low)
                suffixes.append(self.size - depth)
                low = depth
                continue
            for i in range(b - 1, a - 1, -1):
                stack.append((kids[i], depth + spans[kids[i]]))
                if i > a:
                    stack.append((-1, depth))
        self.suffixes = np.array(suffixes)
        self.rank = np.empty(self.size, np.int64)
        self.rank[self.suffixes] = np.arange(self.size)
        # lowest[k][i]: the least depth among 2**k steps from leaf i on.
        self.lowest = [np.array(between, np.int32)]
        while 2 << (len(self.lowest) - 1) <= self.size:
            half, step = self.lowest[-1], 1 << (len(self.lowest) - 1)
            self.lowest.append(np.minimum(half[:-step], half[step:]))

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words the suffixes at ``a`` and ``b`` (different places) share."""
        left, right = np.minimum(self.rank[a], self.rank[b]) + 1, np.maximum(self.rank[a], self.rank[b]) + 1
        level = np.frexp(right - left)[1] - 1
        shared = np.empty(len(a), np.int64)
        for k in np.unique(level):
            at = level == k
            shared[at] = np.minimum(self.lowest[k][left[at]], self.lowest[k][right[at] - (1 << k)])
        return shared


def next_smaller(values: np.ndarray) -> np.ndarray:
    """For each position the next one with a smaller value, or -1."""
    found, open_ = [-1] * len(values), []
    values = values.tolist()
    for at, value in enumerate(values):
        while open_ and values[open_[-1]] > value:
            found[open_.pop()] = at
        open_.append(at)
    return np.array(found)


def find_runs(words: list[int]) -> list[tuple[int, int, int]]:
    """All runs ``(start, length, period)`` of at least LEAST_PERIODS periods and LEAST_WORDS words.

    ``words`` are numbers from 1 on.
    """
    size, found = len(words), set()
    forward, backward = SuffixTree(words), SuffixTree(words[::-1])
    for order in (forward.rank, -forward.rank):
        after = next_smaller(order)
        at = np.flatnonzero(after >= 0)
        at = at[at < size]
        after = after[at]
        period = after - at
        start = at - backward.common(size - at, size - after)
        length = after + forward.common(at, after) - start
        kept = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
        found.update(zip(start[kept].tolist(), length[kept].tolist(), period[kept].tolist()))
    return sorted(found, key=lambda run: (run[0], run[2]))


def repeating_stretches(hashes: np.ndarray, first: int = 0) -> list[tuple[int, int]]:
    """The stretches ``(first, end)`` that may hold runs: all their nine-word sequences occur twice in them."""
    size = len(hashes)
    if size < LEAST_WORDS:
        return []
    width = size - REPEATED_WORDS + 1
    grams = np.zeros(width, np.uint64)
    for i in range(REPEATED_WORDS):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + width]
    ordered = np.sort(grams)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return []
    steps = np.zeros(size + 1, np.int64)
    at = np.flatnonzero(np.isin(grams, twice))
    steps[at] += 1
    steps[at + REPEATED_WORDS] -= 1
    edges = np.flatnonzero(np.diff(np.concatenate([[False], np.cumsum(steps)[:-1] > 0, [False]]))).tolist()
    found = []
    for begin, end in zip(edges[::2], edges[1::2]):
        if end - begin == size:
            return [(first, first + size)]
        found += repeating_stretches(hashes[begin:end], first + begin)
    return found


def text_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """The runs of a text given as its words."""
    if len(words) < LEAST_WORDS:
        return []
    runs = []
    for first, end in repeating_stretches(np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)):
        numbers = {}
        part = [numbers.setdefault(word, len(numbers) + 1) for word in words[first:end]]
        runs += [(first + start, length, period) for start, length, period in find_runs(part)]
    return runs


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Find periodic runs in each text of ``docs`` (doc_id, text) and keep one period of each.

    Words are separated by spaces, tabs and line ends. A run is a stretch of consecutive words in
    which words one period apart are equal, of at least three periods and 24 words, that no
    neighbouring word extends. Returns for every row ``doc_id``, ``runs`` (start and length in
    words, and the smallest period; by start, then period) and ``collapsed``: the text without the
    words that lie in any run after its first period, joined by single spaces. A null, empty or
    blank text has no runs and an empty result; rows are neither merged nor dropped. Memory grows
    with the longest stretch of a text that repeats itself.
    """
    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, collapsed = [], []
            for text in batch.column(1):
                words = (text.as_py() or b"").split()
                runs = text_runs(words)
                if runs:
                    steps = np.zeros(len(words) + 1, np.int64)
                    for start, length, period in runs:
                        steps[start + period] += 1
                        steps[start + length] -= 1
                    words = [words[i] for i in np.flatnonzero(np.cumsum(steps)[:-1] == 0).tolist()]
                found.append([{"start": start, "length": length, "period": period} for start, length, period in runs])
                collapsed.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found, RUN_TYPE), pa.array(collapsed, pa.binary()).cast(pa.string())],
                ["doc_id", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary")).mapInArrow(collapse, RUN_SCHEMA)


def summarize_runs(found: DataFrame) -> DataFrame:
    """One compact row per row of :func:`collapse_runs`: the run with most periods, and digests of the rest.

    Of runs with equally many periods the earliest counts, then the one with the smallest period.
    """
    most = F.array_min(F.transform("runs", lambda run: F.struct(
        (-run["length"] / run["period"]).alias("periods"), run["start"].alias("start"), run["period"].alias("period"),
        run["length"].alias("length"))))
    lines = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    return (found.withColumn("most", most)
            .select("doc_id", F.size("runs").cast("bigint").alias("n_runs"), "most.start", "most.length", "most.period",
                    F.expr("1000 * most.length div most.period").alias("exponent_milli"),
                    F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256)
                    .alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256")))
