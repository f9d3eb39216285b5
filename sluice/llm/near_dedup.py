"""Near-duplicate texts by Order MinHash, verified by banded alignment.

A text's five-word runs are labelled with their occurrence number, so repeats count. Each of
several hash functions picks the runs with the smallest hashes and keeps them in text order;
two texts agree on such a pick when they share the runs and their order, which makes the chance
follow edit similarity rather than plain overlap. Texts that agree on a pick are candidates, and a
candidate is a duplicate when aligning the words shows that few enough differ.

The texts of one pick are split by length, since texts of very different length can't be alike.
Each is first aligned with the smallest and the largest id of its split: that links most groups of
any size with two comparisons a text. Where texts of a split are still in different groups, as with
a passage that many texts quote, all pairs across groups are compared, block against block. Blocks
hand on link counts and one spanning forest, never their pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.components import connected_components, lowest_linked
from sluice.llm.words import worker_value
from sluice.sources.stored import store

RUN_WORDS = 5
# At half of the runs shared, 3 runs agree with chance 1/8 and one of 32 picks with 0.99.
PICKS, RUNS_A_PICK = 32, 3
LEAST_SIMILARITY = 0.8
# Word hashes kept by one worker; hashing a rare word again costs little.
MOST_HASHES = 150_000
# Texts and words of one block, on average.
BLOCK, BLOCK_WORDS = 1024, 1_000_000

_random = np.random.default_rng(11)
WORD_FACTORS = _random.integers(1, 2 ** 63, RUN_WORDS, np.uint64) | np.uint64(1)
PICK_FACTORS = _random.integers(1, 2 ** 63, PICKS, np.uint64) | np.uint64(1)
SHORT_FACTORS = PICK_FACTORS.astype(np.uint32)
ORDER_FACTORS = _random.integers(1, 2 ** 63, RUNS_A_PICK, np.uint64) | np.uint64(1)
HIGH_BITS = np.uint64(32)


class WordHashes(dict):
    """64-bit hashes of words, kept by the worker."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= MOST_HASHES:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def word_hashes(text: bytes, table: WordHashes) -> np.ndarray:
    words = text.split()
    return np.fromiter(map(table.__getitem__, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    return values ^ (values >> HIGH_BITS)


def order_picks(words: np.ndarray) -> np.ndarray:
    """One 64-bit name per pick for a text's word hashes.

    Texts shorter than a run count as one run of all their words.
    """
    if len(words) < RUN_WORDS:
        words = np.concatenate([words, np.zeros(RUN_WORDS - len(words), np.uint64)])
    n = len(words) - RUN_WORDS + 1
    runs = sum(mixed(words[i:i + n] * factor) for i, factor in enumerate(WORD_FACTORS))
    ranked = np.sort(runs)
    if (ranked[1:] == ranked[:-1]).any():  # label repeats with their occurrence number
        order = np.argsort(runs, kind="stable")
        place, ranked = np.arange(n), runs[order]
        first = np.concatenate([[True], ranked[1:] != ranked[:-1]])
        repeat = place - np.maximum.accumulate(np.where(first, place, 0))
        runs[order] = mixed((ranked + repeat.astype(np.uint64)) * WORD_FACTORS[0])
    least = min(RUNS_A_PICK, n)
    chosen = np.concatenate([smallest(runs, factors, least)
                             for factors in np.array_split(SHORT_FACTORS, 1 + n // 100_000)])
    picked = runs[np.sort(chosen, axis=1)]
    return mixed((picked * ORDER_FACTORS[:least]).sum(1) * PICK_FACTORS + np.arange(PICKS, dtype=np.uint64))


def smallest(runs: np.ndarray, factors: np.ndarray, least: int) -> np.ndarray:
    """For each factor, the places of the ``least`` runs with the smallest hashes."""
    hashes = (runs >> HIGH_BITS).astype(np.uint32) * factors[:, None]
    # A few hashes lie below this bound; only where too few do must all be ordered.
    bound = min(2 ** 32 - 1, 2 ** 32 * 6 * least // len(runs))
    pick, place = np.nonzero(hashes <= np.uint32(bound))
    counts = np.bincount(pick, minlength=len(factors))
    if counts.min(initial=least) < least:
        return np.argsort(hashes, axis=1, kind="stable")[:, :least]
    order = np.lexsort((place, hashes[pick, place], pick))
    return place[order[(np.cumsum(counts) - counts)[:, None] + np.arange(least)]]


def fewest_edits(a: np.ndarray, b: np.ndarray) -> int:
    """A lower bound: the words of the longer text b that a lacks, repeats counted."""
    _, word = np.unique(np.concatenate([a, b]), return_inverse=True)
    common = np.minimum(np.bincount(word[:len(a)], minlength=len(word)),
                        np.bincount(word[len(a):], minlength=len(word))).sum()
    return len(b) - int(common)


def enough_edits(a: np.ndarray, b: np.ndarray, most: int) -> int:
    """An upper bound: the edits between three-word runs that both texts hold in order."""
    if len(a) < 3:
        return len(b)
    runs = lambda w: (w[:-2] * WORD_FACTORS[0] + w[1:-1] * WORD_FACTORS[1] + w[2:] * WORD_FACTORS[2])
    a_runs, b_runs = runs(a.astype(np.uint64)), runs(b.astype(np.uint64))
    order = np.argsort(b_runs, kind="stable")
    place = np.minimum(np.searchsorted(b_runs[order], a_runs), len(b_runs) - 1)
    to = order[place]
    shared = np.flatnonzero((b_runs[to] == a_runs) & (np.abs(to - np.arange(len(to))) <= most))
    at, first = np.unique((shared[:, None] + np.arange(3)).ravel(), return_index=True)
    to = (to[shared][:, None] + np.arange(3)).ravel()[first]
    rising = to > np.concatenate([[-1], np.maximum.accumulate(to)[:-1]]) if len(to) else np.zeros(0, bool)
    at = np.concatenate([[-1], at[rising], [len(a)]])
    to = np.concatenate([[-1], to[rising], [len(b)]])
    return int((np.maximum(np.diff(at), np.diff(to)) - 1).sum())


def within_edits(a: np.ndarray, b: np.ndarray, most: int) -> bool:
    """Whether at most ``most`` words must be inserted, removed or replaced to turn a into b.

    Two bounds decide most pairs. For the others, rows of the alignment are computed over the
    diagonals that such a path can reach.
    """
    if len(a) > len(b):
        a, b = b, a
    longer = len(b) - len(a)
    if longer > most:
        return False
    differ = a != b[:len(a)]
    if np.count_nonzero(differ) + longer <= most:
        return True
    start = int(np.argmax(differ))
    a, b = a[start:], b[start:]
    differ = a[::-1] != b[::-1][:len(a)]
    end = int(np.argmax(differ)) if differ.any() else len(a)
    a, b = a[:len(a) - end], b[:len(b) - end]
    if fewest_edits(a, b) > most:
        return False
    if enough_edits(a, b, most) <= most:
        return True
    slack = (most - longer) // 2
    width = longer + 2 * slack + 1
    steps = np.arange(width)
    far = np.int64(2 ** 40)
    # Cell k of row i is the distance of a[:i] to b[:i + k - slack].
    row = np.where(steps >= slack, steps - slack, far)
    known = np.zeros(len(a) + width, bool)
    padded = np.zeros(len(a) + width, b.dtype)
    known[slack:slack + len(b)] = True
    padded[slack:slack + len(b)] = b[:len(padded) - slack]
    for i, word in enumerate(a):
        replaced = row + ((padded[i:i + width] != word) | ~known[i:i + width])
        removed = np.append(row[1:], far) + 1
        row = np.minimum.accumulate(np.minimum(replaced, removed) - steps) + steps
        if row.min() > most:
            return False
    return bool(row[slack + longer] <= most)


def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (doc_id, text) to (doc_id, same, n_words, words, picks)."""
    table = worker_value(("word hashes",), WordHashes)
    for batch in batches:
        same, n_words, words, picks = [], [], [], []
        for text in batch.column(1).to_pylist():
            hashes = word_hashes(text, table)
            words.append(hashes.astype(np.uint32).tobytes())
            same.append(xxhash.xxh3_128_digest(hashes.tobytes()))
            n_words.append(len(hashes))
            picks.append(order_picks(hashes).view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(same, pa.binary()), pa.array(n_words, pa.int64()),
             pa.array(words, pa.binary()), pa.array(picks, pa.list_(pa.int64()))],
            ["doc_id", "same", "n_words", "words", "picks"])


def align(least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Keep the pairs (a, b, words of a, words of b) that are similar enough."""
        for batch in batches:
            similar = []
            for a, b in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                a, b = np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32)
                similar.append(within_edits(a, b, allowed_edits(max(len(a), len(b)), least)))
            yield batch.select([0, 1]).filter(pa.array(similar, pa.bool_()))

    return run


def common_words(texts: list[np.ndarray], a: slice, b: slice) -> np.ndarray:
    """How many words each text of ``a`` has in common with each of ``b``, repeats counted."""
    owner = np.repeat(np.arange(len(texts)), [len(text) for text in texts])
    words = np.concatenate(texts).astype(np.uint64)
    order = np.lexsort((words, owner))
    owner, words, place = owner[order], words[order], np.arange(len(words))
    first = np.ones(len(words), bool)
    first[1:] = (words[1:] != words[:-1]) | (owner[1:] != owner[:-1])
    repeat = place - np.maximum.accumulate(np.where(first, place, 0))
    _, word, texts_with = np.unique((words << HIGH_BITS) + repeat.astype(np.uint64),
                                    return_inverse=True, return_counts=True)
    # A word that only one text holds matters on the diagonal alone, which nobody reads.
    column = np.where(texts_with > 1, np.cumsum(texts_with > 1) - 1, -1)[word]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(range(len(texts))[a]), len(range(len(texts))[b])), np.float32)
    width = 4096
    for start in range(0, int(column.max(initial=-1)) + 1, width):
        part = slice(*np.searchsorted(column, [start, start + width]))
        holds = np.zeros((len(texts), min(width, int(column[-1]) + 1 - start)), np.float32)
        holds[owner[part], column[part] - start] = 1
        common += holds[a] @ holds[b].T
    return common


def link_apart(least: float):
    """Compare the texts of a pair of blocks that are in different groups.

    A pair counts in the first pick that it shares, and there in the band of its longer text.
    """
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        low, high, pick = rows["low"].iloc[0], rows["high"].iloc[0], rows["pick"].iloc[0]
        rows = rows.sort_values("block", kind="stable")
        n = int((rows["block"] == low).sum())
        same = low == high
        a, b = slice(0, n), slice(0 if same else n, len(rows))
        if not n or n == len(rows) and not same:
            return pd.DataFrame({"id": [], "links": [], "component": [], "to": []}).astype("int64")
        texts = [np.frombuffer(words, np.uint32) for words in rows["words"]]
        sizes, own = np.array([len(text) for text in texts]), rows["own"].to_numpy(bool)
        component, picks = rows["component"].to_numpy(), np.stack(rows["picks"].to_numpy())
        longer = np.maximum(sizes[a, None], sizes[None, b])
        most = ((1 - least) * longer + 1e-9).astype(np.int64)
        linked = ((component[a, None] != component[None, b]) & (own[a, None] | own[None, b])
                  & (common_words(texts, a, b) >= longer - most))
        if same:
            linked = np.triu(linked, 1)
        for i, j in zip(*np.nonzero(linked)):
            x, y = i, j + b.start
            linked[i, j] = (picks[x][np.argmax(picks[x] == picks[y])] == pick
                            and within_edits(texts[x], texts[y], int(most[i, j])))
        if same:
            linked |= linked.T
        low_a, low_b = lowest_linked(linked, component[a], component[b])
        links, to = linked.sum(1), low_a
        if not same:
            links, to = np.concatenate([links, linked.sum(0)]), np.concatenate([low_a, low_b])
        out = pd.DataFrame({"id": rows["id"].to_numpy(), "links": links, "component": component, "to": to})
        return out[out["links"] > 0]

    return compare


def allowed_edits(words: int, least: float) -> int:
    return int((1 - least) * words + 1e-9)


def near_duplicates(docs: DataFrame, least: float = LEAST_SIMILARITY) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text) whose words are alike.

    Two texts are linked when their word edit similarity, ``1 - edits / words of the longer``, is
    at least ``least``; a group is everything reachable over links. Returns one row per input row:
    ``doc_id``, ``class_id`` (the smallest doc_id with the same words), ``n_links`` (links found
    between its class and others), ``group_id`` (the smallest doc_id of the group) and ``kept``
    (that is this row). Null, empty and blank texts are equal. Rows with a null doc_id are
    returned without a group and aren't kept. Links are searched by hashing: a pair that shares
    half of its five-word runs is found with a chance of 0.99.
    """
    rows = store(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                             F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("text"))
                 .mapInArrow(sketch, "doc_id long, same binary, n_words long, words binary, "
                                     "picks array<long>"), "sketches")
    classes = store(rows.where("doc_id IS NOT NULL").groupBy("same")
                    .agg(F.min("doc_id").alias("id"), F.first("n_words").alias("n_words"),
                         F.first("picks").alias("picks")), "text_classes")
    # Lengths of alike texts differ by a factor of at most ``least``, so such a pair lies in one
    # band or in neighbouring ones; each text joins its own band and the next.
    band = F.floor(F.log(F.greatest("n_words", F.lit(1))) / F.lit(-math.log(least))).cast("int")
    met = classes.select(F.explode("picks").alias("pick"), "id", F.col("n_words").cast("int"))
    shared = met.groupBy("pick").agg(F.min("id").alias("low"), F.max("id").alias("high"))
    split = (met.join(shared.where("low != high").select("pick"), "pick")
             .select("pick", F.struct("id", "n_words").alias("text"),
                     F.explode(F.array(band, band + 1)).alias("band")))
    ends = (split.groupBy("pick", "band").agg(F.min("text").alias("low"), F.max("text").alias("high"))
            .where("low.id != high.id"))

    def pair(one: Column, other: Column) -> Column:
        """The pair with the smaller id first, or null if its lengths alone rule it out."""
        longer = F.greatest(one["n_words"], other["n_words"])
        near = F.abs(one["n_words"] - other["n_words"]) <= F.floor((1 - least) * longer + 1e-9)
        return F.when((one["id"] != other["id"]) & near, F.struct(
            F.least(one["id"], other["id"]).alias("a"), F.greatest(one["id"], other["id"]).alias("b")))

    pairs = (split.join(ends, ["pick", "band"])
             .select(F.explode(F.array(pair(F.col("text"), F.col("low")),
                                       pair(F.col("text"), F.col("high")))).alias("pair"))
             .where("pair IS NOT NULL").select("pair.*").distinct())
    links = verified(store(pairs, "pairs"), rows.select("doc_id", "words"), least)
    groups = connected_components(links)
    grouped = classes.join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "same", "id", F.col("n_words").cast("int"), "picks", F.coalesce("component", "id").alias("component"))
    found = links_apart(grouped, band, rows.select("doc_id", "words"), least)
    merged = connected_components(found.select(F.col("component").alias("a"), F.col("to").alias("b")))

    degree = (links.select(F.explode(F.array("a", "b")).alias("id"), F.lit(1).cast("bigint").alias("links"))
              .unionByName(found.select("id", "links")).groupBy("id").agg(F.sum("links").alias("n_links")))
    classes = (grouped.select("same", "id", "component").join(degree, "id", "left")
               .join(merged.select(F.col("node").alias("component"), F.col("component").alias("lowest")),
                     "component", "left")
               .select("same", F.col("id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                       F.coalesce("lowest", "component").alias("group_id")))
    unnamed = rows.where("doc_id IS NULL").select(
        "doc_id", F.lit(None).cast("bigint").alias("class_id"), F.lit(0).cast("bigint").alias("n_links"),
        F.lit(None).cast("bigint").alias("group_id"))
    return (rows.where("doc_id IS NOT NULL").select("doc_id", "same").join(classes, "same").drop("same")
            .unionByName(unnamed)
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("group_id"), F.lit(False))))


def links_apart(texts: DataFrame, band: Column, words: DataFrame, least: float) -> DataFrame:
    """Links between ``texts`` (id, n_words, picks, component) of different components that share a pick.

    Returns ``id``, ``links``, ``component`` and ``to``, the smallest component that a block connects it with.
    """
    met = texts.select("id", "n_words", "component", F.explode("picks").alias("pick"))
    several = lambda rows, *key: rows.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n"), F.sum("n_words").alias("total"), F.min("component").alias("least"),
        F.max("component").alias("most")).where("least != most").select(*key, "n", "total")
    split = store(met.join(several(met, "pick").select("pick"), "pick")
                  .select("pick", "id", "n_words", "component", F.posexplode(F.array(band, band + 1)).alias("next", "band")),
                  "picks_apart")
    # A large split is cut into blocks, and each pair of blocks is a task of its own.
    blocks = F.greatest(F.ceil(F.col("n") / BLOCK), F.ceil(F.col("total") / BLOCK_WORDS)).cast("int")
    placed = (split.join(several(split, "pick", "band"), ["pick", "band"]).withColumn("blocks", blocks)
              .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("pick", "band", "id", "component", "block", (F.col("next") == 0).alias("own"),
                      F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))
    ids = split.select(F.col("id").alias("doc_id")).distinct()
    needed = store(words.join(ids.hint("merge"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
                   .withColumnRenamed("doc_id", "id").join(texts.select("id", "picks"), "id"), "texts_apart")
    return store(placed.join(needed, "id").groupBy("pick", "band", "low", "high")
                 .applyInPandas(link_apart(least), "id long, links long, component long, to long"), "links_apart")


def verified(pairs: DataFrame, words: DataFrame, least: float) -> DataFrame:
    """The pairs (a, b) whose texts align; only texts that occur in a pair are moved twice.

    Pairs grow with the corpus, so their ids are merged with the texts rather than broadcast.
    """
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    needed = store(words.join(ids.hint("merge"), "doc_id", "left_semi").dropDuplicates(["doc_id"]), "pair_texts")
    side = lambda name: needed.select(F.col("doc_id").alias(name), F.col("words").alias(f"words_{name}"))
    return store(pairs.join(side("a"), "a").join(side("b"), "b")
                 .select("a", "b", "words_a", "words_b").mapInArrow(align(least), "a long, b long"), "links")
