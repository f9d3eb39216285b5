"""Text quality by gradient-boosted trees over character and word statistics.

The model is small and is fitted in numpy on a bounded sample of labelled documents. Fitted trees
are complete binary trees flattened into arrays, so a batch of documents walks all trees at once
in a few vectorised steps; scoring streams every text through its task once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Most labelled documents that a model is fitted on, picked by a hash of their id.
SAMPLE_DOCS = 20_000
HELD_OUT_OF = 5

BYTE_GROUPS = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "lower": b"abcdefghijklmnopqrstuvwxyz",
    "digit": b"0123456789", "stop": b".", "comma": b",;:", "excited": b"!?", "bar": b"|",
    "symbol": b"#$%&*+<=>@[]^_`{}~\\/", "quote": b"\"'()-", "space": b" ", "line": b"\n", "control": bytes(range(9)) + bytes(range(11, 32)) + b"\x7f",
    "beyond_ascii": bytes(range(0xC0, 0x100)),
}
GROUP_MATRIX = np.array([[byte in group for group in BYTE_GROUPS.values()] for byte in range(256)], float)
FEATURES = [*BYTE_GROUPS, "log_bytes", "word_bytes", "distinct_words", "words_a_line", "distinct_lines", "longest_word"]


def text_features(texts: list[bytes | None]) -> np.ndarray:
    """One row of :data:`FEATURES` per UTF-8 text; a null or empty text is all zeros.

    Character groups are shares of all bytes; the distinct counts are shares of words and lines.
    """
    out = np.zeros((len(texts), len(FEATURES)))
    counts = np.zeros((len(texts), 256))
    for i, text in enumerate(texts):
        if text:
            counts[i] = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            words, lines = text.split(), text.split(b"\n")
            distinct = set(words)
            n = max(len(words), 1)
            out[i, -6:] = (np.log1p(len(text)), len(text) / n, len(distinct) / n, n / len(lines),
                           len(set(lines)) / len(lines), max(map(len, distinct), default=0))
    out[:, :len(BYTE_GROUPS)] = counts @ GROUP_MATRIX / np.maximum(counts.sum(1), 1)[:, None]
    return out


@dataclass
class Trees:
    """Complete binary trees of one depth; node ``i`` has the children ``2i + 1`` and ``2i + 2``.

    ``feature`` and ``threshold`` have a row per tree and a column per inner node, ``value`` a
    column per leaf. A row goes right where its feature is above the threshold.
    """
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    base: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        trees = np.arange(len(self.feature))[None, :]
        node = np.zeros((len(rows), len(self.feature)), np.int64)
        for _ in range(int(np.log2(self.value.shape[1]))):
            value = np.take_along_axis(rows, self.feature[trees, node], axis=1)
            node = 2 * node + 1 + (value > self.threshold[trees, node])
        total = self.base + self.value[trees, node - self.feature.shape[1]].sum(1)
        return 1 / (1 + np.exp(-total))


def fit_trees(rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, bins: int = 64,
              rate: float = 0.15, smoothing: float = 2.0) -> Trees:
    """Boost ``trees`` trees on the logistic loss, with splits searched on feature histograms.

    Works for one class or no rows at all: the trees then add nothing to the base rate.
    """
    inner, n_features = 2 ** depth - 1, rows.shape[1]
    share = (labels.sum() + 1) / (len(labels) + 2)
    model = Trees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf),
                  np.zeros((trees, inner + 1)), float(np.log(share / (1 - share))))
    if not len(rows):
        return model
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(e, column) for e, column in zip(edges, rows.T)], axis=1)
    cell = binned + np.arange(n_features) * bins
    total = np.full(len(rows), model.base)
    for tree in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, curve = labels - p, p * (1 - p)
        node = np.zeros(len(rows), np.int64)
        for level in range(depth):
            first, width = 2 ** level - 1, 2 ** level
            at = ((node - first)[:, None] * (n_features * bins) + cell).ravel()
            shape = (width, n_features, bins)
            size = width * n_features * bins
            g = np.bincount(at, np.repeat(slope, n_features), size).reshape(shape).cumsum(2)
            h = np.bincount(at, np.repeat(curve, n_features), size).reshape(shape).cumsum(2)
            gain = g ** 2 / (h + smoothing) + (g[..., -1:] - g) ** 2 / (h[..., -1:] - h + smoothing) \
                - g[..., -1:] ** 2 / (h[..., -1:] + smoothing)
            for i in range(width):
                feature, cut = np.unravel_index(np.argmax(gain[i]), gain[i].shape)
                if gain[i, feature, cut] > 1e-6 and cut < len(edges[feature]):
                    model.feature[tree, first + i] = feature
                    model.threshold[tree, first + i] = edges[feature][cut]
            feature, threshold = model.feature[tree, node], model.threshold[tree, node]
            node = 2 * node + 1 + (np.take_along_axis(rows, feature[:, None], 1)[:, 0] > threshold)
        leaf = node - inner
        g, h = np.bincount(leaf, slope, inner + 1), np.bincount(leaf, curve, inner + 1)
        model.value[tree] = rate * g / (h + smoothing)
        total += model.value[tree, leaf]
    return model


def is_held_out(doc_id: str = "doc_id"):
    """Documents that no model is fitted on: one in five, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % HELD_OUT_OF == 0, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, most_docs: int = SAMPLE_DOCS) -> Trees:
    """Fit on at most ``most_docs`` labelled documents that aren't held out.

    ``labels`` has doc_id and quality (1 good, 0 bad); rows with a null in either are left out.
    The sample is bounded, so its statistics (a few MB) are fitted on the driver.
    """
    picked = (labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").where(~is_held_out())
              .select(F.col("doc_id").alias("labelled_id"), F.col("quality").cast("double").alias("label"))
              .orderBy(F.xxhash64("labelled_id"), "labelled_id", "label").limit(most_docs))
    texts = docs.select("doc_id", F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("text"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = text_features(batch.column(0).to_pylist())
            yield pa.RecordBatch.from_arrays([pa.array(list(rows)), batch.column(1), batch.column(2)],
                                             ["features", "label", "doc_id"])

    rows = (texts.join(F.broadcast(picked), texts["doc_id"] == picked["labelled_id"])
            .select("text", "label", "doc_id")
            .mapInArrow(measure, "features array<double>, label double, doc_id long").toPandas()
            .sort_values(["doc_id", "label"]))
    features = np.array(rows["features"].tolist()).reshape(len(rows), len(FEATURES))
    return fit_trees(features, rows["label"].to_numpy(float))


def score_quality(docs: DataFrame, model: Trees, accept: float = 0.3) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 if the score is at least ``accept``).

    Every row of ``docs`` (doc_id, text) is scored from its whole text alone; null counts as
    empty. Repeated rows get equal scores.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.score(text_features(batch.column(1).to_pylist()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["doc_id", "score"])

    return (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                        F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("text"))
            .mapInArrow(score, "doc_id long, score double")
            .select("doc_id", is_held_out().alias("held_out"), "score",
                    (F.col("score") >= accept).cast("int").alias("predicted")))
