"""Random forests of deep trees, grown in parallel over counted rows.

A tree without a depth limit has about as many nodes as its table has rows, too many to keep two
hundred of them in one process. Here a forest is a table of trees that no process holds whole:

* Feature values become one of 32 bins, and rows with equal bins and label one row with a count.
* Nodes of more than ``NODE_ROWS`` such rows are split by counts that Spark sums over all tasks. The
  rows below them, usually whole trees, are dealt out by tree and node, and each task finishes its own.
* Scoring deals blocks of rows to blocks of trees and sums the trees' votes.

A row's place in a tree's bootstrap sample and the features that a node tries come from seeded hashes,
so a forest doesn't depend on how its rows are partitioned. A tree cut at some depth is the tree that
this depth limit would have grown, so one forest answers for several limits.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import (DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable,
                             DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.sources.stored import store, store_counted

BINS = 32
NODE_ROWS = 500_000  # a node with more distinct rows is split by sums over all tasks
PIECE_ROWS = 20_000  # rows whose votes are summed together
BLOCKS = 40          # parts into which the trees of a forest are dealt
VOTE = 1_000_000_000  # votes are whole billionths, so their sum doesn't depend on its order
NODE = np.dtype([("feature", "<i2"), ("bin", "u1"), ("left", "<i4"), ("vote", "<i4")])
TREES = "min_leaf int, tree int, root int, nodes binary"


# ---- growing trees from binned rows -----------------------------------------------------

def hashed(*parts) -> np.ndarray:
    """A well-mixed 64-bit hash of each combination of the parts, which are broadcast."""
    out = np.zeros(1, np.uint64)
    for part in parts:
        out = (out ^ np.asarray(part).astype(np.uint64)) + np.uint64(0x9E3779B97F4A7C15)
        out = (out ^ (out >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        out = (out ^ (out >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        out = out ^ (out >> np.uint64(31))
    return out


def drawn(draw: np.ndarray, copies: np.ndarray) -> np.ndarray:
    """How often a bootstrap sample holds rows of so many copies: Poisson numbers from hashes."""
    u = (draw >> np.uint64(11)) / 2.0 ** 53
    normal = np.sqrt(-2 * np.log1p(-u)) * np.cos(2 * np.pi * (draw & np.uint64(2047)) / 2048)
    out = np.where(copies > 50, np.maximum(0, np.rint(copies + np.sqrt(copies) * normal)), 0.0)
    few = np.flatnonzero((copies > 0) & (copies <= 50))
    mean = copies[few].astype(float)
    chance = np.exp(-mean)
    below = chance.copy()
    for k in range(1, 200):
        more = u[few] >= below
        few, mean, chance, below = few[more], mean[more], chance[more], below[more]
        if not len(few):
            break
        out[few] += 1
        chance = chance * mean / k
        below = below + chance
    return out


def row_type(features: int) -> np.dtype:
    return np.dtype([("code", "u1", (features,)), ("key", "<i8"), ("copies", "<i8"), ("ones", "<i8")])


def packed(rows: pd.DataFrame, features: int) -> np.ndarray:
    """Distinct rows as one array, which is sent to a task as a single value."""
    out = np.empty(len(rows), row_type(features))
    out["code"] = np.frombuffer(b"".join(rows["code"]), np.uint8).reshape(len(rows), features)
    for name in ("key", "copies", "ones"):
        out[name] = rows[name]
    return out


def sample(rows: np.ndarray, seed: int, tree: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and rows of label 1 that the tree's bootstrap sample holds, per distinct row."""
    drawn_ones = drawn(hashed(seed, tree, rows["key"], 1), rows["ones"])
    return drawn(hashed(seed, tree, rows["key"], 0), rows["copies"] - rows["ones"]) + drawn_ones, drawn_ones


def tried_features(keys: np.ndarray, features: int) -> np.ndarray:
    """The square root of the number of features, drawn anew for each node."""
    return np.argsort(hashed(keys[:, None], np.arange(features)), axis=1)[:, :math.ceil(math.sqrt(features))]


def best_bins(count: np.ndarray, ones: np.ndarray, leaves: Sequence[int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each least leaf size the last bin that goes left and the fall in Gini impurity, per node of counts by bin."""
    def impurity(n, k):
        return k * (n - k) / np.maximum(n, 1)
    left_n, left_k = count.cumsum(axis=1), ones.cumsum(axis=1)
    n, k = left_n[:, -1:], left_k[:, -1:]
    gain = impurity(n, k) - impurity(left_n, left_k) - impurity(n - left_n, k - left_k)
    smaller, node = np.minimum(left_n, n - left_n), np.arange(len(n))
    for leaf in leaves:
        allowed = np.where(smaller >= leaf, gain, 0)
        at = allowed.argmax(axis=1)
        yield at, allowed[node, at]


def child_keys(keys: np.ndarray) -> np.ndarray:
    return hashed(keys[:, None], [1, 2]).reshape(-1)


def grow(codes: np.ndarray, count: np.ndarray, ones: np.ndarray, key: np.ndarray, depth: int,
         leaves: Sequence[int], max_depth: int) -> list[np.ndarray]:
    """For each least leaf size the nodes below and with one node, level by level; children lie side by side.

    Leaf sizes that split a node alike share its children, so that most nodes are searched once for all.
    """
    two_valued = codes.max(axis=0, initial=0) < 2
    features, codes, row = codes.shape[1], codes.reshape(-1), np.flatnonzero(count)
    count, ones, row = count[row], ones[row], row * features
    node, keys, used = np.zeros(len(row), np.int64), key, np.ones((len(leaves), 1), bool)
    levels, uses, end = [], [], 1
    while True:
        n, k = (np.bincount(node, w, len(keys)) for w in (count, ones))
        level = np.zeros(used.shape, NODE)
        level["left"], level["vote"] = -1, np.rint(VOTE * k / np.maximum(n, 1))
        levels.append(level)
        uses.append(used)
        mixed = (used & (n >= 2 * np.array(leaves)[:, None])).any(axis=0) & (k > 0) & (k < n) & (depth < max_depth)
        if not mixed.any():
            break
        if not mixed.all():
            held = np.flatnonzero(mixed.take(node))
            row, count, ones, node = row.take(held), count.take(held), ones.take(held), (np.cumsum(mixed) - 1).take(node.take(held))
        keys, used, places = keys[mixed], used[:, mixed], np.flatnonzero(mixed)
        feature, last, gain = (np.zeros(used.shape, kind) for kind in (np.int64, np.int64, float))
        for tried in np.ascontiguousarray(tried_features(keys, features).T):
            # Nodes that try a feature of two values have two cells and come first; the others have one for each bin.
            narrow = two_valued[tried]
            few, many = np.flatnonzero(narrow), np.flatnonzero(~narrow)
            first = np.empty(len(keys), np.int64)
            first[few], first[many] = 2 * np.arange(len(few)), 2 * len(few) + BINS * np.arange(len(many))
            cell = first.take(node) + codes.take(row + tried.take(node))
            counts = [np.bincount(cell, w, 2 * len(few) + BINS * len(many)) for w in (count, ones)]
            for own, cells, width in ((few, slice(2 * len(few)), 2), (many, slice(2 * len(few), None), BINS)):
                if not len(own):
                    continue
                for i, (at, fall) in enumerate(best_bins(*(c[cells].reshape(-1, width) for c in counts), leaves)):
                    better = fall > gain[i, own]
                    nodes = own[better]
                    feature[i, nodes], last[i, nodes], gain[i, nodes] = tried[nodes], at[better], fall[better]
        split = np.where(used & (gain > 1e-9), feature * BINS + last, -1)
        below, width = [], 0
        for i in range(len(leaves)):
            new = (split[i] >= 0) & (split[:i] != split[i]).all(axis=0)
            alike, left = new & (split == split[i]), width + 2 * np.cumsum(new) - 2
            for own, same in zip(level, alike):
                at = places[same]
                own["feature"][at], own["bin"][at], own["left"][at] = feature[i, same], last[i, same], end + left[same]
            if not new.any():
                continue
            held = np.flatnonzero(new.take(node))
            above, rows = node.take(held), row.take(held)
            child = left.take(above) + (codes.take(rows + feature[i].take(above)) > last[i].take(above))
            below.append((rows, count.take(held), ones.take(held), child, child_keys(keys[new]), alike[:, new].repeat(2, axis=1)))
            width += 2 * int(new.sum())
        if not width:
            break
        row, count, ones, node, keys, used = (np.concatenate(parts, axis=-1) for parts in zip(*below))
        end, depth = end + width, depth + 1
    trees = []
    for nodes, used in zip(np.concatenate(levels, axis=1), np.concatenate(uses, axis=1)):
        place, nodes = np.cumsum(used) - 1, nodes[used]
        nodes["left"] = np.where(nodes["left"] < 0, -1, place[nodes["left"]])
        trees.append(nodes)
    return trees


def walk(nodes: np.ndarray, codes: np.ndarray, depths: Sequence[int]) -> list[np.ndarray]:
    """The node that each row has reached at each of the depths."""
    at, row, found = np.zeros(len(codes), np.int64), np.arange(len(codes)), {}
    feature, last, left = (nodes[c].astype(np.int64) for c in ("feature", "bin", "left"))
    features, codes, here = codes.shape[1], codes.reshape(-1), at
    for depth in range(max(depths) + 1):
        if depth in depths:
            found[depth] = at.copy()
        below = left.take(here)
        if (below < 0).any():
            inner = np.flatnonzero(below >= 0)
            row, here, below = row.take(inner), here.take(inner), below.take(inner)
        here = below + (codes.take(row * features + feature.take(here)) > last.take(here))
        at[row] = here
    return [found[depth] for depth in depths]


# ---- the nodes that are too large for one task ------------------------------------------

def split_large_nodes(rows: DataFrame, size: int, members: list[tuple[int, int]], features: int,
                      max_depth: int, seed: int) -> dict:
    """Per member the upper nodes, and for each of their leaves its key, depth and distinct rows."""
    tops = {m: {"nodes": np.array([(0, 0, -1, 0)], NODE), "leaves": {0: (hashed(seed, m[1]), 0, size)}} for m in members}
    while True:
        large = {m: {i: leaf[0] for i, leaf in top["leaves"].items() if leaf[2] > NODE_ROWS and leaf[1] < max_depth}
                 for m, top in tops.items()}
        large = {m: leaves for m, leaves in large.items() if leaves}
        if not large:
            return tops
        uppers = {m: tops[m]["nodes"] for m in large}

        def counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            sums = {}
            for batch in batches:
                part = packed(batch, features)
                codes = part["code"]
                for (leaf, tree), nodes in uppers.items():
                    weights = (*sample(part, seed, tree), np.ones(len(part)))
                    at, = walk(nodes, codes, [max_depth])
                    for node, key in large[leaf, tree].items():
                        here = at == node
                        for feature in tried_features(key, features)[0]:
                            found = np.stack([np.bincount(codes[here, feature], w[here], BINS) for w in weights])
                            name = (leaf, tree, node, int(feature))
                            sums[name] = sums.get(name, 0) + found
            yield pd.DataFrame([(*name, b, *found[:, b]) for name, found in sums.items() for b in range(BINS)],
                               columns=["min_leaf", "tree", "node", "feature", "bin", "n", "k", "size"])

        table = (rows.mapInPandas(counts, "min_leaf int, tree int, node int, feature int, bin int, n double, k double, size double")
                 .groupBy("min_leaf", "tree", "node", "feature", "bin").agg(*[F.sum(c).alias(c) for c in ("n", "k", "size")])
                 .toPandas().sort_values(["min_leaf", "tree", "node", "feature", "bin"]))
        for (leaf, tree, node), found in table.groupby(["min_leaf", "tree", "node"]):
            n, k, held = (found[c].to_numpy().reshape(-1, BINS) for c in ("n", "k", "size"))
            order = {f: i for i, f in enumerate(found["feature"].to_numpy()[::BINS])}
            top = tops[leaf, tree]
            key, depth, _ = top["leaves"].pop(node)
            (last, gain), = best_bins(n, k, [leaf])
            best = max((order[f] for f in tried_features(key, features)[0]), key=lambda i: gain[i])
            top["nodes"]["vote"][node] = round(VOTE * k[0].sum() / max(n[0].sum(), 1))
            if gain[best] <= 1e-9:
                continue
            end, cut = len(top["nodes"]), last[best] + 1
            top["nodes"][node] = (list(order)[best], last[best], end, top["nodes"]["vote"][node])
            top["nodes"] = np.concatenate([top["nodes"], np.array([(0, 0, -1, 0)] * 2, NODE)])
            for i, (child, part) in enumerate(zip(child_keys(key), (held[best, :cut], held[best, cut:]))):
                top["leaves"][end + i] = (np.array([child]), depth + 1, part.sum())


def grow_forest(rows: DataFrame, features: int, leaves: Sequence[int], max_depth: int, num_trees: int, seed: int) -> DataFrame:
    """``num_trees`` trees for each least leaf size, from rows of ``code``, ``key``, ``copies`` and ``ones``.

    Returns a stored table with the nodes below each ``root`` of a tree; root -1 holds its upper nodes.
    """
    rows, size = store_counted(rows, "binned_rows")
    members = [(leaf, tree) for tree in range(num_trees) for leaf in leaves]
    tops = split_large_nodes(rows, size, members, features, max_depth, seed) if size > NODE_ROWS else {}

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            part = packed(batch, features)
            for block in range(len(members) if tops else min(BLOCKS, num_trees)):
                at = walk(tops[members[block]]["nodes"], part["code"], [max_depth])[0] if tops else np.zeros(len(part), int)
                order = np.argsort(at, kind="stable")
                found, first = np.unique(at[order], return_index=True)
                yield pd.DataFrame({"block": block, "root": found,
                                    "rows": [own.tobytes() for own in np.split(part[order], first[1:])][:len(found)]})

    def finish(group: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        block, root = group
        part, out = np.frombuffer(b"".join(parts["rows"]), row_type(features)), []
        for tree in [members[block][1]] if tops else range(block, num_trees, BLOCKS):
            own, (key, depth, _) = leaves, (hashed(seed, tree), 0, size)
            if tops:
                top = tops[members[block]]
                if root not in top["leaves"]:
                    continue  # an upper node that no feature could split
                own, (key, depth, _) = members[block][:1], top["leaves"][root]
            grown = grow(part["code"], *sample(part, seed, tree), key, depth, own, max_depth)
            out += [(leaf, tree, root, nodes.tobytes()) for leaf, nodes in zip(own, grown)]
        return pd.DataFrame(out, columns=["min_leaf", "tree", "root", "nodes"])

    dealt = rows.mapInPandas(deal, "block int, root int, rows binary")
    trees = dealt.repartition(2 * BLOCKS, "block", "root").groupBy("block", "root").applyInPandas(finish, TREES)
    if tops:
        upper = [(leaf, tree, -1, top["nodes"].tobytes()) for (leaf, tree), top in tops.items()]
        trees = trees.unionByName(rows.sparkSession.createDataFrame(upper, TREES))
    return store(trees, "trees")


# ---- scoring ----------------------------------------------------------------------------

def whole_tree(pieces: pd.DataFrame) -> np.ndarray:
    """A tree's upper nodes with the pieces put in the place of their leaves."""
    pieces = {root: np.frombuffer(nodes, NODE) for root, nodes in zip(pieces["root"], pieces["nodes"])}
    parts = [pieces.pop(-1, np.zeros(1, NODE)).copy()]
    end = len(parts[0])
    for root, nodes in pieces.items():
        nodes = nodes.copy()
        nodes["left"][nodes["left"] >= 0] += end
        parts[0][root] = nodes[0]
        parts.append(nodes)
        end += len(nodes)
    return np.concatenate(parts)


def votes(codes: DataFrame, trees: DataFrame, settings: Sequence[tuple[int, int]], num_trees: int) -> DataFrame:
    """Per distinct ``code`` the mean vote for label 1, as ``p0``, ``p1``, ... of each (depth, least leaf)."""
    codes, size = store_counted(codes.select("code").distinct(), "codes")
    row_blocks = max(1, math.ceil(size / NODE_ROWS))
    names = [f"p{i}" for i in range(len(settings))]
    piece = ["row_block", "start", "size", "codes", "sums"]

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"row_block": rows["row_block"][:1], "size": len(rows), "codes": b"".join(rows["code"])})

    def vote(rows: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        out = []
        for row_block, tree_block, size, codes in rows[["row_block", "tree_block", "size", "codes"]].itertuples(index=False):
            codes, sums = np.frombuffer(codes, np.uint8).reshape(size, -1), np.zeros((len(settings), size), np.int64)
            for (leaf, _), pieces in block.groupby(["min_leaf", "tree"]):
                nodes, own = whole_tree(pieces), [i for i, setting in enumerate(settings) if setting[1] == leaf]
                for i, at in zip(own, walk(nodes, codes, [settings[i][0] for i in own])):
                    sums[i] += nodes["vote"][at]
            for start in range(0, size, PIECE_ROWS):
                part = slice(start, start + PIECE_ROWS)
                out.append((row_block, start, len(codes[part]), b"" if tree_block else codes[part].tobytes(), sums[:, part].tobytes()))
        return pd.DataFrame(out, columns=piece)

    def mean(pieces: pd.DataFrame) -> pd.DataFrame:
        size = pieces["size"].iloc[0]
        codes = np.frombuffer(b"".join(pieces["codes"]), np.uint8).reshape(size, -1)
        sums = sum(np.frombuffer(part, np.int64) for part in pieces["sums"]).reshape(-1, size) / (float(VOTE) * num_trees)
        return pd.DataFrame({"code": [code.tobytes() for code in codes]} | dict(zip(names, sums)))

    trees = trees.where(F.col("min_leaf").isin(sorted({leaf for _, leaf in settings})))
    keys, parts = ["row_block", "tree_block"], 2 * BLOCKS * row_blocks
    rows = (codes.select("code", F.pmod(F.xxhash64("code"), F.lit(row_blocks)).cast("int").alias("row_block"))
            .groupBy("row_block").applyInPandas(pack, "row_block int, size int, codes binary")
            .select("*", F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1))).alias("tree_block")))
    dealt = trees.select("*", F.explode(F.sequence(F.lit(0), F.lit(row_blocks - 1))).alias("row_block"),
                         (F.col("tree") % BLOCKS).alias("tree_block"))
    found = (rows.repartition(parts, *keys).groupBy(*keys).cogroup(dealt.repartition(parts, *keys).groupBy(*keys))
             .applyInPandas(vote, "row_block int, start int, size int, codes binary, sums binary"))
    return found.groupBy("row_block", "start").applyInPandas(mean, ", ".join(["code binary", *[f"{name} double" for name in names]]))


# ---- bins, estimator and model ----------------------------------------------------------

def fit_bins(df: DataFrame, features_col: str = "features") -> list[list[float]]:
    """Per feature the upper ends of all bins but the last, at evenly spaced ranks."""
    ranks = F.array(*[F.lit(i / (BINS - 1)) for i in range(BINS - 1)])
    found = (df.select(F.posexplode(vector_to_array(features_col)).alias("feature", "value")).groupBy("feature")
             .agg(F.percentile_approx("value", ranks, 10_000).alias("ends")).orderBy("feature").collect())
    return [sorted(set(r["ends"])) for r in found]


def binned(df: DataFrame, bins: list[list[float]], features_col: str = "features") -> DataFrame:
    """``code``: one byte per feature, the number of its bin."""
    @F.pandas_udf("binary")
    def code(features: pd.Series) -> pd.Series:
        if not len(features):
            return pd.Series([], dtype=object)
        values = np.concatenate(features.to_numpy()).reshape(len(features), -1)
        found = np.stack([np.searchsorted(ends, values[:, i]) for i, ends in enumerate(bins)], axis=1).astype(np.uint8)
        return pd.Series(found.view(f"V{len(bins)}").reshape(-1).tolist())
    return df.withColumn("code", code(vector_to_array(features_col)))


def counted(df: DataFrame, label_col: str = "label") -> DataFrame:
    """Binned rows with equal codes as one row, with its copies and those of label 1."""
    return (df.groupBy("code").agg(F.count(F.lit(1)).alias("copies"), F.count_if(F.col(label_col) == 1).alias("ones"))
            .withColumn("key", F.xxhash64("code")))


class _ForestParams(Params):
    maxDepth = Param(Params._dummy(), "maxDepth", "deepest level of a node", typeConverter=TypeConverters.toInt)
    minLeaf = Param(Params._dummy(), "minLeaf", "least rows of a leaf", typeConverter=TypeConverters.toInt)
    numTrees = Param(Params._dummy(), "numTrees", "number of trees", typeConverter=TypeConverters.toInt)
    seed = Param(Params._dummy(), "seed", "seed of samples and features", typeConverter=TypeConverters.toInt)


class _ForestModelWriter(MLWriter):
    def __init__(self, model: ForestModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession)
        self.model.trees.write.parquet(f"{path}/trees")


class _ForestModelReader(MLReader):
    def load(self, path: str) -> ForestModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        model = ForestModel(self.sparkSession.read.schema(TREES).parquet(f"{path}/trees"))
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model


class ForestModel(Model, _ForestParams, MLReadable, MLWritable):
    """A forest whose trees are a table; saved and loaded with its bins."""

    bins = Param(Params._dummy(), "bins", "bins of each feature as JSON", typeConverter=TypeConverters.toString)

    def __init__(self, trees: DataFrame):
        super().__init__()
        self.trees = trees

    def write(self) -> MLWriter:
        return _ForestModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ForestModelReader()

    def _transform(self, dataset: DataFrame) -> DataFrame:
        rows = binned(dataset, json.loads(self.getOrDefault(self.bins)))
        setting = (self.getOrDefault(self.maxDepth), self.getOrDefault(self.minLeaf))
        scores = votes(rows, self.trees, [setting], self.getOrDefault(self.numTrees))
        return (rows.join(scores, "code", "left").drop("code")
                .withColumn("probability", array_to_vector(F.array(1 - F.col("p0"), F.col("p0")))).drop("p0"))


class Forest(Estimator, _ForestParams, DefaultParamsReadable, DefaultParamsWritable):
    """Gini trees on bootstrap samples, with the square root of the features tried per split."""

    def __init__(self, maxDepth: int = 30, minLeaf: int = 1, numTrees: int = 200, seed: int = 42):
        super().__init__()
        self._set(maxDepth=maxDepth, minLeaf=minLeaf, numTrees=numTrees, seed=seed)

    def _fit(self, dataset: DataFrame) -> ForestModel:
        bins = fit_bins(dataset)
        depth, leaf, trees, seed = (self.getOrDefault(p) for p in (self.maxDepth, self.minLeaf, self.numTrees, self.seed))
        model = ForestModel(grow_forest(counted(binned(dataset, bins)), len(bins), [leaf], depth, trees, seed))
        return model._set(bins=json.dumps(bins), maxDepth=depth, minLeaf=leaf, numTrees=trees, seed=seed)
