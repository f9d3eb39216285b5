"""Near-duplicate embeddings by Euclidean p-stable hashing and exact cosine checks.

For unit vectors a cosine is a distance. Each table projects a vector on random Gaussian
directions and cuts the projections into cells; close vectors share all cells of at least one
table with high probability. Vectors that share a cell are compared exactly, block against
block, and a pair counts in the first table in which it meets. Blocks hand on link counts and
one spanning forest, never their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.components import connected_components, lowest_linked
from sluice.sources.stored import store

# A pair at cosine 0.93 shares a cell of some table with chance 0.98, at 0.94 with 0.993 and at 0.95
# with 0.998. Unrelated vectors rarely meet in any table; where a label holds many millions of
# vectors, more directions and tables keep such meetings rare.
TABLES, DIRECTIONS, CELL = 70, 18, 2.0
BLOCK = 1024
# Rows of small cells that one call compares, cell by cell.
ROWS_PER_CALL = 5_000
CELL_KEY = ["table", "cell", "label", "length"]


def cells(vectors: np.ndarray, seed: int = 7) -> np.ndarray:
    """One 64-bit cell name per vector and table."""
    random = np.random.default_rng([seed, vectors.shape[1]])
    directions = random.standard_normal((vectors.shape[1], TABLES * DIRECTIONS))
    shifts = random.uniform(0, CELL, TABLES * DIRECTIONS)
    mixers = random.integers(1, 2 ** 63, DIRECTIONS, np.int64) | 1
    steps = np.floor((vectors @ directions + shifts) / CELL).astype(np.int64)
    with np.errstate(over="ignore"):
        return (steps.reshape(len(vectors), TABLES, DIRECTIONS) * mixers).sum(2)


def hash_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add unit vectors and cells to rows (rep, copies, label, vector)."""
    for batch in batches:
        vectors = batch.column(3).to_pylist()
        units, names = [None] * len(vectors), [None] * len(vectors)
        for size in set(map(len, vectors)):
            at = [i for i, vector in enumerate(vectors) if len(vector) == size]
            block = np.array([vectors[i] for i in at], float)
            block /= np.abs(block).max(1)[:, None]
            block /= np.linalg.norm(block, axis=1)[:, None]
            for i, unit, name in zip(at, block, cells(block)):
                units[i], names[i] = unit, name
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), batch.column(2), pa.array(units, pa.list_(pa.float64())),
             pa.array(names, pa.list_(pa.int64()))], ["rep", "copies", "label", "unit", "cells"])


def link_cells(least: float):
    """Compare the rows of each cell's pair of blocks; emit links per vector and a forest."""
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        found = [np.empty((3, 0), np.int64)]
        ids, copies, blocks, units, names = (
            rows[c].to_numpy() for c in ("rep", "copies", "block", "unit", "cells"))
        for (table, _, _, _, low, high), at in rows.groupby(CELL_KEY + ["low", "high"]).indices.items():
            a = at[blocks[at] == low]
            b = a if low == high else at[blocks[at] == high]
            if not len(a) or not len(b):
                continue
            linked = np.stack(units[a]) @ np.stack(units[b]).T >= least
            if low == high:
                np.fill_diagonal(linked, False)
            if not linked.any():
                continue
            p, q = np.stack(names[a]), np.stack(names[b])
            for earlier in range(table):
                linked &= p[:, earlier, None] != q[None, :, earlier]
            low_a, low_b = lowest_linked(linked, ids[a], ids[b])
            found.append(np.stack([ids[a], linked @ copies[b], low_a]))
            if low != high:
                found.append(np.stack([ids[b], linked.T @ copies[a], low_b]))
        out = pd.DataFrame(np.concatenate(found, 1).T, columns=["rep", "links", "to"])
        return out[out["links"] > 0]

    return compare


def link_vectors(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """Link rows of ``vectors`` (vec_id, label, embedding) of one label by cosine.

    Returns one row per input row: ``vec_id``, ``n_links`` (other rows linked directly),
    ``component_id`` (the smallest vec_id reachable) and ``kept`` (that is this row). No link has a
    cosine under ``least``. Rows with a null label, and vectors that are null, empty or all zero or
    hold nulls or non-finite numbers, link with nothing. Vectors of different lengths are never
    compared. Equal vectors are one class: its rows are counted, not expanded into pairs. A null
    vec_id is returned without links.
    """
    finite = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf"))
    usable = F.coalesce(F.col("vec_id").isNotNull() & F.col("label").isNotNull()
                        & F.forall("embedding", finite) & F.exists("embedding", lambda v: v != 0),
                        F.lit(False))
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), "label",
                          F.col("embedding").cast("array<double>").alias("embedding"), usable.alias("usable"))
    # Two 64-bit hashes stand for a vector where only its identity counts.
    name = [F.xxhash64("label", "embedding").alias("h1"),
            F.xxhash64(F.lit(1), "embedding", "label").alias("h2")]
    classes = store(rows.where("usable").select("*", *name).groupBy("h1", "h2")
                    .agg(F.min("vec_id").alias("rep"), F.count(F.lit(1)).alias("copies"),
                         F.first("label").cast("string").alias("label"), F.first("embedding").alias("embedding")),
                    "vector_classes")
    hashed = store(classes.select("rep", "copies", "label", "embedding").mapInArrow(
        hash_vectors, "rep long, copies long, label string, unit array<double>, cells array<long>"), "cells")
    met = hashed.select("rep", F.posexplode("cells").alias("table", "cell"), "label",
                        F.size("unit").alias("length"))
    shared = met.groupBy(*CELL_KEY).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    # A cell of many vectors is cut into blocks, and each pair of blocks is compared on its own.
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    placed = store(met.join(shared, CELL_KEY).withColumn("blocks", blocks)
                   .withColumn("block", F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int")), "shared_cells")
    # Small cells share a call; its rows stay about as many however many cells there are.
    calls = placed.agg(F.coalesce(F.sum("blocks"), F.lit(0))).first()[0] // ROWS_PER_CALL + 1
    pairs = (placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
             .withColumn("call", F.pmod(F.xxhash64(*CELL_KEY, "low", "high"), F.lit(calls)))
             .drop("label", "length").join(hashed.select("rep", "copies", "unit", "cells", "label",
                                                        F.size("unit").alias("length")), "rep"))
    found = store(pairs.groupBy("call")
                  .applyInPandas(link_cells(least), "rep long, links long, to long"), "links")
    links = found.groupBy("rep").agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("rep").alias("a"), F.col("to").alias("b")))
    classes = (classes.select("h1", "h2", "rep", "copies").join(links, "rep", "left")
               .join(components.withColumnRenamed("node", "rep"), "rep", "left")
               .select("h1", "h2", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                       F.coalesce("component", "rep").alias("component")))
    linked = rows.where("usable").select("vec_id", *name).join(classes, ["h1", "h2"])
    out = linked.select("vec_id", "n_links", F.col("component").alias("component_id")).unionByName(
        rows.where("NOT usable").select("vec_id", F.lit(0).cast("bigint").alias("n_links"),
                                        F.col("vec_id").alias("component_id")))
    return out.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
