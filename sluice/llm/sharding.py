"""Stable placement of documents on a tree of regions, racks and shards.

Every shard draws an exponential waiting time for a document, ``-ln(u) / weight`` with ``u``
hashed from the document's id and the shard. A rack's draw is the earliest of its shards and a
region's the earliest of its racks, so each node is drawn in proportion to the weight below
it. The document descends to the earliest region, then rack, then shard. Because a shard's
draws depend on nothing else, raising its weight or adding it moves rows into it only, and
lowering or removing it moves only its own rows; all other subtrees keep theirs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.sources.stored import store


@dataclass(frozen=True)
class Shard:
    number: int
    region: int
    rack: int
    weight: float = 1.0


def even_tree(shards: int, racks_per_region: int = 2, shards_per_rack: int = 2) -> list[Shard]:
    """``shards`` equal shards that fill one rack and region after the other."""
    return [Shard(i, i // (racks_per_region * shards_per_rack), i // shards_per_rack)
            for i in range(shards)]


def place(key: Column, tree: Sequence[Shard]) -> Column:
    """The number of the shard that ``key`` descends to."""
    def draw(shard: Shard) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(f"shard-{shard.number}")), 11)
        return -F.log((bits + F.lit(0.5)) / F.lit(float(2 ** 53))) / F.lit(shard.weight)

    def earliest(nodes: list[Column]) -> Column:
        return F.least(*nodes) if len(nodes) > 1 else nodes[0]

    regions = {}
    for shard in tree:
        regions.setdefault(shard.region, {}).setdefault(shard.rack, []).append(
            F.struct(draw(shard).alias("wait"), F.lit(shard.number).alias("shard")))
    by_region = [earliest([earliest(shards) for shards in racks.values()])
                 for racks in regions.values()]
    return earliest(by_region)["shard"]


def shard_documents(docs: DataFrame, tree: Sequence[Shard], grown: Sequence[Shard],
                    buckets: int = 1024) -> DataFrame:
    """Place ``docs`` (doc_id, text) on ``tree`` and number each shard's rows from 0.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``, ``shard``,
    ``slot`` (gapless within the shard) and ``grown_shard`` (the shard on tree ``grown``).
    A null text has size 1 and the checksum of no bytes; all rows with a null doc_id share a
    shard. Slots are counted per hash bucket and offset by the totals of earlier buckets, so no
    task numbers a whole shard; the totals have at most shards x ``buckets`` rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"),
                       F.crc32(text).alias("text_crc32"))
    rows = store(rows.select("*", place(F.col("doc_id"), tree).alias("shard"),
                             place(F.col("doc_id"), grown).alias("grown_shard"),
                             F.pmod(F.xxhash64("doc_id", "text_crc32", "size"), F.lit(buckets))
                             .cast("int").alias("bucket")), "placed_rows")
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = (rows.groupBy("shard", "bucket").agg(F.count(F.lit(1)).alias("n"))
              .select("shard", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")))
    within = Window.partitionBy("shard", "bucket").orderBy("doc_id", "text_crc32", "size")
    return (rows.withColumn("place", F.row_number().over(within) - 1)
            .join(F.broadcast(totals), ["shard", "bucket"])
            .select("doc_id", "size", "text_crc32", "shard",
                    (F.col("first") + F.col("place")).cast("bigint").alias("slot"), "grown_shard"))
