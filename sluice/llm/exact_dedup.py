"""Exact deduplication against a persistent index of text digests.

Texts are equal when they match after every run of ASCII white space is replaced by one
space. The index is a Parquet table bucketed and sorted by digest: a new batch is reduced
to one row per digest, shuffled once to the index's buckets, kept by a sort-merge
anti-join, and appended. Earlier batches are never rewritten or reshuffled.
"""

from __future__ import annotations

import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.session import new_run_dir
from sluice.sources.stored import store

WHITE_SPACE_RUN = r"[\x20\x09-\x0D]+"


def text_digest(text: Column) -> Column:
    """SHA-256 (binary) of the text with white space normalised; null counts as empty."""
    plain = F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE_RUN, " ")
    return F.unhex(F.sha2(plain, 256))


class DigestIndex:
    """Digests seen so far, each with the id of the document that represents it.

    ``path`` must lie in storage that all executors share. The folder outlives the session:
    opening it again with the same number of buckets continues the index. Choose ``buckets``
    so that one bucket of the final index (about 45 bytes a text) fits a task.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 128):
        self.spark, self.buckets = spark, buckets
        self.name = f"digest_index_{zlib.crc32(path.encode()):08x}"
        location = path.replace("'", "\\'")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name} (digest BINARY, keep_id BIGINT) "
                  f"USING parquet CLUSTERED BY (digest) SORTED BY (digest) "
                  f"INTO {buckets} BUCKETS LOCATION '{location}'")

    def table(self) -> DataFrame:
        return self.spark.table(self.name)

    def add_new(self, candidates: DataFrame) -> None:
        """Append the rows of ``candidates`` (unique digests) whose digest isn't held yet."""
        fresh = candidates.join(self.table().hint("merge"), "digest", "left_anti")
        (store(fresh.select("digest", "keep_id"), "new_digests")
         .repartition(self.buckets, "digest").sortWithinPartitions("digest")
         .write.insertInto(self.name))


def deduplicate(docs: DataFrame, index: DigestIndex | None = None) -> DataFrame:
    """Match ``docs`` (doc_id, text) with the index and with each other.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the document that represents the
    text: the one already indexed, else the smallest doc_id of this batch), ``group_size``
    (rows of this batch with the text), ``kept`` (this row stays) and ``text_sha256``.
    Without ``index`` a new one is started for this batch. Null and empty texts are one
    group; a null doc_id never represents a text unless all ids of its group are null, and
    then none of its rows is kept. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    index = index or DigestIndex(spark, new_run_dir(spark, "digest_index"))
    rows = store(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                             text_digest(F.col("text")).alias("digest")), "digests")
    groups = rows.groupBy("digest").agg(F.min("doc_id").alias("keep_id"),
                                        F.count(F.lit(1)).alias("group_size"))
    index.add_new(groups)
    held = store(groups.drop("keep_id").join(index.table().hint("merge"), "digest"), "held_digests")
    return rows.join(held, "digest").select(
        "doc_id", "keep_id", "group_size",
        F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(False)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
