"""The corpus operators bound to the named tables of a folder, with production settings.

Each function takes ``(spark, tables_dir)`` and returns a compact, checkable result for every
row of its table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import (exact_dedup, mixing, near_dedup, packing, pieces, quality, secrets, sharding,
                        token_counts, url_filter, vector_dedup)
from sluice.sources.tables import read_table

URL_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"),
             ("allow", "org/fr/"))
SHARDS = 8


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents repeat a text, and which one of them stays."""
    return exact_dedup.deduplicate(read_table(spark, tables_dir, "documents"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or by its host's place in the link graph."""
    return url_filter.judge_pages(read_table(spark, tables_dir, "pages"), URL_RULES)


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds what looks like a credential."""
    return secrets.summarize_secrets(secrets.scan_secrets(read_table(spark, tables_dir, "documents")))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of each document, and where it would be with one more shard."""
    placed = sharding.shard_documents(read_table(spark, tables_dir, "documents"),
                                      sharding.even_tree(SHARDS), sharding.even_tree(SHARDS + 1))
    return placed.withColumn("law", F.lit("key"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicate texts that each document belongs to."""
    return near_dedup.near_duplicates(read_table(spark, tables_dir, "documents"))


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    packed = packing.pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_path())
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    return mixing.mix_sources(read_table(spark, tables_dir, "documents"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for each document from a model fitted on the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    model = quality.fit_quality(docs, read_table(spark, tables_dir, "labels"))
    return quality.score_quality(docs, model)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of tokens of each document."""
    return token_counts.count_tokens(read_table(spark, tables_dir, "documents"), tokenizer_path())


def linked_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate embeddings within each label."""
    return vector_dedup.link_vectors(read_table(spark, tables_dir, "embeddings"))


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's piece ids and of the text that they decode to."""
    model = tokenizer_path("piece_bpe_32k.model")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", pieces.encode_pieces(model)("text").alias("ids"))
    return docs.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                       F.sha2(pieces.decode_pieces(model)("ids"), 256).alias("decoded_sha256"))
