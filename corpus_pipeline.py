"""From raw documents to packed training sequences, in five filtering and shaping stages.

Each stage takes the documents that the one before it kept and returns documents again; the
last returns pieces of training sequences. Between stages the documents are written as Parquet,
so a stage can be rerun on its own and lost executors cost little.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import exact_dedup, mixing, near_dedup, packing, quality
from sluice.llm.queries import tokenizer_path
from sluice.sources.stored import store
from sluice.sources.tables import read_table


def identified(docs: DataFrame) -> DataFrame:
    """``docs`` with a doc_id made from the row where it has none, above 2**62 so that given ids go first."""
    made = F.xxhash64(*docs.columns).bitwiseAND(F.lit(2 ** 62 - 1)).bitwiseOR(F.lit(2 ** 62))
    return docs.withColumn("doc_id", F.coalesce("doc_id", made))


def only(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is in ``chosen``."""
    return docs.join(chosen.select("doc_id"), "doc_id", "left_semi").select(*docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality model rejects."""
    docs = identified(docs)
    model = quality.fit_quality(docs, read_table(spark, sf_dir, "labels"))
    return only(docs, quality.score_quality(docs, model).where("predicted = 1"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each distinct text, also where a document was delivered repeatedly."""
    docs = identified(docs)
    kept = exact_dedup.deduplicate(docs).where("kept").select("doc_id", F.unhex("text_sha256").alias("same_text"))
    key = ["doc_id", "same_text"]
    return (docs.withColumn("same_text", exact_dedup.text_digest(F.col("text"))).dropDuplicates(key)
            .join(kept, key, "left_semi").select(*docs.columns))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates, also where a document was delivered repeatedly."""
    docs = identified(docs)
    # Between two spaces, texts of the same words have the same digest.
    words = F.concat(F.lit(" "), F.coalesce("text", F.lit("")), F.lit(" "))
    return (only(docs, near_dedup.near_duplicates(docs).where("kept"))
            .withColumn("same_words", exact_dedup.text_digest(words))
            .dropDuplicates(["doc_id", "same_words"]).select(*docs.columns))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights.

    Equal rows share a key: their copies are added up and given to one of them.
    """
    rows = docs.withColumn("row_key", F.xxhash64(*docs.columns))
    copies = (mixing.mix_sources(rows.select(F.col("row_key").alias("doc_id"), "source", "text"))
              .groupBy(F.col("doc_id").alias("row_key")).agg(F.sum("copies").alias("copies")).where("copies > 0"))
    return (rows.join(copies, "row_key").dropDuplicates(["row_key", "doc_id"])
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return packing.pack_documents(docs, tokenizer_path())


STAGES = [
    ("quality", keep_good),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("mix", mix_to_weights),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), f"corpus_{name}")
    return docs
