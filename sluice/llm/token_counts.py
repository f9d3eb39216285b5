"""Exact token counts of texts without encoding each text and without a shuffle.

Lookups have two tiers. The lengths of frequent words are encoded once on the driver and
broadcast as one compact table; a word that isn't there is encoded by the worker that meets
it and kept in that worker's cache. The table only saves work: counts are the same whatever
it holds.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.words import WordTable, split_words, worker_value

# About how many openings the broadcast table is drawn from, and its largest size (about 3 MB).
FREQUENT_FROM_DOCS, FREQUENT_FROM_CHARS, FREQUENT_WORDS = 2_000, 2_000, 50_000


def frequent_lengths(docs: DataFrame, tokenizer_path: str) -> dict[str, int]:
    """Token counts of the words met most often in the openings of documents drawn from the whole table."""
    share = min(1.0, FREQUENT_FROM_DOCS / max(docs.count(), 1))
    openings = docs.select(F.substring("text", 1, FREQUENT_FROM_CHARS)).sample(share, seed=1)
    seen = Counter(word for row in openings.collect() for word in split_words(row[0] or ""))
    words = {word for word, _ in seen.most_common(FREQUENT_WORDS)}
    table = WordTable(tokenizer_path, len)
    table.learn(words)
    return {word: table[word] for word in words}


def count_tokens(docs: DataFrame, tokenizer_path: str, most_tokens: int = 2048) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` for every row of ``docs``.

    Counts equal those of the tokenizer in ``tokenizer_path`` (a ``tokenizers`` JSON file that
    every executor can read) without added special tokens; special strings inside a text count as
    it treats them. A null text counts as empty: no bytes, no tokens. ``docs`` needs doc_id
    and text; rows are neither merged nor dropped.
    """
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_lengths(docs, tokenizer_path))

    def begin() -> WordTable:
        table = WordTable(tokenizer_path, len)
        table.update(frequent.value)
        return table

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = worker_value(("lengths", tokenizer_path), begin)
        for batch in batches:
            tokens = [sum(lengths) for lengths in table.look_up(batch.column(2).to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(tokens, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce("text", F.lit(""))
    counted = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                          F.octet_length(text).cast("bigint").alias("n_bytes"),
                          text.alias("text")).mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > most_tokens)
