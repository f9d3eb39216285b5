"""Packing of documents into training sequences of even cost.

Attention makes a document's cost grow with its tokens and with their square. Each task
fills pools of sequences: documents longer than a sequence are cut, then pieces are placed
in descending order of cost, each in the cheapest sequence that still has room. What fits
nowhere whole is cut over the gaps, so a pool wastes less than one sequence. Pools stay within
a task, so nothing is shuffled and a lost task is simply run again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.words import token_id_table

END_OF_DOCUMENT = 1
POOL_SEQUENCES = 512
PIECE_SCHEMA = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, "
                "offset long, ids binary")


def attention_cost(tokens: int, per_token: float = 1.0, per_pair: float = 1 / 1024) -> float:
    """Relative cost of training on one piece of ``tokens`` tokens."""
    return per_token * tokens + per_pair * tokens * tokens


def place_pieces(lengths: list[int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Place documents of the given lengths: ``(document, start, length, sequence, offset)``.

    Uses ``ceil(sum(lengths) / capacity)`` sequences at most one more than the full ones need.
    """
    placed, rest, sequences = [], [], 0
    for doc, length in enumerate(lengths):
        whole = length // capacity
        for i in range(whole):
            placed.append((doc, i * capacity, capacity, sequences, 0))
            sequences += 1
        if length % capacity:
            rest.append((length % capacity, doc, whole * capacity))
    rest.sort(key=lambda piece: (-piece[0], piece[1]))
    count = -(-sum(length for length, _, _ in rest) // capacity)
    cost, used = np.zeros(count), np.zeros(count, np.int64)

    def put(doc: int, start: int, length: int, at: int) -> None:
        placed.append((doc, start, length, sequences + at, int(used[at])))
        used[at] += length
        cost[at] += attention_cost(length)

    uncut = []
    for length, doc, start in rest:
        at = int(np.argmin(np.where(used + length <= capacity, cost, np.inf)))
        if used[at] + length <= capacity:
            put(doc, start, length, at)
        else:
            uncut.append((length, doc, start))
    for length, doc, start in uncut:
        while length:
            at = int(np.argmin(used))
            part = min(length, capacity - int(used[at]))
            put(doc, start, part, at)
            start, length = start + part, length - part
    return placed


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048) -> DataFrame:
    """Pack all of ``docs`` (doc_id, text) into sequences of at most ``capacity`` tokens.

    A document is the ids of its text followed by id 1; a null or empty text is that id alone.
    Returns one row per piece: ``doc_id``, ``start`` (tokens of the document before it),
    ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (place in the sequence, gapless from
    0) and ``ids`` (little-endian unsigned 32-bit integers). Each row of ``docs`` is packed on its
    own, also when ids repeat or are null. Sequence ids are unique but not consecutive.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, end = token_id_table(tokenizer_path), np.array([END_OF_DOCUMENT], "<u4").tobytes()
        first = TaskContext.get().partitionId() << 40
        pool, held = [], 0

        def flush() -> pa.RecordBatch:
            nonlocal first, held
            placed = place_pieces([len(ids) // 4 for _, ids in pool], capacity)
            docs, starts, lengths, sequences, offsets = zip(*placed)
            columns = [
                pa.array([pool[doc][0] for doc in docs], pa.int64()), pa.array(starts, pa.int64()),
                pa.array(lengths, pa.int64()), pa.array([len(pool[doc][1]) // 4 for doc in docs], pa.int64()),
                pa.array([first + at for at in sequences], pa.int64()), pa.array(offsets, pa.int64()),
                pa.array([pool[doc][1][4 * start:4 * (start + length)]
                          for doc, start, length, _, _ in placed], pa.binary())]
            first += max(sequences) + 1
            pool.clear()
            held = 0
            return pa.RecordBatch.from_arrays(
                columns, ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), table.look_up(batch.column(1).to_pylist())):
                pool.append((doc_id, b"".join(ids) + end))
                held += len(pool[-1][1]) // 4
                if held >= POOL_SEQUENCES * capacity:
                    yield flush()
        if pool:
            yield flush()

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(pack, PIECE_SCHEMA)
