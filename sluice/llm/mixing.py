"""Mixing sources to target weights by balanced sampling.

Every document of a source should be taken ``target / size of the source`` times on average.
The whole part of that number is taken for certain; the fraction is an inclusion probability
that the cube method turns into yes or no. It moves the probabilities of three documents at a
time along the direction that changes neither their expected document count nor their expected
word count, until one of them reaches 0 or 1. At the end a source has a dozen open documents at
most; for these the choice closest to the expected words is taken.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.sources.stored import store

WORD = r"[^\x20\x09-\x0D]+"
# A source is balanced in this many independent parts first; what they leave open is balanced
# again by source. Parts are streamed, so their size isn't bounded by memory.
PARTS = 256
# Open documents that the last choice of a source is made among: 2 ** 12 combinations.
LANDING = 12
CLOSE = 1e-9
ROW_SCHEMA = "doc_id long, source string, size long, open double"


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3.0) -> DataFrame:
    """Add ``target`` to ``sizes`` (source, source_size): its share of all words.

    Sources take ``weights`` in turn, in code-point order with null last. A target stops at
    ``most`` times the source's size and the excess is shared among the others by weight. That
    ends at ``min(most * size, level * weight)`` for one common level, found in a single pass over
    the sources in the order in which they fill up. The table has one row per source.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.pmod(place, F.lit(len(weights))) + 1).cast("int"))
    ranked = sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * most)
    fills = Window.orderBy(F.col("cap") / F.col("weight"), "weight", F.col("source").isNull(), "source")
    whole = Window.partitionBy()
    levels = (ranked.withColumn("full", F.coalesce(F.sum("cap").over(
                  fills.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
              .withColumn("open", F.sum("weight").over(fills.rowsBetween(0, Window.unboundedFollowing)))
              .withColumn("total", F.sum("source_size").over(whole))
              .withColumn("level", (F.col("total") - F.col("full")) / F.col("open"))
              # The first source, in filling order, that its level doesn't fill sets the level.
              .withColumn("place", F.row_number().over(fills))
              .withColumn("level", F.min(F.when(F.col("level") * F.col("weight") <= F.col("cap"),
                                                F.struct("place", "level"))).over(whole)["level"]))
    return levels.select("source", "source_size", F.least(
        F.col("cap"), F.coalesce(F.col("level"), F.lit(0.0)) * F.col("weight")).alias("target"))


class Unit:
    """A document on its way: ``open`` is its inclusion probability, decided at 0 or 1."""

    __slots__ = ("doc_id", "source", "size", "open")

    def __init__(self, doc_id: int | None, source: str | None, size: int, open: float):
        self.doc_id, self.source, self.size, self.open = doc_id, source, size, open

    def decided(self) -> bool:
        if CLOSE < self.open < 1 - CLOSE:
            return False
        self.open = float(round(self.open))
        return True


def move(a: Unit, b: Unit, c: Unit) -> None:
    """Move three units along the direction that keeps both sums, until one is decided.

    The direction spans the null space of the constraints "documents" and "words"; where all
    sizes are equal, two units trade probability one for one.
    """
    way = (c.size - b.size, a.size - c.size, b.size - a.size)
    if not any(way):
        way = (1, -1, 0)
    units = [(unit, u) for unit, u in zip((a, b, c), way) if u]
    ahead = min(((1 - unit.open) if u > 0 else unit.open) / abs(u) for unit, u in units)
    back = min((unit.open if u > 0 else (1 - unit.open)) / abs(u) for unit, u in units)
    # Going ahead with chance back / (ahead + back) keeps every probability in expectation.
    chance = (xxhash.xxh64_intdigest(f"{a.doc_id} {b.doc_id} {c.doc_id}") + 0.5) / 2.0 ** 64
    step = ahead if chance * (ahead + back) < back else -back
    for unit, u in units:
        unit.open += step * u


def land(units: list[Unit]) -> None:
    """Decide a few units: expected words are met as closely as possible, then documents."""
    if not units:
        return
    choices = (np.arange(2 ** len(units))[:, None] >> np.arange(len(units))) & 1
    sizes, chances = np.array([u.size for u in units], float), np.array([u.open for u in units])
    words = np.abs(choices @ sizes - sizes @ chances)
    documents = np.abs(choices.sum(1) - chances.sum())
    best = choices[np.argmin(words + documents * sizes.mean() / 100)]
    for unit, taken in zip(units, best):
        unit.open = float(taken)


def fly(last: bool):
    """A task that balances rows (part, doc_id, source, size, open), sorted by part and source.

    It holds a few rows at a time. Each part and source ends with up to two open rows, or with
    none if ``last``.
    """
    most = LANDING if last else 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, held = None, []
        for batch in batches:
            out = []
            for part, *row in zip(*[column.to_pylist() for column in batch.columns]):
                unit = Unit(*row)
                if (part, unit.source) != group:
                    if last:
                        land(held)
                    out += held
                    group, held = (part, unit.source), []
                held.append(unit)
                while len(held) > most:
                    # Short documents go first with a long one, so those left at the end are of
                    # all sizes and their last choice can meet the words closely.
                    held.sort(key=lambda unit: unit.size)
                    move(held[0], held[1], held[-1])
                    out += [unit for unit in held if unit.decided()]
                    held = [unit for unit in held if not unit.decided()]
            yield rows_of(out)
        if last:
            land(held)
        yield rows_of(held)

    return run


def rows_of(units: list[Unit]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([u.doc_id for u in units], pa.int64()), pa.array([u.source for u in units], pa.string()),
         pa.array([u.size for u in units], pa.int64()), pa.array([u.open for u in units], pa.float64())],
        ["doc_id", "source", "size", "open"])


def balance(rows: DataFrame) -> DataFrame:
    """Decide every fractional ``open`` of ``rows`` (doc_id, source, size, open)."""
    part = F.pmod(F.xxhash64("doc_id", "size"), F.lit(PARTS)).cast("int")
    order = ["part", "source", "doc_id", "size"]
    first = store(rows.select(part.alias("part"), "*").repartition("part", "source")
                  .sortWithinPartitions(*order).mapInArrow(fly(last=False), ROW_SCHEMA), "balanced_parts")
    is_open = (F.col("open") > 0) & (F.col("open") < 1)
    landed = (first.where(is_open).select(F.lit(0).alias("part"), "*").repartition("source")
              .sortWithinPartitions(*order).mapInArrow(fly(last=True), ROW_SCHEMA))
    return first.where(~is_open).unionByName(landed)


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3.0) -> DataFrame:
    """Decide how often each row of ``docs`` (doc_id, source, text) is taken.

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target`` (words of its
    source in the mix), ``copies`` and ``taken`` (``size * copies``). ``copies`` is at most ``most``,
    rounded up. A null source is a source of its own; a null or blank text has size 0 and is never
    taken. Choices depend on ids and sizes alone, so reruns agree and equal rows are
    interchangeable.
    """
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("bigint")
    rows = store(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                             F.col("source").cast("string").alias("source"), size.alias("size")), "sizes")
    targets = store(source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")),
                                   weights, most), "targets")
    times = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    known = lambda rows: rows.join(targets.withColumnRenamed("source", "of"),
                                   F.col("source").eqNullSafe(F.col("of"))).drop("of")
    chances = known(rows).select("doc_id", "source", "size", (times - F.floor(times)).alias("open"))
    # Copies that are whole to within rounding have nothing to decide.
    settled = (F.col("open") < CLOSE) | (F.col("open") > 1 - CLOSE)
    decided = (chances.where(settled).withColumn("open", F.round("open"))
               .unionByName(balance(chances.where(~settled))))
    copies = (F.floor(times) + F.col("open")).cast("bigint")
    return known(decided).select("doc_id", "source", "size", "source_size", "target",
                                 copies.alias("copies"), (copies * F.col("size")).alias("taken"))
