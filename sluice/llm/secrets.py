"""Credentials in texts, by well-known patterns and by local entropy.

Patterns give the base spans. Beyond them, long runs of identifier characters are scanned with
a sliding window whose Shannon entropy is kept up to date by the counts of the character that
enters and the one that leaves. Each run is held to the threshold of the narrowest character
class that it belongs to; windows on an allow-list (names, numbers, placeholders) don't count.
Everything runs as column expressions on one row at a time: no shuffle, no Python.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BASE_PATTERNS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{12,}",
    "hex": r"[0-9a-f]{32,}",
}
ASSIGNED_CHARS = 8

WINDOW = 20
CANDIDATE = rf"[A-Za-z0-9+/=_-]{{{WINDOW},}}"
# Only words and numbers that are kept apart don't mix letters with digits.
MIXED = r"[A-Za-z][0-9]|[0-9][A-Za-z]"
# Texts that stand in for a secret, and identifiers that aren't secret.
PLACEHOLDER = r"(?i)example|sample|placeholder|changeme|redacted|x{5}|(.)\1{5}"
HARMLESS_RUN = r"(?i)^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$"


@dataclass(frozen=True)
class CharacterClass:
    """Characters, and the bits per character from which a window of them looks random."""
    kind: str
    alphabet: str
    bits: float


# Narrowest first. Twenty random hex digits reach about 3.3 bits, twenty of 64 characters 4.1.
CLASSES = (CharacterClass("entropy_hex", "0123456789abcdef", 3.0),
           CharacterClass("entropy_base36", string.digits + string.ascii_lowercase, 3.6),
           CharacterClass("entropy_base64", string.digits + string.ascii_letters + "+/=_-", 3.7))

SPAN = "array<struct<start:int,rank:int,stop:int,kind:string>>"
# Marks where matches begin and end; the same character in a text is replaced by another.
MARK, STAND_IN = "\x01", "\x02"


def holds_random_window(run: Column, bits: float, window: int = WINDOW) -> Column:
    """Whether any ``window`` characters of ``run`` look random.

    They do if their Shannon entropy reaches ``bits`` per character and they mix letters with digits
    and hold no placeholder. ``run`` is ASCII. A step updates the counts and the sum of
    ``n * log2(n)`` for one character in and one out, so time is linear in the run.
    """
    term = F.array(*[F.lit(n * math.log2(n) if n else 0.0) for n in range(window + 1)])
    numbers = F.lit(bytes(range(window + 1)))
    code = lambda at: F.ascii(F.substring(run, at, F.lit(1)).cast("string")) + 1
    start = F.struct(F.lit(bytes(128)).alias("counts"), F.lit(0.0).alias("total"), F.lit(False).alias("random"))

    def move(state: Column, char: Column, by: int) -> Column:
        """The state with one more or one less of a character."""
        count = F.ascii(F.substring(state["counts"], char, F.lit(1)).cast("string"))
        return F.struct(
            F.overlay(state["counts"], F.substring(numbers, count + 1 + by, F.lit(1)), char).alias("counts"),
            (state["total"] + F.element_at(term, count + 1 + by) - F.element_at(term, count + 1)).alias("total"),
            state["random"].alias("random"))

    def bound(value: Column, use) -> Column:
        """``use(value)`` with the value computed once."""
        return F.element_at(F.transform(F.array(value), use), 1)

    def judge(state: Column, at: Column) -> Column:
        recent = F.substring(run, at - window + 1, F.lit(window)).cast("string")
        random = ((at >= window) & (F.lit(math.log2(window)) - state["total"] / window >= bits)
                  & recent.rlike(MIXED) & ~recent.rlike(PLACEHOLDER))
        return F.struct(state["counts"].alias("counts"), state["total"].alias("total"), random.alias("random"))

    def step(state: Column, at: Column) -> Column:
        left = F.when(at > window, move(state, code(at - window), -1)).otherwise(state)
        moved = bound(left, lambda s: move(s, code(at), 1))
        return F.when(state["random"], state).otherwise(bound(moved, lambda s: judge(s, at)))

    return F.aggregate(F.sequence(F.lit(1), F.length(run)), start, step, lambda state: state["random"])


def found_spans(text: Column, pattern: str, judge) -> Column:
    """Spans (code points, end exclusive) of the matches for which ``judge`` names a kind.

    ``judge`` maps a match to ``struct(rank, kind)`` or null. Matches are marked and the text is
    cut at the marks, so every second piece is a match and lengths add up to positions.
    """
    marked = F.regexp_replace(F.replace(text, F.lit(MARK), F.lit(STAND_IN)), pattern, f"{MARK}$0{MARK}")

    def step(state: Column, piece: Column) -> Column:
        # Spans are gathered as text, since every step copies the state.
        stop = state["at"] + F.length(piece)
        span = F.transform(F.filter(F.array(judge(piece)), lambda kind: kind.isNotNull()), lambda kind: F.concat_ws(
            ":", state["at"], kind["rank"], stop, kind["kind"], F.lit(",")))
        return F.struct(stop.alias("at"), (~state["hit"]).alias("hit"),
                        F.when(state["hit"], F.concat(state["found"], F.array_join(span, "")))
                        .otherwise(state["found"]).alias("found"))

    def read(span: Column) -> Column:
        part = F.split(span, ":")
        return F.struct(part[0].cast("int").alias("start"), part[1].cast("int").alias("rank"),
                        part[2].cast("int").alias("stop"), part[3].alias("kind"))

    found = F.aggregate(F.split(marked, MARK), F.struct(F.lit(0).alias("at"), F.lit(False).alias("hit"),
                                                        F.lit("").alias("found")), step, lambda s: s["found"])
    spans = F.transform(F.array_remove(F.split(found, ":,"), ""), read)
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(SPAN))


def of_kind(rank: int, kind: str) -> Column:
    return F.struct(F.lit(rank).alias("rank"), F.lit(kind).alias("kind"))


def judge_run(run: Column) -> Column:
    """The entropy kind of a run of identifier characters, or null when it looks harmless."""
    kind = F.when(~run.rlike(MIXED) | run.rlike(HARMLESS_RUN), F.lit(None))
    for i, each in enumerate(CLASSES):
        fits = run.rlike(f"^[{each.alphabet.replace('-', '')}-]*$") if "-" in each.alphabet \
            else run.rlike(f"^[{each.alphabet}]*$")
        kind = kind.when(fits, F.when(holds_random_window(run.cast("binary"), each.bits),
                                      of_kind(len(BASE_PATTERNS) + i, each.kind)))
    return kind


def written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Find the secrets in every whole text of ``docs`` (doc_id, text).

    Returns ``doc_id``, ``base`` (spans by pattern) and ``spans`` (those and the entropy spans that
    don't overlap them), arrays of ``struct(start, rank, stop, kind)`` by start, then rank. A null
    or empty text has none. Overlapping base spans of different kinds all stay.
    """
    text = F.coalesce("text", F.lit(""))
    judges = {
        "assign": lambda m: F.when(F.length(F.regexp_extract(m, BASE_PATTERNS["assign"], 2))
                                   >= ASSIGNED_CHARS, of_kind(0, "assign")),
        "access": lambda m: of_kind(1, "access"),
        "hex": lambda m: of_kind(2, "hex"),
    }
    base = F.array_sort(F.concat(*[found_spans(text, BASE_PATTERNS[k], judge) for k, judge in judges.items()]))
    found = docs.select("doc_id", base.alias("base"), found_spans(text, CANDIDATE, judge_run).alias("runs"))
    apart = F.filter("runs", lambda run: ~F.exists(
        "base", lambda b: (b["start"] < run["stop"]) & (run["start"] < b["stop"])))
    return found.select("doc_id", "base", F.array_sort(F.concat("base", apart)).alias("spans"))


def summarize_secrets(found: DataFrame) -> DataFrame:
    """Counts per base kind, a digest of the base spans, and all spans as text."""
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint")
    return found.select("doc_id", *[count(kind).alias(f"n_{kind}") for kind in BASE_PATTERNS],
                        F.sha2(written(F.col("base")), 256).alias("base_sha256"),
                        written(F.col("spans")).alias("spans"))
