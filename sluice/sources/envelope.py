"""Splitting API page envelopes ``{"status", "count", "results": [...]}`` into records.

A page is usable when its payload parses as JSON (a bare NaN and repeated keys are
accepted, the last repeated key winning), the root is an object and ``results`` holds an
array. Each element is returned as its exact source text, from its first to its last
character, so later validation sees the record exactly as it was sent. The split is a
small Python helper run over Arrow batches; everything after it is Spark expressions.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_WS = re.compile(r"[ \t\n\r]*")
PAGES_AT_ONCE = 100

SPLIT_TYPE = T.StructType([T.StructField("reason", T.StringType()),
                           T.StructField("records", T.ArrayType(T.StringType()))])


def _skip(text: str, i: int) -> int:
    return _WS.match(text, i).end()


def _results_span(text: str, scan) -> tuple[int, int]:
    """Start and end offsets of the last top-level ``results`` value of a valid object."""
    i = _skip(text, 0) + 1  # past '{'
    span = None
    while True:
        i = _skip(text, i)
        if text[i] == "}":
            return span
        key, i = scan(text, i)
        i = _skip(text, i) + 1  # past ':'
        start = _skip(text, i)
        _, end = scan(text, start)
        if key == "results":
            span = (start, end)
        i = _skip(text, end)
        if text[i] == ",":
            i += 1


def _element_spans(text: str, start: int, scan) -> list[tuple[int, int]]:
    spans = []
    i = _skip(text, start + 1)  # past '['
    if text[i] == "]":
        return spans
    while True:
        begin = _skip(text, i)
        _, end = scan(text, begin)
        spans.append((begin, end))
        i = _skip(text, end)
        if text[i] == "]":
            return spans
        i += 1


def split_envelope(text: str | None) -> tuple[str | None, list[str] | None]:
    """``(reason, None)`` for an unusable page, else ``(None, element texts)``."""
    if text is None:
        return "null_payload", None
    try:
        root = json.loads(text)
    except (ValueError, RecursionError):
        return "invalid_json", None
    if not isinstance(root, dict):
        return "not_object", None
    if not isinstance(root.get("results"), list):
        return "no_results_array", None
    scan = json.JSONDecoder().scan_once
    begin, _ = _results_span(text, scan)
    return None, [text[a:b] for a, b in _element_spans(text, begin, scan)]


def split_batches(batches: Iterable[pa.RecordBatch], place: int) -> Iterator[pa.RecordBatch]:
    """Batches of pages with a column ``split`` made from column ``place``, a few pages at a time.

    A task's memory so doesn't grow with its pages.
    """
    for batch in batches:
        for start in range(0, batch.num_rows, PAGES_AT_ONCE):
            part = batch.slice(start, PAGES_AT_ONCE)
            reasons, records = zip(*map(split_envelope, part.column(place).to_pylist()))
            found = pa.StructArray.from_arrays(
                [pa.array(reasons, pa.string()), pa.array(records, pa.list_(pa.string()))], ["reason", "records"])
            yield pa.RecordBatch.from_arrays([*part.columns, found], [*part.schema.names, "split"])


def split_pages(pages: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Pages with a ``split`` struct: the rejection reason, or the record texts."""
    place = pages.columns.index(payload_col)
    return pages.mapInArrow(lambda batches: split_batches(batches, place),
                            T.StructType([*pages.schema.fields, T.StructField("split", SPLIT_TYPE)]))


def envelope_records(split: DataFrame, id_col: str = "page_id") -> DataFrame:
    """``(page_id, record_index, record)``: one row per element of every usable page."""
    good = split.where(F.col("split.reason").isNull())
    return good.select(id_col, F.posexplode("split.records").alias("record_index", "record")) \
        .select(id_col, F.col("record_index").cast("bigint"), "record")


def envelope_rejects(split: DataFrame, id_col: str = "page_id") -> DataFrame:
    return split.where(F.col("split.reason").isNotNull()).select(
        id_col, F.col("split.reason").alias("reason"))
