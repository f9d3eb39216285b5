"""Dated versions of user profiles, and changes in the shape of the records that bring them."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.plans import users
from sluice.sources import envelope

PROFILE = ("is_active", "country", "tier", "score", "tags")


def profile_versions(records: DataFrame, fields=PROFILE) -> DataFrame:
    """Versions of each ``id``'s ``fields`` over time, from records taken at ``fetched_at``.

    Of an id's records of one moment the one with the largest page_id, then record_index, counts.
    A version starts where a value differs from the record before and lasts until the next one
    starts; the last has no end.
    """
    newest = F.struct("page_id", "record_index")
    moments = records.groupBy("id", "fetched_at").agg(F.max_by(F.struct(*fields), newest).alias("profile"))
    in_order = Window.partitionBy("id").orderBy("fetched_at")
    changed = F.lag("fetched_at").over(in_order).isNull() | ~F.lag("profile").over(in_order).eqNullSafe(F.col("profile"))
    return (moments.withColumn("changed", changed).where("changed")
            .select("id", "profile.*", F.col("fetched_at").alias("valid_from"),
                    F.lead("fetched_at").over(in_order).alias("valid_to")))


def user_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    pages = users.pages(spark, tables_dir).select("page_id", "fetched_at")
    return profile_versions(users.valid_users(spark, tables_dir).join(pages, "page_id"))


class Unclear(ValueError):
    """The record has a key twice in one object, or a number that JSON doesn't know."""


def _object(pairs: list[tuple]) -> dict:
    found = dict(pairs)
    if len(found) < len(pairs):
        raise Unclear
    return found


def _constant(name: str):
    raise Unclear


def value_types(record: str) -> set[tuple[str, str]]:
    """``(field, JSON type)`` of every value in a record, itself included as ``$``."""
    try:
        # Numbers with a fraction or an exponent become complex, so that they differ from whole ones.
        open_ = [("$", json.loads(record, object_pairs_hook=_object, parse_float=lambda text: 1j, parse_int=lambda text: 1,
                                  parse_constant=_constant))]
    except (ValueError, RecursionError):
        return {("$", "invalid")}
    found = set()
    while open_:
        field, value = open_.pop()
        if isinstance(value, dict):
            kind = "object"
            open_ += [(f"{field}.{key}", inner) for key, inner in value.items()]
        elif isinstance(value, list):
            kind = "array"
            open_ += [(f"{field}[]", inner) for inner in value]
        else:
            kind = {str: "string", bool: "boolean", type(None): "null", int: "integer", complex: "number"}[type(value)]
        found.add((field, kind))
    return found


def field_types_by_day(records: DataFrame) -> DataFrame:
    """The JSON types that each field of ``records`` (day, record) has per day, and whether they are new.

    Fields are found in the records at any depth: ``$`` is the record, ``.key`` a value in an
    object, ``[]`` an element of an array. ``records`` counts those that have the type there at least
    once; ``is_new`` marks types that the field had on no earlier day.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = Counter((day, *each) for day, record in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
                           for each in value_types(record))
            if seen:
                days, fields, kinds = zip(*seen)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(days, pa.date32()), pa.array(fields), pa.array(kinds), pa.array(seen.values(), pa.int64())],
                    ["day", "field", "type", "records"])

    first = F.min("day").over(Window.partitionBy("field", "type"))
    return (records.select("day", "record").mapInArrow(count, "day date, field string, type string, records bigint")
            .groupBy("day", "field", "type").agg(F.sum("records").alias("records"))
            .withColumn("is_new", F.col("day") == first))


def record_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    days = users.pages(spark, tables_dir).select("page_id", F.to_date("fetched_at").alias("day"))
    return field_types_by_day(envelope.envelope_records(users.split_pages(spark, tables_dir)).join(days, "page_id"))
