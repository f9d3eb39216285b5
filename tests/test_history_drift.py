import json
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import duckdb

from sluice.plans.history import PROFILE, field_types_by_day, profile_versions, record_drift, user_history, value_types
from sluice.plans.users import json_envelope_scan, valid_users
from tests.helpers import assert_same_rows


def plain_versions(records):
    """Versions from (id, fetched_at, page_id, record_index, *profile) rows."""
    moments, out = {}, []
    for row in sorted(records, key=lambda r: r[:4]):
        moments[row[0], row[1]] = row[4:]
    by_id = defaultdict(list)
    for (user, at), profile in moments.items():
        if not by_id[user] or by_id[user][-1][0] != profile:
            by_id[user].append((profile, at))
    for user, versions in by_id.items():
        ends = [at for _, at in versions[1:]] + [None]
        out += [(user, *profile, at, end) for (profile, at), end in zip(versions, ends)]
    return out


def test_versions_of_made_up_profiles(spark):
    rng = random.Random(4)
    rows = [(rng.randrange(5), datetime(2026, 2, 1) + timedelta(hours=rng.randrange(20)), i % 7, i, rng.random() < 0.5,
             rng.choice("AB"), "free", 1.0, rng.choice([[], ["x"], ["x", "y"], ["y", "x"]])) for i in range(200)]
    frame = spark.createDataFrame(rows, "id long, fetched_at timestamp_ntz, page_id long, record_index long, "
                                        "is_active boolean, country string, tier string, score double, tags array<string>")
    assert_same_rows(profile_versions(frame.repartition(5)), plain_versions(rows))


def test_history_of_the_table(spark, tables_dir):
    at = dict(duckdb.sql(f"SELECT page_id, fetched_at FROM '{tables_dir}/user_pages.parquet'").fetchall())
    records = [(r.id, at[r.page_id], r.page_id, r.record_index, *[r[c] for c in PROFILE]) for r in valid_users(spark, tables_dir).collect()]
    assert_same_rows(user_history(spark, tables_dir), plain_versions(records))


def test_types_of_values():
    assert value_types('{"a": {"b\\u002e": [1, 1.0, 1e2, null, [true]]}, "c": "1"}') == {
        ("$", "object"), ("$.a", "object"), ("$.a.b.", "array"), ("$.a.b.[]", "integer"), ("$.a.b.[]", "number"),
        ("$.a.b.[]", "null"), ("$.a.b.[]", "array"), ("$.a.b.[][]", "boolean"), ("$.c", "string")}
    for text in ('{"a": 1, "a": 2}', '{"a": NaN}', "[-Infinity]", '{"a": [{"b": 1, "b": 1}]}'):
        assert value_types(text) == {("$", "invalid")}
    assert value_types("12") == {("$", "integer")} and value_types('"NaN"') == {("$", "string")}


def test_new_types_are_marked_once(spark):
    rows = [(date(2026, 2, 1), '{"a": 1}'), (date(2026, 2, 2), '{"a": "1"}'), (date(2026, 2, 3), '{"a": "1", "b": null}')]
    found = {(r.day.day, r.field, r.type): (r.records, r.is_new) for r in
             field_types_by_day(spark.createDataFrame(rows, "day date, record string")).collect()}
    assert found == {(1, "$", "object"): (1, True), (1, "$.a", "integer"): (1, True), (2, "$", "object"): (1, False),
                     (2, "$.a", "string"): (1, True), (3, "$", "object"): (1, False), (3, "$.a", "string"): (1, False),
                     (3, "$.b", "null"): (1, True)}


def test_drift_counts_every_record(spark, tables_dir):
    at = dict(duckdb.sql(f"SELECT page_id, fetched_at::DATE FROM '{tables_dir}/user_pages.parquet'").fetchall())
    records = json_envelope_scan(spark, tables_dir).collect()
    rows = record_drift(spark, tables_dir).collect()
    per_day = Counter()
    for row in rows:
        per_day[row.day] += row.records if row.field == "$" else 0
    assert per_day == Counter(at[r.page_id] for r in records)
    ages = Counter((at[r.page_id], type(json.loads(r.record)["age"])) for r in records
                   if ("$", "object") in value_types(r.record) and "age" in json.loads(r.record))
    names = {"integer": int, "string": str, "number": float, "null": type(None), "boolean": bool}
    assert {(r.day, names[r.type]): r.records for r in rows if r.field == "$.age"} == dict(ages)
