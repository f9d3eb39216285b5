import datetime
import re

import duckdb
import pytest

from sluice.plans.schemas import infer_csv_types
from sluice.sources.inferred import infer_types


def fits(kind, text):
    """Whether one text fits a type, in plain Python."""
    if kind == "bigint":
        return bool(re.fullmatch("[+-]?[0-9]+", text)) and -2 ** 63 <= int(text) < 2 ** 63
    if kind == "double":
        return bool(re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text))
    day, _, time = text.partition("T" if "T" in text else " ")
    if bool(time) != (kind == "timestamp") or not re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", day):
        return False
    try:
        datetime.date.fromisoformat(day)
        return kind == "date" or bool(re.fullmatch(r"([01][0-9]|2[0-3])(:[0-5][0-9]){2}(\.[0-9]+)?", time))
    except ValueError:
        return False


def plain_type(values):
    known = [v for v in values if v not in (None, "", " ", "NA", "N/A", "null")]
    return next((k for k in ("bigint", "double", "date", "timestamp") if known and all(fits(k, v) for v in known)), "string")


CASES = [["1", "-2", "+03", None, "NA"], ["1", "2.5"], ["9223372036854775808"], ["1", " 4 "], ["1\n"], ["1e5"], [".5"], ["1."],
         ["2026-02-28", "null"], ["2026-02-29"], ["2026-2-3"], ["2026-02-28T23:59:59.5", "2026-02-28 00:00:00"],
         ["2026-02-28T24:00:00"], ["2026-02-28", "2026-02-28T00:00:00"], ["", " ", "N/A", None], ["x", "1"], ["NaN"]]


def test_types_of_odd_columns(spark):
    rows = [tuple(case[i] if i < len(case) else None for case in CASES) for i in range(5)]
    text = spark.createDataFrame(rows, ", ".join(f"`c.{i}` string" for i in range(len(CASES)))).repartition(3)
    found = infer_types(text)
    assert [kind for _, kind, _ in found] == [plain_type(case) for case in CASES]
    assert [missing for *_, missing in found] == [sum(v in (None, "", " ", "NA", "N/A", "null") for v in column)
                                                  for column in zip(*rows)]
    assert {kind for _, kind, _ in infer_types(text.where("false"))} == {"string"}


@pytest.mark.parametrize("table", ["web_logs", "shop_orders", "app_events", "subscribers"])
def test_delivered_tables(spark, tables_dir, table):
    found = {r.column_name: (r.column_type, r.missing) for r in infer_csv_types(spark, tables_dir, [table]).collect()}
    given = duckdb.sql(f"SELECT * FROM '{tables_dir}/{table}.parquet'")
    columns = list(zip(*given.fetchall()))
    kept = {"BIGINT": "bigint", "DOUBLE": "double", "TIMESTAMP": "timestamp"}
    for name, kind, values in zip(given.columns, given.types, columns):
        missing = sum(v in (None, "", " ", "NA", "N/A", "null") for v in values)
        assert found.pop(name) == (kept.get(str(kind)) or plain_type(values), missing), name
    assert not found
