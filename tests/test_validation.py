"""Envelope splitting and record validation on made-up records (invented for the tests)."""

import json

import pyarrow as pa
import pytest
from sluice.plans import customers, history, users
from sluice.sources.envelope import split_batches, split_envelope


def test_split_keeps_exact_element_text():
    payload = '{"status": "ok", "results": [ {"a": 1.0,  "b": [1, 2]} , 3, "x"], "count": 9}'
    assert split_envelope(payload) == (None, ['{"a": 1.0,  "b": [1, 2]}', "3", '"x"'])


def test_split_reasons():
    assert split_envelope(None)[0] == "null_payload"
    assert split_envelope('{"results": [1')[0] == "invalid_json"
    assert split_envelope("[1, 2]")[0] == "not_object"
    assert split_envelope('{"results": null}')[0] == "no_results_array"
    assert split_envelope('{"status": "ok"}')[0] == "no_results_array"
    assert split_envelope('{"results": [{"v": NaN}], "results": [7]}') == (None, ["7"])


USER = {"id": 604, "username": "mira", "email": "mira@post.example", "age": 57, "is_active": False,
        "signup_date": "2019-11-30", "profile": {"country": "NO", "tier": "basic", "score": 7.5},
        "tags": ["north", "early"]}


def user(**changed):
    return json.dumps({k: v for k, v in (USER | changed).items() if v != "left out"})


def profile(**changed):
    return user(profile=USER["profile"] | changed)


def test_pages_are_split_a_few_at_a_time():
    pages = pa.RecordBatch.from_pydict({"payload": [f'{{"results": [{i}]}}' for i in range(250)]})
    parts = list(split_batches([pages], 0))
    assert max(part.num_rows for part in parts) <= 100
    assert [page["split"]["records"] for part in parts for page in part.to_pylist()] == [[str(i)] for i in range(250)]


@pytest.mark.parametrize("job", [users.rejected_users, users.validation_errors, customers.spend_by_profile, history.user_history])
def test_records_are_parsed_once(spark, tables_dir, job):
    plan = job(spark, tables_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson(") == 1
