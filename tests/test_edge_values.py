"""Values at the edge of a type fail their own record or comparison, never the job."""

import json

import pytest
from pyspark.sql import functions as F

from sluice.functions import small
from sluice.operators import clean
from sluice.operators.reconcile import ReconcileError, assert_agree, reconcile


def test_whole_numbers_are_compared_exactly(spark):
    table = lambda *rows: spark.createDataFrame(rows, "k string, n long, x double")
    left = table(("a", 1_000_000, 1.0), ("b", 1, 2.0), ("c", 1, 1.0))
    right = table(("a", 1_000_001, 1.0 + 1e-9), ("b", 1, 2.5), ("d", 1, 1.0))
    found = {(r["k"], r["column"], r["issue"]) for r in reconcile(left, right, ["k"]).collect()}
    assert found == {("a", "n", "differs"), ("b", "x", "differs"), ("c", None, "missing_right"),
                     ("d", None, "missing_left")}
    with pytest.raises(ReconcileError, match="in 4 places"):
        assert_agree(left, right, ["k"])
    assert_agree(left, left, ["k"])
