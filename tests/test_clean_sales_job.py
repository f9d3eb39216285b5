"""The whole cleaning job writes the same reports as the single-step jobs compute alone."""

import os

import pytest

from sluice.plans import sales
from tests.helpers import as_multiset

STANDALONE = {
    "shape": sales.table_shape,
    "null_counts": sales.null_counts,
    "describe": sales.describe_numeric,
    "cleaning_audit": sales.cleaning_audit,
    "category_summary": sales.category_summary,
    "sales_pivot": sales.sales_pivot,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_reports_match_single_steps(spark, scratch, folder):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    if not os.path.isdir(tables_dir):
        pytest.skip(f"no {folder} tables")
    rows, _ = sales.clean_sales_job(spark, tables_dir, out_dir=scratch)
    assert rows.count() == sales.orders(spark, tables_dir).count()
    assert as_multiset(rows.collect()) == as_multiset(sales.cleaned(spark, tables_dir).collect())
    for name, query in STANDALONE.items():
        written = spark.read.parquet(os.path.join(scratch, name))
        assert as_multiset(written.collect()) == as_multiset(query(spark, tables_dir).collect()), name
