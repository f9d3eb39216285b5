"""Each job compared with independent reference SQL run by DuckDB on the same tables."""

import pytest

from sluice.plans import churn
from tests.helpers import assert_same_rows, duckdb_rows

TABLES = ["web_logs", "shop_orders", "region_managers", "app_events", "subscribers",
          "fetch_keys", "product_service"]


CHURN_CASES = [
    (churn.null_token_scan, churn.NULL_TOKEN_SCAN_REFERENCE_SQL),
    (churn.first_rows, churn.FIRST_ROWS_REFERENCE_SQL),
    (churn.class_distribution, churn.CLASS_DISTRIBUTION_REFERENCE_SQL),
    (churn.class_profile, churn.CLASS_PROFILE_REFERENCE_SQL),
    (churn.map_labels, churn.MAP_LABELS_REFERENCE_SQL),
    (churn.rate_by_group, churn.RATE_BY_GROUP_REFERENCE_SQL),
    (churn.contingency_table, churn.CONTINGENCY_TABLE_REFERENCE_SQL),
    (churn.box_stats, churn.BOX_STATS_REFERENCE_SQL),
    (churn.roc_auc, churn.ROC_AUC_REFERENCE_SQL),
    (churn.fit_median_imputer, churn.FIT_MEDIAN_IMPUTER_REFERENCE_SQL),
    (churn.fit_mode_imputer, churn.FIT_MODE_IMPUTER_REFERENCE_SQL),
]


@pytest.mark.parametrize("query,sql", CHURN_CASES, ids=[c[0].__name__ for c in CHURN_CASES])
def test_churn_matches_reference_sql(spark, tables_dir, query, sql):
    expected = duckdb_rows(tables_dir, sql, TABLES)
    assert_same_rows(query(spark, tables_dir), expected)
