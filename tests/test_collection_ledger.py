import asyncio
import json
import time

import duckdb
import pytest
from sluice.sources import ledger


LATENCY_SQL = """
WITH k AS (SELECT DISTINCT key_id FROM fetch_keys),
c AS (SELECT key_id, a AS attempt, p.status, p.latency_ms,
             coalesce(p.status = 200 AND try_cast(p.body AS JSON) IS NOT NULL AND json_type(try_cast(p.body AS JSON)) = 'OBJECT', false) AS ok
      FROM k CROSS JOIN range(1, 4) r(a) LEFT JOIN product_service p ON p.product_id = key_id AND p.attempt = a),
made AS (SELECT *, CASE WHEN ok THEN 'success' WHEN status IS NULL THEN 'timeout' ELSE 'error' END AS outcome,
                CASE WHEN status IS NULL THEN 3000 ELSE latency_ms END AS wait
         FROM c WHERE NOT EXISTS (FROM c b WHERE b.key_id = c.key_id AND b.ok AND b.attempt < c.attempt))
SELECT key_id, outcome, count(*), sum(wait) FROM made GROUP BY GROUPING SETS ((key_id, outcome), (outcome))
"""


def views(tables_dir):
    con = duckdb.connect()
    for table in ("fetch_keys", "product_service"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{tables_dir}/{table}.parquet'")
    return con


def test_a_stopped_collection_goes_on(spark, scratch):
    requests = spark.sql("""SELECT * FROM VALUES (1L, TIMESTAMP_NTZ '2026-02-02 00:00:00'), (2L, TIMESTAMP_NTZ '2026-02-08 23:59:59'),
        (1L, TIMESTAMP_NTZ '2026-02-09 00:00:00'), (2L, TIMESTAMP_NTZ '2026-02-10 00:00:00'), (3L, TIMESTAMP_NTZ '2026-02-16 00:00:00')
        AS t(key_id, requested_at)""")
    asked = []

    def look_up(keys):
        rows = sorted(map(tuple, keys.collect()))
        asked.append(rows)
        if len(asked) == 2:
            raise RuntimeError("stopped")
        return spark.createDataFrame([(k, k + before >= 4 or k == 1, 3, f"body {k}" if k + before >= 4 or k == 1 else None)
                                      for k, before in rows], "key_id long, ok boolean, attempts int, data string")

    with pytest.raises(RuntimeError):
        ledger.collect_weekly(requests, look_up, f"{scratch}/ledger")
    rows = ledger.collect_weekly(requests, look_up, f"{scratch}/ledger").collect()
    assert asked == [[(1, 0), (2, 0)], [(2, 3)], [(2, 3)], [(3, 0)]]
    assert sorted((str(r.run_week), r.key_id, r.ok, r.calls, r.data) for r in rows) == [
        ("2026-02-02", 1, True, 3, "body 1"), ("2026-02-02", 2, False, 3, None),
        ("2026-02-09", 1, True, 0, "body 1"), ("2026-02-09", 2, True, 3, "body 2"), ("2026-02-16", 3, False, 3, None)]
