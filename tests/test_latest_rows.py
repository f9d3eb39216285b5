import random
from datetime import datetime, timedelta

import duckdb

from sluice.operators.latest import latest_rows, row_changes
from sluice.streaming.current_rows import read_current_rows, start_current_rows
from tests.helpers import assert_same_rows

SCHEMA = "id string, region string, amount string, at timestamp_ntz"


def made_up_rows(rng, n):
    start = datetime(2026, 1, 1)
    return [(f"k{rng.randrange(40)}", rng.choice([None, "", "a", "b", "é", "Z"]), rng.choice([None, "1", "10", "9"]),
             start + timedelta(hours=rng.randrange(30))) for _ in range(n)]


def plain_latest(rows):
    best = {}
    for row in rows:
        order = (row[3], *[(v is not None, (v or "").encode()) for v in row[1:3]])
        if row[0] not in best or order > best[row[0]][0]:
            best[row[0]] = (order, row)
    return [row for _, row in best.values()]


def test_stream_keeps_the_latest_row_whole(spark, scratch):
    rng = random.Random(1)
    rows = made_up_rows(rng, 600)
    schema = spark.createDataFrame([], SCHEMA).schema
    landing, work = f"{scratch}/landing", f"{scratch}/work"
    # Arrivals out of order, some repeated, with a stop and a restart between them.
    for part in (rows[300:], rows[:350]):
        for i in range(0, len(part), 60):
            spark.createDataFrame(part[i:i + 60], SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        start_current_rows(spark, landing, schema, work, "id", "at", files_per_batch=1, merge_every=4).awaitTermination()
    assert_same_rows(read_current_rows(spark, work, schema, "id", "at"), plain_latest(rows))
    assert_same_rows(latest_rows(spark.createDataFrame(rows, SCHEMA), "id", "at"), plain_latest(rows))


def test_changes_between_exports(spark):
    rng = random.Random(2)
    old, new = (dict((r[0], r[1:3]) for r in made_up_rows(rng, 60)) for _ in range(2))
    for key in list(old)[:10]:
        new[key] = old[key]
    frames = [spark.createDataFrame([(k, *v) for k, v in side.items()], "id string, region string, amount string") for side in (old, new)]
    want = []
    for key in old.keys() | new.keys():
        a, b = old.get(key), new.get(key)
        if a != b:
            change = "added" if a is None else "removed" if b is None else "changed"
            want.append((key, change, [c for c, x, y in zip(("region", "amount"), a or (), b or ()) if x != y], a, b))
    for buckets in (1, 7, 65_536):
        assert_same_rows(row_changes(*frames, "id", ["region", "amount"], buckets), want)
    swapped = {"added": "removed", "removed": "added", "changed": "changed"}
    assert_same_rows(row_changes(*frames[::-1], "id", ["region", "amount"]),
                     [(k, swapped[c], columns, b, a) for k, c, columns, a, b in want])
    assert row_changes(frames[0], frames[0], "id", ["region", "amount"]).count() == 0


def test_latest_orders_of_the_table(spark, tables_dir):
    orders = spark.read.parquet(f"{tables_dir}/shop_orders.parquet")
    newest = duckdb.sql(f"""
        SELECT order_id, order_date, region, category, quantity, unit_price, discount, ingested_at
        FROM '{tables_dir}/shop_orders.parquet'
        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC, order_date DESC NULLS LAST,
            region DESC NULLS LAST, category DESC NULLS LAST, quantity DESC NULLS LAST, unit_price DESC NULLS LAST,
            discount DESC NULLS LAST) = 1""").fetchall()
    assert_same_rows(latest_rows(orders, "order_id", "ingested_at"), newest)
