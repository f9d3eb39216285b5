import random
from datetime import datetime, timedelta

from sluice.plans.visits import group_visits
from sluice.streaming.visits import closed_visits, read_visits, start_visits
from tests.helpers import as_multiset

SCHEMA = "ip string, user_agent string, timestamp string, status string, received_at timestamp_ntz"


def test_stream_equals_the_batch_report_after_a_restart(spark, scratch):
    # Made-up log lines, a tenth of them late by up to three days.
    rng, start, rows = random.Random(3), datetime(2026, 2, 1), []
    for _ in range(900):
        at = start + timedelta(minutes=rng.randrange(12 * 1440 // 10) * 10)
        delay = timedelta(hours=rng.choice([0] * 9 + [rng.randrange(1, 72)]))
        rows.append((f"10.0.0.{rng.randrange(3)}", rng.choice([None, "a"]), at.isoformat(), rng.choice(["200", "503"]), at + delay))
    rows += [("10.0.0.1", "a", "never", "200", start), ("10.0.0.1", "a", "2026-02-30T00:00:00", "200", start)]
    rows.sort(key=lambda row: row[4])
    schema = spark.createDataFrame([], SCHEMA).schema
    landing, work = f"{scratch}/landing", f"{scratch}/work"
    published = []
    for part in (rows[:400], rows[400:]):
        for i in range(0, len(part), 100):
            spark.createDataFrame(part[i:i + 100], SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        start_visits(spark, landing, schema, work, files_per_batch=1).awaitTermination()
        published.append(set(as_multiset(map(tuple, closed_visits(spark, work).collect()))))
    limit = timedelta(hours=48)
    on_time = [r for r in rows if r[2].startswith("2026-02-30") or r[2] == "never" or r[4] - datetime.fromisoformat(r[2]) <= limit]
    newest = rows[-1][4]
    want = [(*r, r.ended_at + timedelta(minutes=30) + limit < newest)
            for r in group_visits(spark.createDataFrame(on_time, SCHEMA)).collect()]
    assert as_multiset(map(tuple, read_visits(spark, work).collect())) == as_multiset(want)
    assert published[0] and published[0] <= published[1]
    assert spark.read.parquet(f"{work}/late").count() == len(rows) - len(on_time) > 0
