"""Stream state: late events, batches that run again, and quantile sketches over several batches."""

from __future__ import annotations

import datetime as dt
import math

from shoprec.sources import sinks
from shoprec.streaming import requests, sessions

EVENTS = "user_id string, item_id string, event_type string, event_ts timestamp"
START = dt.datetime(2024, 5, 1, 12, 0)


def _at(minutes: float) -> dt.datetime:
    return START + dt.timedelta(minutes=minutes)


def _visits(log):
    rows = log.visits().orderBy("user_id", "session_start").collect()
    return [
        (r["user_id"], (r["session_start"] - START).total_seconds() / 60, r["session_duration"] / 60, r["session_events"],
         r["session_unique_items"], r["session_purchases"])
        for r in rows
    ]


def test_a_late_event_joins_two_visits_after_a_restart(spark, scratch):
    log = sessions.SlotLog(spark, f"{scratch}/slots")

    def arrive(*events):
        spark.createDataFrame(list(events), EVENTS).write.mode("append").parquet(f"{scratch}/events")
        sessions.run_sessions(spark.readStream.schema(EVENTS).parquet(f"{scratch}/events"), log, f"{scratch}/ckpt")

    arrive(("a", "x", "view", _at(0)), ("a", "y", "transaction", _at(50)), ("b", None, "view", _at(5)), ("b", "x", "view", None))
    assert _visits(log) == [("a", 0, 0, 1, 1, 0), ("a", 50, 0, 1, 1, 1), ("b", 5, 0, 1, 0, 0)]
    arrive(("a", "x", "view", _at(25)))
    assert _visits(log) == [("a", 0, 50, 3, 2, 1), ("b", 5, 0, 1, 0, 0)]
    # Exactly the gap belongs to the visit, a microsecond more doesn't.
    arrive(("a", "z", "view", _at(80)), ("b", "z", "view", _at(35) + dt.timedelta(microseconds=1)))
    assert [v[:1] + v[3:] for v in _visits(log)] == [("a", 4, 3, 1), ("b", 1, 0, 0), ("b", 1, 1, 0)]


def test_a_repeated_batch_adds_nothing(spark, scratch):
    events = spark.createDataFrame([("a", "x", "view", _at(0)), ("a", "x", "view", _at(1))], EVENTS)
    log = sessions.SlotLog(spark, f"{scratch}/slots")
    for _ in range(2):
        log.append(sessions.online_slots(events), 0)
        sinks.write_batch(events, f"{scratch}/batches", 0)
    sinks.write_batch(events.limit(1), f"{scratch}/batches", 10)
    assert _visits(log) == [("a", 0, 1, 2, 1, 0)]
    assert sinks.read_batches(spark, f"{scratch}/batches").count() == 3
    assert sinks.read_batches(spark, f"{scratch}/batches", newest_only=True).count() == 1


def test_sketched_percentiles_over_several_batches(spark, scratch):
    n = 30_000
    log = spark.range(n).selectExpr(
        "cast(id as string) request_id", "timestamp'2024-05-01 12:00:00' + make_interval(0,0,0,0,0,0,id % 3000) ts",
        "cast((id * 7919) % 30000 as double) latency_ms",
    )
    log.repartition(4).write.parquet(f"{scratch}/log")
    stream = spark.readStream.schema(log.schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/log")
    requests.run_to_table(requests.latency_sketches(stream), f"{scratch}/out", f"{scratch}/ckpt")
    assert spark.read.parquet(f"{scratch}/out").select("batch").distinct().count() == 4
    (row,) = requests.latency_percentiles(sinks.read_batches(spark, f"{scratch}/out", newest_only=True)).collect()
    assert row["n"] == n
    for p, name in zip(requests.PERCENTILES, ("p50_ms", "p95_ms", "p99_ms")):
        assert abs(row[name] - (math.ceil(p * n) - 1)) <= 0.005 * n
