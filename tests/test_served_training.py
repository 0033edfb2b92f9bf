"""Features as known at serving time, on a few invented events and served lists."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from shoprec.plans import training

START = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
EVENTS = "event_ts timestamp, visitorid long, itemid long, event string, event_type int, transactionid long"
SERVED = (
    "request_id string, ts timestamp, user_id string, model_version string, rank int, item_id string, score double, "
    "confidence_lower double, confidence_upper double"
)


def at(hours: float) -> dt.datetime:
    return START + dt.timedelta(hours=hours)


def table(spark, schema, rows):
    return spark.createDataFrame(rows, schema)


def made_up_inputs(spark):
    codes = {"view": 1, "addtocart": 2, "transaction": 3, "share": None}
    happened = [
        (1, 7, 10, "view"), (1, 7, 10, "view"), (2, 8, 10, "transaction"), (3, 7, 11, "transaction"), (5, 7, 10, "share"),
        (5, 9, 10, "view"), (6, 7, 10, "addtocart"),
    ]
    events = table(spark, EVENTS, [(at(h), v, i, e, codes[e], None) for h, v, i, e in happened])
    lists = [("a", 5, "7", 1, "10"), ("a", 5, "7", 2, "11"), ("a", 5, "7", 2, "11"), ("b", 90, " 7", 1, "10"), ("b", 90, " 7", 2, "99"),
             ("c", 0, "guest-1", 1, "10"), ("c", 0, "guest-1", 2, None)]
    served = table(spark, SERVED, [(r, at(h), u, "m", k, i, 0.5, 0.0, 1.0) for r, h, u, k, i in lists])
    log = [(0, 10, "price", "5.0"), (4, 10, "price", "6.5"), (50, 10, "price", "n7"), (4, 10, "categoryid", "3"), (6, 11, "price", "1")]
    properties = table(spark, "timestamp long, itemid long, property string, value string",
                       [(int(at(h).timestamp() * 1000), i, p, v) for h, i, p, v in log])
    return served, events, properties


def test_lists_are_whole_in_one_of_three_parts(spark):
    rows = [(f"r{i}", k, i % 4 == 0) for i in range(200) for k in range(3)]
    parts = training.split_served_lists(table(spark, "request_id string, rank int, is_validation boolean", rows))
    lists = parts.groupBy("request_id").agg(F.collect_set("part").alias("parts"), F.first("is_validation").alias("later")).collect()
    assert all(len(r["parts"]) == 1 and (r["parts"] == ["test"]) == r["later"] for r in lists)
    assert {r["parts"][0] for r in lists} == {"train", "stopping", "test"}
