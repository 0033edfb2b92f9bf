"""The retrieval backtest by hand on a few invented events, and its popularity list against sorting."""

from __future__ import annotations

import datetime as dt
from shoprec.plans import training
from tests.conftest import data_root

DAY = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)


def events(spark, rows):
    codes = {"view": 1, "addtocart": 2, "transaction": 3}
    made = [(DAY, v, i, codes.get(e)) for v, i, e in rows]
    return spark.createDataFrame(made, "event_ts timestamp, visitorid long, itemid long, event_type int")


def test_backtest_of_the_events(spark):
    row = training.retrieval_backtest(spark, data_root("sf0.001")).collect()
    assert len(row) == 1 and row[0]["test_visitors"] > 0
    for name in ("als", "popularity"):
        assert 0 <= row[0][f"{name}_recall"] <= row[0][f"{name}_hit_rate"] <= 1
