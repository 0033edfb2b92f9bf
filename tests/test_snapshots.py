"""Versioned snapshots, what their readers report, and serving from a saved model."""

from __future__ import annotations

import datetime as dt

import pytest

from shoprec.operators import activity, temporal
from shoprec.plans import features
from shoprec.sources import schemas, sinks
from shoprec.sources.tables import read_csv
from tests.conftest import data_root

SMALL = "sf0.001"


def test_window_features_without_events(spark):
    none = features.events_clean(spark, data_root(SMALL)).where("false")
    assert temporal.user_window_features(none).count() == temporal.item_window_features(none).count() == 0
    assert activity.pair_summary(none).count() == 0


def test_csv_with_line_breaks_and_another_column_order(spark, scratch):
    with open(f"{scratch}/props.csv", "w") as file:
        file.write('itemid,value,property,timestamp\n7,"two\nlines",title,5\n8,x,brand,6\n')
    rows = read_csv(spark, f"{scratch}/props.csv", schemas.TABLES["item_props_part1"]).collect()
    assert sorted(map(tuple, rows)) == [(5, 7, "title", "two\nlines"), (6, 8, "brand", "x")]
    report = spark.createDataFrame([("a\nb", 1)], "name string, n int")
    path = sinks.write_csv_report(report, f"{scratch}/report")
    assert sinks.read_csv_report(spark, path, report.schema).collect() == report.collect()
