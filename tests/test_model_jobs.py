"""Properties of the model and monitoring jobs whose values depend on fitted models."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from shoprec.operators import monitoring as operators_monitoring
from shoprec.plans import monitoring, training
from tests.conftest import data_root

SMALL = "sf0.001"


def test_ranking_dataset_has_one_numeric_row_per_candidate(spark):
    root = data_root(SMALL)
    rows = training.ranking_dataset(spark, root)
    assert rows.count() == training.time_split(spark, root).count()
    feats = [c for c in rows.columns if c.startswith(("u_", "i_"))] + ["als_score"]
    assert len(feats) > 40
    nulls = rows.select([F.sum(F.col(c).isNull().cast("int")).alias(c) for c in feats]).first()
    assert all(v == 0 for v in nulls)


def test_regressor_holdout_splits_every_row(spark):
    root = data_root(SMALL)
    r = training.regressor_holdout(spark, root).first()
    assert r["n_train"] + r["n_test"] == training.ranking_dataset(spark, root).count()
    assert r["n_test"] > 0 and math.isfinite(r["r2"])


def test_monitoring_run_logs_both_records(spark, scratch):
    root = data_root(SMALL)
    out = f"{scratch}/mon"
    row = monitoring.run_monitoring(spark, root, out).collect()
    assert len(row) == 1
    latest = spark.read.parquet(f"{root}/served_recs.parquet").agg(F.max_by("model_version", "ts")).first()[0]
    assert row[0]["model_version"] == latest
    assert row[0]["retrain"] in (True, False)
    logs = spark.read.json(f"{out}/performance_log").unionByName(spark.read.json(f"{out}/drift_log"))
    assert sorted(r["log"] for r in logs.collect()) == ["drift", "performance"]
    assert "run_date" in logs.columns
    assert spark.read.parquet(f"{out}/run_snapshot").count() == 1


def test_snapshots_are_stale_after_an_hour_or_when_missing(spark):
    built = dt.datetime(2026, 9, 1, 12, tzinfo=dt.timezone.utc)
    rows = [("new", built), ("old", built - dt.timedelta(seconds=1)), ("old", built - dt.timedelta(days=1))]
    snapshots = spark.createDataFrame(rows, "table_name string, built_at timestamp")
    as_of = int(built.timestamp() + 3600) * 1_000_000
    found = operators_monitoring.feature_freshness(snapshots, ["new", "old", "missing"], as_of).collect()
    assert {r["table_name"]: (r["age_seconds"], r["stale"]) for r in found} == {
        "new": (3600, False), "old": (3601, True), "missing": (None, True)
    }


def test_ranker_tune_covers_the_grid_once(spark):
    out = training.ranker_tune(spark, data_root(SMALL)).collect()
    assert len(out) == 324
    keys = {(r["learning_rate"], r["depth"], r["l2_leaf_reg"], r["random_strength"], r["bagging_temperature"]) for r in out}
    assert len(keys) == 324
    best = [r for r in out if r["is_best"]]
    assert len(best) == 1
    assert best[0]["validation_ndcg"] == max(r["validation_ndcg"] for r in out if r["validation_ndcg"] is not None)


def test_ranker_is_judged_on_visitors_it_never_saw(spark):
    rows = {r["split"]: r for r in training.ranker_holdout_ndcg(spark, data_root(SMALL)).collect()}
    assert set(rows) == {"train", "stopping", "test"}
    assert all(r["users"] > 0 and 0 < r["ranker_ndcg"] <= 1 and 0 < r["als_ndcg"] <= 1 for r in rows.values())
    assert rows["train"]["rounds"] >= 1 and rows["train"]["ranker_ndcg"] > rows["train"]["als_ndcg"]
