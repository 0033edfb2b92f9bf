"""Monitoring jobs: quality of served lists, feature drift, metric logs and retraining.

Each function takes ``(spark, root)``.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoprec.operators import activity, attribution, evaluation, monitoring
from shoprec.plans import features
from shoprec.session import run_folder, use_utc
from shoprec.sources import sinks, snapshots
from shoprec.sources.tables import read_item_properties, read_table


def _served(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "served_recs")


def served_actuals(spark: SparkSession, root: str) -> DataFrame:
    return evaluation.served_with_actuals(_served(spark, root), features.events_clean(spark, root))


# ---------------------------------------------------------------- served-list quality
def performance_metrics(spark: SparkSession, root: str) -> DataFrame:
    return evaluation.performance_metrics(served_actuals(spark, root))


def ranking_mrr_precision_recall(spark: SparkSession, root: str) -> DataFrame:
    return evaluation.ranking_mrr_precision_recall(served_actuals(spark, root), features.events_clean(spark, root))


def recommendation_ctr_conversion(spark: SparkSession, root: str) -> DataFrame:
    return evaluation.recommendation_ctr_conversion(served_actuals(spark, root))


def served_list_diversity(spark: SparkSession, root: str) -> DataFrame:
    return evaluation.served_list_diversity(_served(spark, root), features.item_properties(spark, root))


def purchase_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Every purchase with the recommendation that preceded it within a day and the price it was made at."""
    return attribution.purchase_attribution(
        features.events_clean(spark, root), _served(spark, root), read_item_properties(spark, root)
    )


def uncertainty_business_metrics(spark: SparkSession, root: str) -> DataFrame:
    return evaluation.uncertainty_business_metrics(
        served_actuals(spark, root), features.events_clean(spark, root), features.item_properties(spark, root)
    )


def uncertainty_alerts(spark: SparkSession, root: str) -> DataFrame:
    return evaluation.uncertainty_alerts(uncertainty_business_metrics(spark, root))


def uncertainty_summary(spark: SparkSession, root: str) -> DataFrame:
    return evaluation.uncertainty_summary(_served(spark, root))


# ---------------------------------------------------------------- drift
def drift_samples(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.period_features(features.events_clean(spark, root))


def reference_profile(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.reference_profile(drift_samples(spark, root))


def reference_profile_approx(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.reference_profile_approx(drift_samples(spark, root))


def ks_drift(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.ks_drift(drift_samples(spark, root))


def ks_drift_point_mass(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.ks_drift(drift_samples(spark, root), mode="point_mass")


def moment_drift(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.moment_drift(drift_samples(spark, root))


def drift_verdict(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.drift_verdict(ks_drift(spark, root))


# ---------------------------------------------------------------- metric logs
def _records(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return monitoring.parse_metric_log(read_table(spark, root, "monitor_log"))


def recent_metrics(spark: SparkSession, root: str) -> DataFrame:
    recent, _ = monitoring.recent_records(_records(spark, root))
    return recent.select(*monitoring.RECENT_COLUMNS)


def retraining_decision(spark: SparkSession, root: str) -> DataFrame:
    recent, as_of = monitoring.recent_records(_records(spark, root))
    return monitoring.retraining_decision(recent, as_of)


def metrics_summary(spark: SparkSession, root: str) -> DataFrame:
    recent, as_of = monitoring.recent_records(_records(spark, root))
    decision = monitoring.retraining_decision(recent, as_of).first()
    return monitoring.metrics_summary(recent, decision["retrain"])


# ---------------------------------------------------------------- the monitoring job
LOG_SCHEMA = "written_at timestamp, log string, line string"


def _iso_micros(us: int) -> str:
    return dt.datetime.fromtimestamp(us / 1_000_000, tz=dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%f")


def run_monitoring(spark: SparkSession, root: str, out: str, model_version: str | None = None) -> DataFrame:
    """Measures one model version's served lists and feature drift, logs both records, decides on retraining.

    The performance and drift records are appended to their logs under
    ``out`` (partitioned by run date) and a combined snapshot of the run is
    written beside them. The decision reads the existing log plus the new
    records, with the latest event time as reference. Only single-row
    summaries (one per version, one entry per feature) reach the driver.
    """
    use_utc(spark)
    events = features.events_clean(spark, root)
    served = read_table(spark, root, "served_recs")
    if model_version is None:
        model_version = served.agg(F.max_by("model_version", "ts").alias("v")).first()["v"]
    as_of = activity.latest_event_micros(events)
    stamp = _iso_micros(as_of)
    written_at = dt.datetime.fromtimestamp(as_of / 1_000_000, tz=dt.timezone.utc)

    actuals = evaluation.served_with_actuals(served.where(F.col("model_version") == F.lit(model_version)), events)
    perf = evaluation.performance_metrics(actuals).first()
    business = evaluation.recommendation_ctr_conversion(actuals).first()
    samples = monitoring.period_features(events)
    ks = monitoring.ks_drift(samples)
    per_feature = ks.join(monitoring.moment_drift(samples), "feature", "left").collect()
    verdict = monitoring.drift_verdict(ks).first()

    ndcg = perf["ndcg"] if perf else None
    width = perf["avg_confidence_interval"] if perf else None
    cover = perf["coverage"] if perf else None
    perf_line = {
        "timestamp": stamp,
        "model_version": model_version,
        "ndcg": ndcg,
        "business_metrics": {
            "ctr": business["ctr"] if business else None,
            "conversion": business["conversion_rate"] if business else None,
        },
        "uncertainty_metrics": {"avg_confidence_interval": width, "coverage": cover},
    }
    drift_line = {
        "timestamp": stamp,
        "drift_metrics": {
            r["feature"]: {
                "ks_statistic": r["ks_statistic"],
                "p_value": r["p_value"],
                "mean_difference": r["mean_difference"],
                "std_difference": r["std_difference"],
            }
            for r in per_feature
        },
        "drift_detected": bool(verdict["drift_detected"]),
    }
    for log, line in (("performance", perf_line), ("drift", drift_line)):
        record = spark.createDataFrame([(written_at, log, json.dumps(line))], LOG_SCHEMA)
        sinks.append_records(record, f"{out}/{log}_log", "written_at")
    logged = (
        spark.read.json(f"{out}/performance_log", schema=LOG_SCHEMA)
        .select("written_at", "log", "line")
        .unionByName(spark.read.json(f"{out}/drift_log", schema=LOG_SCHEMA).select("written_at", "log", "line"))
    )
    full_log = read_table(spark, root, "monitor_log").unionByName(logged)
    recent, _ = monitoring.recent_records(monitoring.parse_metric_log(full_log), as_of)
    retrain = monitoring.retraining_decision(recent, as_of).first()["retrain"]

    result = spark.createDataFrame(
        [(model_version, ndcg, width, cover, bool(verdict["drift_detected"]), bool(retrain))],
        "model_version string, ndcg double, avg_confidence_interval double, coverage double, "
        "drift_detected boolean, retrain boolean",
    )
    sinks.write_table(result, f"{out}/run_snapshot")
    return spark.read.parquet(f"{out}/run_snapshot")


def monitoring_run(spark: SparkSession, root: str) -> DataFrame:
    return run_monitoring(spark, root, run_folder(spark, "monitoring"))


# ---------------------------------------------------------------- freshness
def feature_freshness(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Age of the newest snapshot of every served table at ``as_of`` (default: now), from the records of their builds.

    ``missed_events`` counts the events that happened after the last one the snapshot knows; all
    of them, if it was never built.
    """
    use_utc(spark)
    as_of = as_of or dt.datetime.now(dt.timezone.utc)
    built = snapshots.records(spark, snapshots.snapshot_store(spark, root)).withColumnRenamed("name", "table_name")
    ages = monitoring.feature_freshness(built, list(features.SERVED_TABLES), round(as_of.timestamp() * 1_000_000))
    until = {r[0]: r[1] for r in built.groupBy("table_name").agg(F.max_by("events_until", "built_at")).collect()}
    later = [F.lit(True) if until.get(t) is None else F.col("event_ts") > F.lit(until[t]) for t in features.SERVED_TABLES]
    missed = features.events_clean(spark, root).agg(*[F.count_if(c) for c in later]).first()
    counts = spark.createDataFrame(list(zip(features.SERVED_TABLES, missed)), "table_name string, missed_events long")
    return ages.join(F.broadcast(counts), "table_name")
