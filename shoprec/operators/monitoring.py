"""Feature drift, metric logs and the retraining decision.

Drift compares per-visitor activity features of a baseline period with those
of a current period. Distribution work (quantiles, empirical CDFs) runs on
the long (feature, value) table with the slice-based ordered scans, because
each feature is one huge group.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoprec.functions import ordering
from shoprec.functions.order_stats import order_statistics
from shoprec.operators import activity
from shoprec.session import materialize
from shoprec.sources import schemas

DRIFT_FEATURES = (
    "total_events", "unique_items_viewed", "total_purchases", "activity_duration_days",
    "view_to_cart_rate", "cart_to_purchase_rate",
)
DEFAULT_SPLIT = dt.datetime(2026, 8, 1, tzinfo=dt.timezone.utc)
DRIFT_THRESHOLD = 0.05
PERFORMANCE_THRESHOLD = 0.1
DEFAULT_DAYS = 7
POINT_MASS_COPIES = 100
KS_TERMS = 100
FRESHNESS_SECONDS = 3600


def split_micros(split: dt.datetime = DEFAULT_SPLIT) -> int:
    return int(split.timestamp()) * 1_000_000 + split.microsecond


def period_features(events: DataFrame, split: dt.datetime = DEFAULT_SPLIT) -> DataFrame:
    """Long table (period, feature, value) of per-visitor activity features, NULLs dropped."""
    cut = F.unix_micros("event_ts") < F.lit(split_micros(split)).cast("bigint")
    parts = []
    for period, cond in (("baseline", cut), ("current", ~cut)):
        ev = events.where(cond)
        per_visitor = activity.user_activity(ev).join(activity.user_funnel(ev), "visitorid")
        stacked = per_visitor.select(
            F.lit(period).alias("period"),
            F.explode(
                F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in DRIFT_FEATURES])
            ).alias("kv"),
        ).select("period", "kv.feature", "kv.value")
        parts.append(stacked)
    return parts[0].unionByName(parts[1]).where(F.col("value").isNotNull() & ~F.isnan("value"))


def reference_profile(samples: DataFrame) -> DataFrame:
    """Baseline n, mean, sample std and exact interpolated quartiles per feature."""
    base = materialize(samples.where(F.col("period") == "baseline").select("feature", "value"), "baseline_samples")
    around = lambda n: [p for q in (1, 2, 3) for p in (q * (n - 1) // 4, -(-q * (n - 1) // 4))]
    rows = []
    for feature, (n, values) in order_statistics(base, "value", around, "feature").items():
        low, high = ([values[p] for p in around(n)[i::2]] for i in (0, 1))
        rows.append((feature, n, *(a + (b - a) * (q * (n - 1) % 4 / 4) for q, a, b in zip((1, 2, 3), low, high))))
    quartiles = samples.sparkSession.createDataFrame(rows, "feature string, n long, q25 double, q50 double, q75 double")
    moments = base.groupBy("feature").agg(F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"))
    return moments.join(F.broadcast(quartiles), "feature").select("feature", "n", "mean", "std", "q25", "q50", "q75")


def reference_profile_approx(samples: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """As :func:`reference_profile` with quartiles from Spark's approximate percentile sketch."""
    base = samples.where(F.col("period") == "baseline")
    agg = base.groupBy("feature").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("_q"),
    )
    return agg.select("feature", "n", "mean", "std", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"))


def ks_p_value(n: Column, m: Column, d: Column, terms: int = KS_TERMS) -> Column:
    """Asymptotic two-sided Kolmogorov p-value of statistic d for sample sizes n and m."""
    t = d * F.sqrt(n.cast("double") * m.cast("double") / (n + m).cast("double"))
    series = F.aggregate(
        F.sequence(F.lit(1), F.lit(terms)),
        F.lit(0.0).cast("double"),
        lambda acc, j: acc
        + F.when(j % 2 == 1, F.lit(1.0)).otherwise(F.lit(-1.0)) * F.exp(F.lit(-2.0) * (j * j).cast("double") * t * t),
    )
    p = F.least(F.greatest(F.lit(2.0) * series, F.lit(0.0)), F.lit(1.0))
    return F.when(t < F.lit(0.2), F.lit(1.0)).otherwise(p)


def ks_drift(samples: DataFrame, mode: str = "two_sample") -> DataFrame:
    """KS statistic and p-value per feature tested in both periods.

    ``two_sample`` compares the two empirical CDFs at every distinct value;
    ``point_mass`` replaces the baseline by its mean repeated 100 times.
    """
    if mode == "point_mass":
        return _ks_point_mass(samples)
    counts = samples.groupBy("feature", "value").agg(
        F.count_if(F.col("period") == "baseline").alias("c1"), F.count_if(F.col("period") == "current").alias("c2")
    )
    sizes = counts.groupBy("feature").agg(F.sum("c1").alias("n_baseline"), F.sum("c2").alias("n_current"))
    # One row per feature; features without rows in either period have no statistic.
    sizes = F.broadcast(sizes.where((F.col("n_baseline") > 0) & (F.col("n_current") > 0)))
    tagged = ordering.sort_into_slices(counts, ["feature"], ["value"])
    cum = ordering.running_sum_within(tagged, ["feature"], "c1", "cum1")
    cum = ordering.running_sum_within(cum, ["feature"], "c2", "cum2")
    gaps = cum.join(sizes, "feature").select(
        "feature",
        F.abs(F.col("cum1") / F.col("n_baseline") - F.col("cum2") / F.col("n_current")).alias("gap"),
    )
    d = gaps.groupBy("feature").agg(F.max("gap").alias("ks_statistic"))
    out = sizes.join(d, "feature")
    return out.select(
        "feature",
        F.col("n_baseline").cast("bigint"),
        F.col("n_current").cast("bigint"),
        "ks_statistic",
        ks_p_value(F.col("n_baseline"), F.col("n_current"), F.col("ks_statistic")).alias("p_value"),
    )


def _ks_point_mass(samples: DataFrame) -> DataFrame:
    means = samples.where(F.col("period") == "baseline").groupBy("feature").agg(F.avg("value").alias("_mean"))
    cur = samples.where(F.col("period") == "current").join(F.broadcast(means), "feature")
    agg = cur.groupBy("feature").agg(
        F.count(F.lit(1)).alias("n_current"),
        F.avg((F.col("value") < F.col("_mean")).cast("double")).alias("_below"),
        F.avg((F.col("value") > F.col("_mean")).cast("double")).alias("_above"),
    )
    d = F.greatest("_below", "_above")
    n = F.lit(POINT_MASS_COPIES).cast("bigint")
    return agg.select(
        "feature", n.alias("n_baseline"), F.col("n_current").cast("bigint"), d.alias("ks_statistic"),
        ks_p_value(n, F.col("n_current"), d).alias("p_value"),
    )


def moment_drift(samples: DataFrame) -> DataFrame:
    """Absolute change of mean and sample std per feature between the periods."""
    m = samples.groupBy("feature", "period").agg(F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"))
    b = m.where(F.col("period") == "baseline").select("feature", F.col("mean").alias("bm"), F.col("std").alias("bs"))
    c = m.where(F.col("period") == "current").select("feature", F.col("mean").alias("cm"), F.col("std").alias("cs"))
    return b.join(c, "feature").select(
        "feature", F.abs(F.col("cm") - F.col("bm")).alias("mean_difference"), F.abs(F.col("cs") - F.col("bs")).alias("std_difference")
    )


def drift_verdict(ks: DataFrame, threshold: float = DRIFT_THRESHOLD) -> DataFrame:
    """Any tested feature with p-value under the threshold; false when nothing was tested."""
    return ks.agg(
        F.count(F.lit(1)).alias("n_tested"),
        F.min("p_value").alias("min_p_value"),
        F.coalesce(F.bool_or(F.col("p_value") < F.lit(threshold)), F.lit(False)).alias("drift_detected"),
    )


# ---------------------------------------------------------------- metric logs
def parse_metric_log(log: DataFrame) -> DataFrame:
    """Log lines (written_at, log, line) parsed into records; lines that are not a JSON object are skipped."""
    once = log.distinct()
    valid = once.where(F.json_object_keys("line").isNotNull())
    rec = valid.select("log", F.from_json("line", schemas.METRICS_RECORD).alias("r"))
    return rec.select(
        "log",
        F.try_to_timestamp(F.col("r.timestamp")).alias("record_ts"),
        F.when(F.col("log") == "performance", F.col("r.model_version")).alias("model_version"),
        F.when(F.col("log") == "performance", F.col("r.ndcg")).alias("ndcg"),
        F.when(F.col("log") == "performance", F.col("r.uncertainty_metrics.avg_confidence_interval")).alias(
            "avg_confidence_interval"
        ),
        F.when(F.col("log") == "performance", F.col("r.uncertainty_metrics.coverage")).alias("coverage"),
        F.when(F.col("log") == "drift", F.col("r.drift_detected")).alias("drift_detected"),
        F.when(F.col("log") == "drift", F.size(F.coalesce(F.col("r.drift_metrics"), F.create_map()))).cast("int").alias(
            "drift_features"
        ),
        F.when(F.col("log") == "drift", F.col("r.drift_metrics")).alias("drift_metrics"),
    )


RECENT_COLUMNS = (
    "log", "record_ts", "model_version", "ndcg", "avg_confidence_interval", "coverage", "drift_detected", "drift_features",
)


def latest_record_micros(records: DataFrame) -> int | None:
    return records.agg(F.max(F.unix_micros("record_ts")).alias("m")).first()["m"]


def recent_records(records: DataFrame, as_of_micros: int | None = None, days: int = DEFAULT_DAYS) -> tuple[DataFrame, int | None]:
    """Records with record_ts >= as_of - days (days 0 means the default); returns them and as_of."""
    if as_of_micros is None:
        as_of_micros = latest_record_micros(records)
    days = days or DEFAULT_DAYS
    start = (as_of_micros or 0) - days * 86_400_000_000
    kept = records.where(F.unix_micros("record_ts") >= F.lit(start).cast("bigint"))
    return kept, as_of_micros


def retraining_decision(
    recent: DataFrame,
    as_of_micros: int | None,
    performance_threshold: float = PERFORMANCE_THRESHOLD,
    drift_threshold: float = DRIFT_THRESHOLD,
) -> DataFrame:
    """Retrain when NDCG fell by more than the threshold share, or the latest drift record drifted."""
    is_perf = F.col("log") == "performance"
    is_drift = F.col("log") == "drift"
    scored = is_perf & F.col("ndcg").isNotNull()
    drifted = F.coalesce(
        F.exists(F.map_values("drift_metrics"), lambda e: e["p_value"] < F.lit(drift_threshold)), F.lit(False)
    )
    row = recent.agg(
        F.count_if(is_perf).alias("n_performance"),
        F.count_if(is_drift).alias("n_drift"),
        F.min(F.when(scored, F.struct("record_ts", "ndcg"))).alias("_first"),
        F.max(F.when(scored, F.struct("record_ts", "ndcg"))).alias("_last"),
        F.max(F.when(is_drift, F.struct(F.col("record_ts"), drifted.alias("d")))).alias("_drift"),
    )
    first, last = F.col("_first.ndcg"), F.col("_last.ndcg")
    degradation = F.when(first != 0, (first - last) / first)
    latest_drift = F.col("_drift.d")
    both = (F.col("n_performance") > 0) & (F.col("n_drift") > 0)
    retrain = both & (
        F.coalesce(degradation > F.lit(performance_threshold), F.lit(False)) | F.coalesce(latest_drift, F.lit(False))
    )
    return row.select(
        F.timestamp_micros(F.lit(as_of_micros).cast("bigint")).alias("as_of"),
        "n_performance",
        "n_drift",
        first.alias("first_ndcg"),
        last.alias("last_ndcg"),
        degradation.alias("degradation"),
        latest_drift.alias("latest_drift_detected"),
        retrain.alias("retrain"),
    )


def metrics_summary(recent: DataFrame, retrain: bool) -> DataFrame:
    """Mean, population std and run-index slope of NDCG, drift frequency, last drift flag, verdict.

    The run index numbers the recent scored records in time order; the recent
    log is small (one record per monitoring run), so one ordered window is fine.
    """
    scored = (F.col("log") == "performance") & F.col("ndcg").isNotNull()
    is_drift = F.col("log") == "drift"
    idx = Window.orderBy(F.col("_scored").desc(), "record_ts")
    runs = recent.withColumn("_scored", scored).withColumn(
        "_run", F.when(F.col("_scored"), (F.row_number().over(idx) - 1).cast("double"))
    )
    row = runs.agg(
        F.count_if(scored).alias("_np"),
        F.count_if(is_drift).alias("_nd"),
        F.avg(F.when(scored, F.col("ndcg"))).alias("ndcg_mean"),
        F.stddev_pop(F.when(scored, F.col("ndcg"))).alias("ndcg_std"),
        F.regr_slope(F.when(scored, F.col("ndcg")), F.col("_run")).alias("ndcg_trend"),
        F.avg(F.when(is_drift, F.col("drift_detected").cast("double"))).alias("drift_frequency"),
        F.max(F.when(is_drift, F.struct(F.col("record_ts"), F.col("drift_detected").alias("d")))).alias("_last"),
    )
    return row.where((F.col("_np") > 0) & (F.col("_nd") > 0)).select(
        "ndcg_mean", "ndcg_std", "ndcg_trend", "drift_frequency", F.col("_last.d").alias("last_drift_detected"),
        F.lit(bool(retrain)).alias("needs_retraining"),
    )


def feature_freshness(snapshots: DataFrame, expected: list[str], as_of_micros: int, max_age_seconds: int = FRESHNESS_SECONDS) -> DataFrame:
    """Age of each expected snapshot at as_of; stale when never built or older than the limit."""
    spark = snapshots.sparkSession
    names = spark.createDataFrame([(n,) for n in expected], "table_name string")
    latest = snapshots.groupBy("table_name").agg(F.max("built_at").alias("built_at"))
    as_of = F.timestamp_micros(F.lit(as_of_micros).cast("bigint"))
    age = (F.lit(as_of_micros).cast("bigint") - F.unix_micros("built_at")) / F.lit(1_000_000.0)
    return names.join(latest, "table_name", "left").select(
        "table_name",
        "built_at",
        as_of.alias("as_of"),
        age.alias("age_seconds"),
        (F.col("built_at").isNull() | (age > F.lit(float(max_age_seconds)))).alias("stale"),
    )


def serving_activity(served: DataFrame, accepted: DataFrame) -> DataFrame:
    """Per UTC date: served items (count, requests, mean score and width) and accepted events by type."""
    once = served.dropDuplicates(["request_id", "rank"])
    s = once.groupBy(F.to_date("ts").alias("date")).agg(
        F.count(F.lit(1)).alias("count"),
        F.count_distinct("request_id").alias("requests"),
        F.avg("score").alias("mean_score"),
        F.avg(F.col("confidence_upper") - F.col("confidence_lower")).alias("mean_width"),
    ).select("date", F.lit("served").alias("series"), "count", "requests", "mean_score", "mean_width")
    e = accepted.where(F.col("event_ts").isNotNull()).groupBy(F.to_date("event_ts").alias("date"), "event_type").agg(
        F.count(F.lit(1)).alias("count")
    ).select(
        "date",
        F.concat(F.lit("event:"), F.col("event_type")).alias("series"),
        "count",
        F.lit(None).cast("bigint").alias("requests"),
        F.lit(None).cast("double").alias("mean_score"),
        F.lit(None).cast("double").alias("mean_width"),
    )
    return s.unionByName(e)
