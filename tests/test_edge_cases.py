"""Hand-worked edge cases of the operators on tiny tables built here."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from shoprec.operators import (
    activity,
    candidates,
    category,
    cleaning,
    monitoring,
    price,
    sequences,
    sessions,
    temporal,
)
from shoprec.sources import schemas


def ms(y, mo, d, h=0, mi=0, s=0):
    return int(dt.datetime(y, mo, d, h, mi, s, tzinfo=dt.timezone.utc).timestamp() * 1000)


# Seven invented export rows covering the boundary cases of the event features.
RAW_EVENTS = [
    (ms(2024, 1, 1), 1, "view", 10, None),
    (ms(2024, 1, 1, 0, 30), 1, "addtocart", 10, None),
    (ms(2024, 1, 1, 1, 0, 1), 1, "transaction", 20, 7),
    (ms(2024, 1, 30), 2, "view", 10, None),
    (ms(2024, 1, 31), 2, "transaction", 10, 8),
    (ms(2024, 1, 15), 2, "view", None, None),
    (ms(2024, 1, 20), 3, "share", 20, None),
]


@pytest.fixture(scope="module")
def events(spark):
    raw = spark.createDataFrame(RAW_EVENTS, schemas.SHOP_EVENTS)
    return cleaning.clean_events(raw)


def rows_by(df, *keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


def test_clean_events_drops_missing_items_and_codes_names(events):
    rows = events.collect()
    assert len(rows) == 6
    assert [r["event_type"] for r in rows if r["event"] == "share"] == [None]


def test_funnel_rates(events):
    f = rows_by(activity.user_funnel(events), "visitorid")
    assert (f[(1,)]["view_to_cart_rate"], f[(1,)]["cart_to_purchase_rate"]) == (1.0, 1.0)
    assert (f[(2,)]["view_to_cart_rate"], f[(2,)]["cart_to_purchase_rate"]) == (0.0, 1.0)
    assert (f[(3,)]["view_to_cart_rate"], f[(3,)]["cart_to_purchase_rate"]) == (0.0, 0.0)


def test_popularity(events):
    p = rows_by(activity.item_popularity(activity.item_activity(events)), "itemid")
    assert p[(10,)]["popularity_score"] == pytest.approx(2.5)
    assert p[(20,)]["popularity_score"] == pytest.approx(1.7)


def test_interaction_matrix_decay(events):
    m = rows_by(activity.interaction_matrix(events), "visitorid", "itemid")
    assert m[(1, 10)]["interaction_value"] == pytest.approx(1.500481, abs=1e-6)
    assert m[(1, 20)]["interaction_value"] == pytest.approx(1.501445, abs=1e-6)
    assert m[(2, 10)]["interaction_value"] == pytest.approx(3.977160, abs=1e-6)
    assert m[(3, 20)]["interaction_value"] == 0.0


def test_window_features(events):
    w = rows_by(temporal.user_window_features(events), "visitorid")
    assert w[(2,)]["user_1d_events"] == 2
    assert w[(1,)]["user_1d_events"] is None and w[(3,)]["user_1d_events"] is None
    assert w[(1,)]["user_30d_events"] == 3


def test_sessions_split_strictly_over_thirty_minutes(events):
    s = sessions.sessionize(events).where("visitorid = 1").orderBy("event_ts").collect()
    assert [r["session_id"] for r in s] == [1, 1, 2]
    feats = rows_by(sessions.session_features(sessions.sessionize(events)), "visitorid", "session_id")
    assert feats[(1, 1)]["session_duration"] == 1800.0
    assert feats[(1, 2)]["session_duration"] == 0.0


def test_transitions(events):
    t = rows_by(sequences.event_transitions(events), "event", "next_event")
    assert t[("view", "addtocart")]["probability"] == 0.5
    assert t[("view", "transaction")]["probability"] == 0.5
    assert t[("addtocart", "transaction")]["probability"] == 1.0
    assert t[("addtocart", "addtocart")]["probability"] == 0.0


def test_latest_price_text_decides(spark):
    # Invented property rows: item 10 priced 5, then 8, then NULL; item 20 has a malformed price.
    props = spark.createDataFrame(
        [(1, 10, "price", "5"), (2, 10, "price", "8"), (3, 10, "price", None), (1, 20, "price", "n277.2")],
        schemas.ITEM_PROPERTIES,
    )
    table = rows_by(cleaning.item_property_table(cleaning.latest_item_properties(props)), "itemid")
    assert table[(10,)]["price"] == 8.0
    assert table[(20,)]["price"] is None


def test_price_bands(spark):
    df = spark.createDataFrame([(i, float(p)) for i, p in enumerate([0, 10, 10.01, 500, 501])], "itemid long, price double")
    got = [r["price_bucket"] for r in price.item_price_bands(df).orderBy("itemid").collect()]
    assert got == [None, "very_low", "low", "high", "very_high"]


def test_price_zscore(spark):
    rows = [(1, 1, 10.0), (2, 1, 20.0), (3, 1, 30.0), (4, 2, 7.0), (5, 2, 7.0), (6, 3, 9.0)]
    df = spark.createDataFrame(rows, "itemid long, categoryid long, price double")
    z = rows_by(price.item_price_zscore(df), "itemid")
    assert [z[(i,)]["price_vs_category"] for i in (1, 2, 3)] == pytest.approx([-1.0, 0.0, 1.0])
    assert [z[(i,)]["price_vs_category"] for i in (4, 5)] == [0.0, 0.0]
    assert z[(6,)]["price_vs_category"] is None


def test_category_diversity_two_equal_categories(spark):
    counts = spark.createDataFrame([(1, 100, 3), (1, 200, 3)], "visitorid long, categoryid long, events long")
    d = category.category_diversity(counts).first()["category_diversity"]
    assert d == pytest.approx(0.693147, abs=1e-6)


def test_category_hierarchy(spark):
    tree = spark.createDataFrame([(2, 1), (3, 2), (4, 1), (9, None)], "categoryid long, parentid long")
    h = rows_by(category.category_hierarchy(tree), "categoryid")
    assert {k[0]: (v["depth"], v["subcategories"]) for k, v in h.items()} == {1: (0, 3), 2: (1, 1), 3: (2, 0), 4: (1, 0)}


def test_category_hierarchy_survives_a_cycle(spark):
    tree = spark.createDataFrame([(2, 1), (1, 2), (3, 2)], "categoryid long, parentid long")
    h = rows_by(category.category_hierarchy(tree), "categoryid")
    assert h[(1,)]["depth"] == 1 and h[(1,)]["subcategories"] == 2
    assert h[(3,)]["depth"] == 2


def test_time_split_cut(spark):
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(i, i, 0.0, 0.0) for i in range(4)]
    labels = spark.createDataFrame(rows, "visitorid long, itemid long, als_score double, actual_score double")
    times = spark.createDataFrame(
        [(i, i, base + dt.timedelta(seconds=s)) for i, s in enumerate([1, 2, 3, 10])],
        "visitorid long, itemid long, candidate_ts timestamp",
    )
    split = candidates.time_split(labels.join(times, ["visitorid", "itemid"])).collect()
    cut = split[0]["cut"].replace(tzinfo=dt.timezone.utc) - base
    assert cut == dt.timedelta(seconds=5.8)
    assert sum(1 for r in split if not r["is_validation"]) == 3


def test_ks_identical_samples(spark):
    vals = [("baseline", "f", float(v)) for v in (1, 2, 3, 4)] + [("current", "f", float(v)) for v in (1, 2, 3, 4)]
    samples = spark.createDataFrame(vals, "period string, feature string, value double")
    assert monitoring.ks_drift(samples).first()["ks_statistic"] == 0.0
    assert monitoring.ks_drift(samples, mode="point_mass").first()["ks_statistic"] == 0.5


def test_ks_shifted_sample_drifts(spark):
    vals = [("baseline", "f", float(v)) for v in range(200)] + [("current", "f", float(v) + 100) for v in range(200)]
    samples = spark.createDataFrame(vals, "period string, feature string, value double")
    r = monitoring.ks_drift(samples).first()
    assert r["ks_statistic"] == pytest.approx(0.5)
    assert r["p_value"] < 0.05
    assert monitoring.drift_verdict(monitoring.ks_drift(samples)).first()["drift_detected"]


def test_retraining_and_summary(spark):
    t0 = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
    recs = [("performance", t0 + dt.timedelta(hours=i), v, None, {}) for i, v in enumerate([0.8, 0.75, 0.7])]
    recs.append(("drift", t0 + dt.timedelta(hours=5), None, False, {"f": (0.1, 0.5, 0.0, 0.0)}))
    recent = spark.createDataFrame(
        recs,
        "log string, record_ts timestamp, ndcg double, drift_detected boolean, "
        "drift_metrics map<string, struct<ks_statistic:double, p_value:double, mean_difference:double, std_difference:double>>",
    )
    as_of = int((t0 + dt.timedelta(hours=5)).timestamp() * 1_000_000)
    d = monitoring.retraining_decision(recent, as_of).first()
    assert d["degradation"] == pytest.approx(0.125)
    assert d["retrain"] is True
    s = monitoring.metrics_summary(recent, d["retrain"]).first()
    assert s["ndcg_mean"] == pytest.approx(0.75)
    assert s["ndcg_std"] == pytest.approx(0.040825, abs=1e-6)
    assert s["ndcg_trend"] == pytest.approx(-0.05)


def test_no_drift_record_means_no_retrain(spark):
    t0 = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)
    recent = spark.createDataFrame(
        [("performance", t0, 0.9, None, None), ("performance", t0 + dt.timedelta(hours=1), 0.1, None, None)],
        "log string, record_ts timestamp, ndcg double, drift_detected boolean, "
        "drift_metrics map<string, struct<ks_statistic:double, p_value:double, mean_difference:double, std_difference:double>>",
    )
    d = monitoring.retraining_decision(recent, int(t0.timestamp() * 1_000_000)).first()
    assert d["retrain"] is False
    assert monitoring.metrics_summary(recent, False).count() == 0


def test_parse_metric_log_skips_only_bad_lines(spark):
    # Invented log lines: one valid record, one cut short, one that is JSON but not an object.
    lines = [
        ("performance", '{"timestamp":"2026-05-03T04:45:27.450000","model_version":"v1","ndcg":0.4}'),
        ("performance", '{"timestamp":"2026-05-03T05:45:27","model_version":"v1","nd'),
        ("drift", "[1, 2]"),
    ]
    log = spark.createDataFrame(
        [(dt.datetime(2026, 5, 3), a, b) for a, b in lines], "written_at timestamp, log string, line string"
    )
    parsed = monitoring.parse_metric_log(log).collect()
    assert len(parsed) == 1 and parsed[0]["ndcg"] == 0.4


def test_quantile_interpolation_in_slices(spark):
    from shoprec.functions import ordering

    df = spark.createDataFrame([("a", float(v)) for v in (1, 2, 3, 4)] + [("b", 7.0)], "k string, v double")
    q = rows_by(ordering.values_at_fraction(df, ["k"], "v", [0.25, 0.5, 0.75]), "k")
    assert (q[("a",)]["q0"], q[("a",)]["q1"], q[("a",)]["q2"]) == (1.75, 2.5, 3.25)
    assert q[("b",)]["q1"] == 7.0


def test_category_path_for_root_and_float_parent(spark):
    tree = spark.createDataFrame(
        [(1, None), (2, " 1 "), (3, "1.0"), (4, "none"), (5, ""), (2, " 1 ")], schemas.CATEGORY_TREE
    )
    got = {(r["categoryid"], r["parentid"]): r["category_path"] for r in cleaning.clean_category_tree(tree).collect()}
    assert got == {(1, None): "root/1", (2, 1): "1/2", (3, 1): "1/3", (4, None): "root/4", (5, None): "root/5"}


def test_event_code_is_exact(spark):
    raw = spark.createDataFrame([(1, 1, n, 1, None) for n in ("view", "View", "view ", "ADDTOCART")], schemas.SHOP_EVENTS)
    assert [r["event_type"] for r in cleaning.clean_events(raw).collect()] == [1, None, None, None]


def test_window_counts_only_after_reference(spark):
    base = dt.datetime(2024, 1, 10, tzinfo=dt.timezone.utc)
    ev = spark.createDataFrame(
        [(base, 1, 1, "view", 1, None), (base - dt.timedelta(days=2), 1, 2, "transaction", 3, None)],
        "event_ts timestamp, visitorid long, itemid long, event string, event_type int, transactionid long",
    ).withColumn("event_ts", F.col("event_ts"))
    w = temporal.user_window_features(ev).first()
    assert (w["user_1d_events"], w["user_1d_purchases"], w["user_7d_purchases"], w["user_7d_unique_items"]) == (1, 0, 1, 2)
