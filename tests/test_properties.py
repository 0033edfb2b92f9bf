"""Properties of the jobs without a fixed answer, and of the scale machinery."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoprec.functions import ordering
from shoprec.functions.topk import block_top_k
from shoprec.operators import  retrieval
from shoprec.plans import features, monitoring, training
from shoprec.plans.sql import reference_sql
from shoprec.sources.tables import read_table
from tests.conftest import data_root
from tests.oracle import assert_matches, duck

SMALL = "sf0.001"


@pytest.fixture
def many_slices(spark):
    """Many shuffle partitions and no coalescing, so one hot key spans several sorted slices."""
    keys = ["spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled"]
    old = {k: spark.conf.get(k) for k in keys}
    spark.conf.set("spark.sql.shuffle.partitions", "24")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    for k, v in old.items():
        spark.conf.set(k, v)


def test_hot_visitor_is_split_across_slices(spark, many_slices):
    events = features.events_clean(spark, data_root(SMALL))
    tagged = ordering.sort_into_slices(events.select("visitorid", "event_ts", "itemid", "event"), ["visitorid"], ["event_ts", "itemid", "event"])
    hot = events.groupBy("visitorid").count().orderBy(F.desc("count")).first()["visitorid"]
    assert tagged.where(F.col("visitorid") == hot).select(ordering.SLICE).distinct().count() > 1


@pytest.mark.parametrize("name", ["sessionize", "session_features", "event_transitions", "user_event_sequences"])
def test_scans_agree_across_slices(spark, many_slices, name):
    root = data_root(SMALL)
    assert_matches(getattr(features, name)(spark, root), reference_sql(name), duck(root))


def test_blocked_top_k_equals_brute_force(spark):
    root = data_root(SMALL)
    users = read_table(spark, root, "user_factors").select(F.col("visitorid").alias("id"), F.col("factors").alias("vec"))
    items = read_table(spark, root, "item_factors").select(F.col("itemid").alias("id"), F.col("factors").alias("vec"))
    got = block_top_k(users, items, 7, block_rows=16, broadcast_bytes=0).collect()
    u = {r["id"]: np.asarray(r["vec"], dtype=np.float64) for r in users.collect()}
    it = {r["id"]: np.asarray(r["vec"], dtype=np.float64) for r in items.collect()}
    ids = np.array(sorted(it))
    mat = np.stack([it[i] for i in ids])
    want = {}
    for uid, vec in u.items():
        s = mat @ vec
        order = np.lexsort((ids, -s))[:7]
        want.update({(uid, r + 1): int(ids[j]) for r, j in enumerate(order)})
    assert {(r["qid"], r["rank"]): r["tid"] for r in got} == want


def test_similar_items_put_the_item_first(spark):
    sims = training.similar_items(spark, data_root(SMALL))
    first = sims.where(F.col("rank") == 1)
    assert first.where(F.col("itemid") != F.col("similar_itemid")).count() == 0
    assert first.where(F.col("similarity") != 1.0).count() == 0


def test_als_scores_observed_pairs_higher_and_restores(spark):
    root = data_root(SMALL)
    matrix = training._matrix(spark, root)
    indexed, users, items = retrieval.index_interactions(matrix)
    model = retrieval.fit_als(indexed, users, items)
    table = training.als_fit(spark, root)
    assert table.where(~F.forall("factors", lambda x: ~F.isnan(x))).count() == 0
    assert {len(r["factors"]) for r in table.select("factors").collect()} == {retrieval.ALS_RANK}
    uf = {r["visitorid"]: np.asarray(r["factors"], dtype=np.float64) for r in model.user_factors().collect()}
    vf = {r["itemid"]: np.asarray(r["factors"], dtype=np.float64) for r in model.item_factors().collect()}
    observed = [(r["visitorid"], r["itemid"]) for r in indexed.where("value > 0").collect()]
    obs_sum = sum(float(uf[a] @ vf[b]) for a, b in observed if a in uf and b in vf)
    total = float(sum(uf.values()) @ sum(vf.values()))
    n_unobserved = len(uf) * len(vf) - len(observed)
    assert obs_sum / len(observed) > (total - obs_sum) / n_unobserved


def test_id_maps_are_dense(spark):
    indexed = training.index_interactions(spark, data_root("odd"))
    users = indexed.select("visitorid", "user_index").distinct()
    n = users.count()
    assert users.select("user_index").distinct().count() == n == users.select("visitorid").distinct().count()
    assert users.agg(F.min("user_index"), F.max("user_index")).first() == (0, n - 1)


def _within(values_sorted, value, position, tol):
    ok = [i for i, v in enumerate(values_sorted) if v == value]
    return any(abs(i - position) <= tol for i in ok)


def test_approximate_profile_within_tolerance(spark):
    root = data_root("sf0.01")
    approx = {r["feature"]: r for r in monitoring.reference_profile_approx(spark, root).collect()}
    samples = monitoring.drift_samples(spark, root).where("period = 'baseline'")
    for feature, row in approx.items():
        vals = sorted(r["value"] for r in samples.where(F.col("feature") == feature).collect())
        n = len(vals)
        assert row["n"] == n
        for p, col in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            assert _within(vals, row[col], p * (n - 1), 0.01 * n), (feature, col)


def test_feature_build_manifest_counts(spark, scratch):
    root = data_root(SMALL)
    manifest = {r["table_name"]: r["row_count"] for r in features.feature_build(spark, root, f"{scratch}/f").collect()}
    assert manifest["user_features"] == features.events_clean(spark, root).select("visitorid").distinct().count()
    assert manifest["events_clean"] == features.clean_events(spark, root).count()
    assert manifest["session_features"] == features.session_features(spark, root).count()
    written = spark.read.parquet(f"{scratch}/f/user_features")
    assert written.select("visitorid").distinct().count() == written.count()


def test_snapshot_is_reread_when_stale(spark, scratch):
    from shoprec.streaming import lookup

    path = f"{scratch}/snap"
    features.user_feature_table(spark, data_root(SMALL)).write.parquet(path)
    now = [0.0]
    cache = lookup.SnapshotCache(spark, lambda: path, clock=lambda: now[0])
    cache.get()
    now[0] = 3599.0
    cache.get()
    assert cache.reads == 1
    now[0] = 3601.0
    cache.get()
    assert cache.reads == 2


def test_importance_report_is_headed_csv(spark):
    import glob
    import os

    out = training.feature_importance(spark, data_root(SMALL))
    assert out.columns == ["feature", "importance"] and out.count() > 0
    root = spark.sparkContext.getCheckpointDir().replace("file:", "")
    files = sorted(glob.glob(os.path.join(root, "shoprec-runs", "feature_importance-*", "*.csv")), key=os.path.getmtime)
    with open(files[-1]) as fh:
        assert fh.readline().strip() == "feature,importance"


def test_feature_build_from_csv_exports_matches_parquet(spark, scratch):
    import duckdb

    root = data_root(SMALL)
    csv_root = f"{scratch}/csv"
    import os

    os.makedirs(csv_root)
    con = duckdb.connect()
    for name in ("shop_events", "item_props_part1", "item_props_part2", "category_tree"):
        con.execute(f"COPY (SELECT * FROM read_parquet('{root}/{name}.parquet')) TO '{csv_root}/{name}.csv' (HEADER)")
    from_csv = {r["table_name"]: r["row_count"] for r in features.feature_build(spark, csv_root, f"{scratch}/a", "csv").collect()}
    from_parquet = {r["table_name"]: r["row_count"] for r in features.feature_build(spark, root, f"{scratch}/b").collect()}
    assert from_csv == from_parquet
