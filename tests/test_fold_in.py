"""Recommendations for visitors outside the factor snapshot, against the full least-squares problem."""

from __future__ import annotations

import numpy as np
import pytest

from shoprec.operators import fold_in
from shoprec.plans import features, training
from shoprec.sources.tables import read_table
from tests.conftest import data_root


def test_new_visitors_get_their_best_unseen_items(spark):
    root = data_root("sf0.001")
    items = {r["itemid"]: np.array(r["factors"], dtype=float) for r in read_table(spark, root, "item_factors").collect()}
    known = {r["visitorid"] for r in read_table(spark, root, "user_factors").collect()}
    ids = np.array(sorted(items))
    vectors = np.stack([items[i] for i in ids])
    seen, liked = {}, {}
    for r in features.clean_events(spark, root).select("visitorid", "itemid").distinct().collect():
        seen.setdefault(r["visitorid"], set()).add(r["itemid"])
    for r in features.interaction_matrix(spark, root).collect():
        if r["interaction_value"] > 0 and r["itemid"] in items and r["visitorid"] not in known:
            liked.setdefault(r["visitorid"], {})[r["itemid"]] = r["interaction_value"]
    want = {}
    for visitor, strengths in liked.items():
        weight = np.array([1 + strengths.get(i, 0.0) for i in ids])
        target = np.array([float(i in strengths) for i in ids])
        left = vectors.T @ (weight[:, None] * vectors) + 0.01 * np.eye(vectors.shape[1])
        scores = vectors @ np.linalg.solve(left, vectors.T @ (weight * target))
        best = sorted((-s, i) for s, i in zip(scores, ids) if i not in seen[visitor])[:10]
        want[visitor] = [-s for s, _ in best]
    got = {}
    for r in training.recommend_new_visitors(spark, root).orderBy("visitorid", "rank").collect():
        assert r["itemid"] not in seen[r["visitorid"]]
        got.setdefault(r["visitorid"], []).append(r["als_score"])
    assert got.keys() == want.keys() and len(want) > 0
    assert all(got[v] == pytest.approx(want[v], rel=1e-6, abs=1e-9) for v in want)


def test_split_histories_give_the_same_factors(spark):
    rng = np.random.default_rng(2)
    items = spark.createDataFrame([(i, rng.normal(size=4).tolist()) for i in range(30)], "itemid long, factors array<float>")
    rows = [(1, i, 0.5 + i) for i in range(25)] + [(2, 3, 1.0), (3, 4, 2.0), (4, 99, 1.0), (5, 1, 0.0)]
    matrix = spark.createDataFrame(rows, "visitorid long, itemid long, interaction_value double")
    known = spark.createDataFrame([(3,)], "visitorid long")
    whole, split = (
        {r["visitorid"]: r["factors"] for r in fold_in.new_visitor_factors(items, matrix, known, block=n).collect()}
        for n in (100, 7)
    )
    assert whole.keys() == split.keys() == {1, 2}
    assert all(whole[v] == pytest.approx(split[v]) for v in whole)
