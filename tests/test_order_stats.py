"""Values at places of the sorted order against sorting, on invented numbers with long runs of equal ones."""

from __future__ import annotations

import numpy as np
import pytest

from shoprec.functions import order_stats
from shoprec.functions.order_stats import order_statistics
from shoprec.plans import monitoring, training
from tests.conftest import data_root


@pytest.mark.parametrize("kind", ["long", "double"])
def test_equal_to_sorting(spark, monkeypatch, kind):
    monkeypatch.setattr(order_stats, "BINS", 8)
    monkeypatch.setattr(order_stats, "LISTED", 5)
    rng = np.random.default_rng(1)
    wide = np.concatenate([rng.lognormal(0, 6, 900), np.full(600, 7.25), -rng.lognormal(0, 3, 100)])
    groups = {"wide": wide, "equal": np.full(40, 3.0), "one": np.array([-2.0]), "near": 1e15 + rng.integers(0, 4, 50)}
    if kind == "long":
        groups = {k: v.astype(np.int64) for k, v in groups.items()}
    rows = [(k, x) for k, v in groups.items() for x in v.tolist()] + [("one", None), ("none", None)]
    table = spark.createDataFrame(rows, f"k string, v {kind}").cache()
    places = lambda n: [0, n // 3, n // 2, n // 2, n - 1]
    got = order_statistics(table, "v", places, "k")
    assert got == {k: (len(v), {p: np.sort(v)[p] for p in places(len(v))}) for k, v in groups.items()}
    every = np.sort(np.concatenate(list(groups.values())))
    assert order_statistics(table, "v", places)[None] == (len(every), {p: every[p] for p in places(len(every))})


def test_no_rows(spark):
    assert order_statistics(spark.createDataFrame([(None,)], "v double"), "v", lambda n: [0]) == {}


@pytest.mark.parametrize("job", [training.time_split, training.conformal_calibrate, monitoring.reference_profile])
def test_no_global_sort(spark, job, monkeypatch):
    """Nothing is sorted into slices on the way to the result, nor in the plan of the result itself."""
    from shoprec.functions import ordering

    monkeypatch.setattr(ordering, "sort_into_slices", None)
    plan = job(spark, data_root("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "rangepartitioning" not in plan
