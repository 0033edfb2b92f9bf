"""Feature tables from daily loads equal those built from the whole history."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shoprec.plans import features, incremental
from shoprec.plans.sql import reference_sql
from tests.conftest import data_root
from tests.oracle import assert_matches, duck

TABLES = {
    "user_features": "user_feature_table", "item_features": "item_feature_table",
    "interaction_matrix": "interaction_matrix", "session_features": "session_features",
}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_loads_with_late_events_equal_the_whole_history(spark, scratch, name):
    root = data_root(name)
    events = features.events_clean(spark, root)
    store = incremental.LoadStore(spark, scratch)
    late = F.pmod(F.xxhash64("visitorid", "event_ts"), F.lit(5)) == 0
    days = F.floor(F.unix_micros("event_ts") / F.lit(86_400_000_000))
    last = events.agg(F.max(days)).first()[0]
    store.add(events.where(~late & (days < last - 1)), "history")
    store.add(events.where(~late & (days == last - 1)), "day 1")
    store.add(events.where(~late & (days == last)).limit(1), "day 2")  # an attempt that was cut short
    store.add(events.where(~late & (days == last)), "day 2")
    store.add(events.where(late), "late")
    store.add(events.limit(0), "holiday")
    built = incremental.build(store, features.item_properties(spark, root), features.category_tree(spark, root))
    con = duck(root)
    for table, query in TABLES.items():
        assert_matches(built[table], reference_sql(query), con)


def test_only_the_first_days_of_windows_are_read_as_events(spark, scratch):
    from shoprec.operators import daily_totals

    events = features.events_clean(spark, data_root("sf0.001"))
    store = incremental.LoadStore(spark, scratch)
    store.add(events, "all")
    ref = events.agg(F.max(F.unix_micros("event_ts"))).first()[0]
    pairs = daily_totals.pairs_from_totals(store.read("totals"), store.read("events"), ref)
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    edges = sorted(set(daily_totals.edge_days(ref).values()))
    assert "PartitionFilters: [day#" in plan and all(str(day) in plan for day in edges)


def test_a_build_without_loads_is_refused(spark, scratch):
    with pytest.raises(RuntimeError):
        incremental.LoadStore(spark, scratch).read("totals")
