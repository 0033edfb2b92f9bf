"""Daily feature build that reads only the new events.

Each load (usually one day's export) is stored once: its cleaned events by day, its totals per
visitor, item and day, and its visit slots. The feature tables follow from the totals of all
loads, and equal a build from the whole history. Late events simply come with a later load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoprec.functions.parsing import MICROS_PER_DAY
from shoprec.operators import activity, category, daily_totals, price, sessions, tables, visit_slots
from shoprec.plans import features
from shoprec.session import materialize, run_folder, use_utc
from shoprec.sources import snapshots

PARTS = ("events", "totals", "slots")
EVENTS = "visitorid bigint, itemid bigint, event_ts timestamp, event_type int, day int"


class LoadStore:
    """The stored loads under one folder. A load that is added again replaces its first attempt for readers."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def add(self, events: DataFrame, load: str) -> None:
        """Stores cleaned events that no earlier load held; ``load`` names them, for example by export date."""
        use_utc(self.spark)
        path = snapshots.new_folder(self.folder, "load")
        columns = ("visitorid", "itemid", "event_ts", "event_type", "day")
        dated = daily_totals.with_day(events).select(*columns).hint("rebalance", "day")
        dated.write.partitionBy("day").parquet(f"{path}/events")
        stored = self.spark.read.schema(EVENTS).parquet(f"{path}/events")
        daily_totals.day_totals(stored).write.parquet(f"{path}/totals")
        slots = visit_slots.slot_summaries(stored, "visitorid", "itemid", F.col("event_type") == 3)
        slots.write.parquet(f"{path}/slots")
        snapshots.record(self.spark, self.folder, load, path)

    def read(self, part: str) -> DataFrame:
        """One of ``PARTS`` over all loads. There is one path per load, so the list stays short."""
        newest = snapshots.records(self.spark, self.folder).groupBy("name").agg(
            F.max_by("path", F.struct("built_at", "path")).alias("path")
        )
        paths = [row["path"] for row in newest.collect()]
        if not paths:
            raise RuntimeError("no load has been added yet")
        # A load without events has no day folders to take a schema from.
        reader = self.spark.read.schema(EVENTS) if part == "events" else self.spark.read
        loads = [reader.parquet(f"{path}/{part}") for path in paths]
        out = loads[0]
        for load in loads[1:]:
            out = out.unionByName(load)
        return out


def build(store: LoadStore, props: DataFrame, tree: DataFrame) -> dict[str, DataFrame]:
    """The visitor, item, interaction and visit tables as of the latest event of all loads."""
    totals = store.read("totals")
    ref = totals.agg(F.max(F.unix_micros("last_ts")).alias("m")).first()["m"]
    if ref is None:
        raise RuntimeError("the loads hold no events")
    pairs = materialize(daily_totals.pairs_from_totals(totals, store.read("events"), ref), "pair_summary")
    slots = visit_slots.merge_slots(store.read("slots"), "visitorid")
    visits = visit_slots.visits_from_slots(slots, "visitorid").drop("session_start", "session_end")
    bands = price.item_price_bands(props)
    return {
        "user_features": tables.user_feature_table(
            summary=activity.visitor_summary(pairs),
            session_stats=sessions.user_session_stats(visits),
            price_profile=daily_totals.price_profile_from_pairs(pairs, bands),
            diversity=category.category_diversity(daily_totals.category_counts_from_pairs(pairs, props)),
        ),
        "item_features": features.build_item_features(None, props, tree, pairs),
        "interaction_matrix": activity.matrix_from_pairs(pairs),
        "session_features": visits,
    }


def visitor_features_by_load(spark: SparkSession, root: str) -> DataFrame:
    """The visitor feature table from two loads: the history up to the last day, then that day."""
    events = features.events_clean(spark, root)
    store = LoadStore(spark, run_folder(spark, "loads"))
    latest = activity.latest_event_micros(events)
    today = F.unix_micros("event_ts") >= F.lit((latest or 0) // MICROS_PER_DAY * MICROS_PER_DAY)
    store.add(events.where(~today), "history")
    store.add(events.where(today), "last day")
    return build(store, features.item_properties(spark, root), features.category_tree(spark, root))["user_features"]
