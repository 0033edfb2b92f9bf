"""Counts over trailing 1-, 7- and 30-day windows, computed in one aggregate pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoprec.functions.parsing import MICROS_PER_DAY
from shoprec.operators.activity import latest_event_micros

WINDOW_DAYS = (1, 7, 30)


def _since(ref_micros: int | None, days: int):
    return F.unix_micros("event_ts") >= F.lit(ref_micros).cast("bigint") - F.lit(days * MICROS_PER_DAY)


def user_window_features(events: DataFrame, ref_micros: int | None = None, windows=WINDOW_DAYS) -> DataFrame:
    """Per visitor, for each window: events, distinct items and purchases since ref - w days.

    There is no upper bound, as in the definition. A visitor with no row in a
    window gets NULL in that window's columns. Distinct items are counted from a
    pre-aggregated (visitor, item) table holding each pair's latest time, so no
    per-window distinct expansion is needed.
    """
    if ref_micros is None:
        ref_micros = latest_event_micros(events)
    counts = events.groupBy("visitorid").agg(
        *[
            agg
            for w in windows
            for agg in (
                F.count_if(_since(ref_micros, w)).alias(f"_e{w}"),
                F.count_if(_since(ref_micros, w) & (F.col("event_type") == 3)).alias(f"_p{w}"),
            )
        ]
    )
    pairs = events.groupBy("visitorid", "itemid").agg(F.max("event_ts").alias("event_ts"))
    distinct = pairs.groupBy("visitorid").agg(*[F.count_if(_since(ref_micros, w)).alias(f"_u{w}") for w in windows])
    joined = counts.join(distinct, "visitorid")
    cols = ["visitorid"]
    for w in windows:
        present = F.col(f"_e{w}") > 0
        cols += [
            F.when(present, F.col(f"_e{w}")).alias(f"user_{w}d_events"),
            F.when(present, F.col(f"_u{w}")).alias(f"user_{w}d_unique_items"),
            F.when(present, F.col(f"_p{w}")).alias(f"user_{w}d_purchases"),
        ]
    return joined.select(*cols)


def item_window_features(events: DataFrame, ref_micros: int | None = None, windows=WINDOW_DAYS) -> DataFrame:
    """Per item, for each window: rows of any event name and purchases since ref - w days."""
    if ref_micros is None:
        ref_micros = latest_event_micros(events)
    counts = events.groupBy("itemid").agg(
        *[
            agg
            for w in windows
            for agg in (
                F.count_if(_since(ref_micros, w)).alias(f"_e{w}"),
                F.count_if(_since(ref_micros, w) & (F.col("event_type") == 3)).alias(f"_p{w}"),
            )
        ]
    )
    cols = ["itemid"]
    for w in windows:
        present = F.col(f"_e{w}") > 0
        cols += [
            F.when(present, F.col(f"_e{w}")).alias(f"item_{w}d_views"),
            F.when(present, F.col(f"_p{w}")).alias(f"item_{w}d_purchases"),
        ]
    return counts.select(*cols)
