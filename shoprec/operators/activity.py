"""Per-visitor and per-item activity aggregates and the implicit-feedback matrix.

All aggregates are single ``groupBy`` passes with partial (map-side)
aggregation, so a very active visitor or item is pre-combined in every task
before the shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoprec.functions.parsing import MICROS_PER_DAY

HALF_LIFE_DAYS = 30.0


def _is(code: int):
    return F.col("event_type") == F.lit(code)


def latest_event_micros(events: DataFrame) -> int | None:
    """The latest event time in epoch microseconds (one scalar)."""
    return events.agg(F.max(F.unix_micros("event_ts")).alias("m")).first()["m"]


def micros_literal(us: int | None):
    return F.timestamp_micros(F.lit(us).cast("bigint"))


def user_activity(events: DataFrame) -> DataFrame:
    """Per visitor: event counts, first and last activity, distinct items, purchases."""
    agg = events.groupBy("visitorid").agg(
        F.count(F.lit(1)).alias("total_events"),
        F.min("event_ts").alias("first_activity"),
        F.max("event_ts").alias("last_activity"),
        F.count_distinct("itemid").alias("unique_items_viewed"),
        F.count_if(_is(3)).alias("total_purchases"),
    )
    return agg.withColumn(
        "activity_duration_days",
        (F.unix_micros("last_activity") - F.unix_micros("first_activity")) / F.lit(float(MICROS_PER_DAY)),
    )


def _funnel_rates(views, carts, purchases):
    return (
        (carts / F.greatest(views, F.lit(1))).cast("double"),
        (purchases / F.greatest(carts, F.lit(1))).cast("double"),
    )


def user_funnel(events: DataFrame) -> DataFrame:
    """Per visitor: zero-filled view, cart and purchase counts and the two funnel rates."""
    agg = events.groupBy("visitorid").agg(
        F.count_if(_is(1)).alias("event_view_count"),
        F.count_if(_is(2)).alias("event_addtocart_count"),
        F.count_if(_is(3)).alias("event_transaction_count"),
    )
    v2c, c2p = _funnel_rates(F.col("event_view_count"), F.col("event_addtocart_count"), F.col("event_transaction_count"))
    return agg.select("*", v2c.alias("view_to_cart_rate"), c2p.alias("cart_to_purchase_rate"))


def item_activity(events: DataFrame) -> DataFrame:
    """Per item: all interactions, distinct visitors and purchases."""
    return events.groupBy("itemid").agg(
        F.count(F.lit(1)).alias("total_interactions"),
        F.count_distinct("visitorid").alias("unique_visitors"),
        F.count_if(_is(3)).alias("total_purchases"),
    )


def item_funnel(events: DataFrame) -> DataFrame:
    """Per item view-to-cart and cart-to-purchase rates (the counts are not kept)."""
    agg = events.groupBy("itemid").agg(
        F.count_if(_is(1)).alias("_v"), F.count_if(_is(2)).alias("_c"), F.count_if(_is(3)).alias("_p")
    )
    v2c, c2p = _funnel_rates(F.col("_v"), F.col("_c"), F.col("_p"))
    return agg.select("itemid", v2c.alias("view_to_cart_rate"), c2p.alias("cart_to_purchase_rate"))


def item_popularity(activity: DataFrame) -> DataFrame:
    """popularity = 0.4 interactions + 0.3 visitors + 0.3 purchases, not normalised."""
    score = (
        F.lit(0.4) * F.col("total_interactions").cast("double")
        + F.lit(0.3) * F.col("unique_visitors").cast("double")
        + F.lit(0.3) * F.col("total_purchases").cast("double")
    )
    return activity.select("itemid", score.alias("popularity_score"))


def interaction_matrix(events: DataFrame, ref_micros: int | None = None, half_life_days: float = HALF_LIFE_DAYS) -> DataFrame:
    """Recency-decayed implicit feedback per (visitor, item) and the pair's latest time.

    Each row adds weight (1 view, 2 cart, 3 purchase, 0 other) times
    exp(-ln 2 * days_ago / half_life), with days_ago measured from ``ref`` (the
    latest event in the data by default). The table stays in long form.
    """
    if ref_micros is None:
        ref_micros = latest_event_micros(events)
    days_ago = (F.lit(ref_micros).cast("bigint") - F.unix_micros("event_ts")) / F.lit(float(MICROS_PER_DAY))
    weight = F.coalesce(F.col("event_type"), F.lit(0)).cast("double")
    decayed = weight * F.exp(F.lit(-math.log(2.0) / half_life_days) * days_ago)
    return events.groupBy("visitorid", "itemid").agg(
        F.coalesce(F.sum(decayed), F.lit(0.0)).alias("interaction_value"),
        F.max("event_ts").alias("last_timestamp"),
    )


def visitor_top_items(matrix: DataFrame, n: int = 5) -> DataFrame:
    """The n strongest items per visitor, by value rounded to 6 places, ties by smaller item."""
    rounded = matrix.select("visitorid", "itemid", F.round("interaction_value", 6).alias("interaction_value"))
    w = Window.partitionBy("visitorid").orderBy(F.col("interaction_value").desc(), F.col("itemid").asc())
    ranked = rounded.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("visitorid", F.col("rank").cast("int"), "itemid", "interaction_value")


# ---------------------------------------------------------------- one pass over the events
def pair_summary(events: DataFrame, ref_micros: int | None = None, windows=(1, 7, 30), half_life_days: float = HALF_LIFE_DAYS) -> DataFrame:
    """Everything the visitor, item and interaction tables need, per (visitor, item), in one aggregate.

    Row counts by event code, first and last time, rows and purchases per
    trailing window, and the decayed interaction strength. The event table is
    shuffled once (with map-side combining); every per-visitor and per-item
    feature below is an aggregate of this much smaller table.
    """
    if ref_micros is None:
        ref_micros = latest_event_micros(events)
    ts = F.unix_micros("event_ts")
    days_ago = (F.lit(ref_micros).cast("bigint") - ts) / F.lit(float(MICROS_PER_DAY))
    weight = F.coalesce(F.col("event_type"), F.lit(0)).cast("double")
    decayed = weight * F.exp(F.lit(-math.log(2.0) / half_life_days) * days_ago)
    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.count_if(_is(1)).alias("n1"),
        F.count_if(_is(2)).alias("n2"),
        F.count_if(_is(3)).alias("n3"),
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
        F.coalesce(F.sum(decayed), F.lit(0.0)).alias("decayed"),
    ]
    for w in windows:
        since = ts >= F.lit(ref_micros).cast("bigint") - F.lit(w * MICROS_PER_DAY)
        aggs += [F.count_if(since).alias(f"e{w}"), F.count_if(since & _is(3)).alias(f"p{w}")]
    return events.groupBy("visitorid", "itemid").agg(*aggs).withColumn("_ref", F.lit(ref_micros).cast("bigint"))


def matrix_from_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.select("visitorid", "itemid", F.col("decayed").alias("interaction_value"), F.col("last_ts").alias("last_timestamp"))


def visitor_summary(pairs: DataFrame, windows=(1, 7, 30)) -> DataFrame:
    """user_activity, user_funnel and user_window_features columns from the pair summary."""
    aggs = [
        F.sum("n").alias("total_events"),
        F.min("first_ts").alias("first_activity"),
        F.max("last_ts").alias("last_activity"),
        F.count(F.lit(1)).alias("unique_items_viewed"),
        F.sum("n1").alias("event_view_count"),
        F.sum("n2").alias("event_addtocart_count"),
        F.sum("n3").alias("event_transaction_count"),
    ]
    for w in windows:
        since = F.unix_micros("last_ts") >= F.col("_ref") - F.lit(w * MICROS_PER_DAY)
        aggs += [F.sum(f"e{w}").alias(f"_e{w}"), F.count_if(since).alias(f"_u{w}"), F.sum(f"p{w}").alias(f"_p{w}")]
    v = pairs.groupBy("visitorid").agg(*aggs)
    v2c, c2p = _funnel_rates(F.col("event_view_count"), F.col("event_addtocart_count"), F.col("event_transaction_count"))
    cols = [
        "visitorid", F.col("total_events").cast("bigint").alias("total_events"), "first_activity", "last_activity",
        F.col("unique_items_viewed").cast("bigint").alias("unique_items_viewed"),
        F.col("event_transaction_count").cast("bigint").alias("total_purchases"),
        ((F.unix_micros("last_activity") - F.unix_micros("first_activity")) / F.lit(float(MICROS_PER_DAY))).alias(
            "activity_duration_days"
        ),
        F.col("event_view_count").cast("bigint").alias("event_view_count"),
        F.col("event_addtocart_count").cast("bigint").alias("event_addtocart_count"),
        F.col("event_transaction_count").cast("bigint").alias("event_transaction_count"),
        v2c.alias("view_to_cart_rate"),
        c2p.alias("cart_to_purchase_rate"),
    ]
    for w in windows:
        present = F.col(f"_e{w}") > 0
        cols += [
            F.when(present, F.col(f"_e{w}")).cast("bigint").alias(f"user_{w}d_events"),
            F.when(present, F.col(f"_u{w}")).cast("bigint").alias(f"user_{w}d_unique_items"),
            F.when(present, F.col(f"_p{w}")).cast("bigint").alias(f"user_{w}d_purchases"),
        ]
    return v.select(*cols)


def item_summary(pairs: DataFrame, windows=(1, 7, 30)) -> DataFrame:
    """item_activity, item_funnel, item_popularity and item_window_features columns from the pair summary."""
    aggs = [
        F.sum("n").alias("_n"), F.count(F.lit(1)).alias("_visitors"),
        F.sum("n1").alias("_v"), F.sum("n2").alias("_c"), F.sum("n3").alias("_p"),
    ]
    for w in windows:
        aggs += [F.sum(f"e{w}").alias(f"_e{w}"), F.sum(f"p{w}").alias(f"_p{w}")]
    i = pairs.groupBy("itemid").agg(*aggs)
    v2c, c2p = _funnel_rates(F.col("_v"), F.col("_c"), F.col("_p"))
    cols = [
        "itemid",
        F.col("_n").cast("bigint").alias("total_interactions"),
        F.col("_visitors").cast("bigint").alias("unique_visitors"),
        F.col("_p").cast("bigint").alias("total_purchases"),
        v2c.alias("view_to_cart_rate"),
        c2p.alias("cart_to_purchase_rate"),
        (F.lit(0.4) * F.col("_n").cast("double") + F.lit(0.3) * F.col("_visitors").cast("double")
         + F.lit(0.3) * F.col("_p").cast("double")).alias("popularity_score"),
    ]
    for w in windows:
        present = F.col(f"_e{w}") > 0
        cols += [
            F.when(present, F.col(f"_e{w}")).cast("bigint").alias(f"item_{w}d_views"),
            F.when(present, F.col(f"_p{w}")).cast("bigint").alias(f"item_{w}d_purchases"),
        ]
    return i.select(*cols)
