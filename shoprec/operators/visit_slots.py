"""Visits from mergeable partial results.

Time is cut into slots as long as the inactivity gap. Two events of a visitor in one slot
always belong to the same visit, so a slot's first and last time, counts and items are all
that is needed of its events, and slots of several loads or batches can be merged. Visits
follow from neighbouring slots. As slots are keyed by visitor *and* time, a visitor with a
large share of the events is spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoprec.functions import ordering
from shoprec.functions.parsing import MICROS_PER_SECOND

GAP_MINUTES = 30


def _gap_micros(gap_minutes: float) -> int:
    return int(round(gap_minutes * 60 * MICROS_PER_SECOND))


def slot_summaries(events: DataFrame, key: str, item: str, purchase: Column, gap_minutes: float = GAP_MINUTES) -> DataFrame:
    """Per ``key`` and slot: first and last time, events, purchases and the distinct items.

    Works on a table and on a stream. Events without a time take no part.
    """
    slot = F.floor(F.unix_micros("event_ts") / F.lit(_gap_micros(gap_minutes))).alias("slot")
    return events.where(F.col("event_ts").isNotNull()).groupBy(key, slot).agg(
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(purchase).alias("purchases"),
        F.collect_set(item).alias("items"),
    )


def merge_slots(parts: DataFrame, key: str) -> DataFrame:
    """One row per slot from partial summaries of different events."""
    return parts.groupBy(key, "slot").agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("events").alias("events"),
        F.sum("purchases").alias("purchases"),
        F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"),
    )


def visits_from_slots(slots: DataFrame, key: str, gap_minutes: float = GAP_MINUTES) -> DataFrame:
    """Visits numbered from 1 per ``key``, each starting over ``gap_minutes`` after the event before."""
    tagged = ordering.sort_into_slices(slots, [key], ["slot"])
    prev = ordering.previous_within(tagged, [key], "last_ts", "_prev")
    apart = F.unix_micros("first_ts") - F.unix_micros("_prev") > F.lit(_gap_micros(gap_minutes)).cast("bigint")
    flagged = prev.withColumn("_start", F.when(F.col("_prev").isNull() | apart, 1).otherwise(0))
    numbered = ordering.running_sum_within(flagged, [key], "_start", "session_id")
    # One row per item of a slot; the slot's counts stand on the first of them only.
    items = numbered.select(
        key, "session_id", "first_ts", "last_ts", "events", "purchases", F.posexplode_outer("items").alias("_at", "item")
    )
    once = F.coalesce(F.col("_at"), F.lit(0)) == 0
    return items.groupBy(key, "session_id").agg(
        F.min("first_ts").alias("session_start"),
        F.max("last_ts").alias("session_end"),
        F.sum(F.when(once, F.col("events")).otherwise(0)).alias("session_events"),
        F.count_distinct("item").alias("session_unique_items"),
        F.sum(F.when(once, F.col("purchases")).otherwise(0)).alias("session_purchases"),
    ).select(
        key,
        "session_id",
        "session_start",
        "session_end",
        "session_events",
        ((F.unix_micros("session_end") - F.unix_micros("session_start")) / F.lit(float(MICROS_PER_SECOND))).alias(
            "session_duration"
        ),
        "session_unique_items",
        "session_purchases",
    )
