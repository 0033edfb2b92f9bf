"""Visits (sessions) of each visitor and their summaries.

Sessionization needs each visitor's rows in time order. A plain window
partitioned by visitor would put a crawler holding a large share of all rows
in one task, so the scans use the slice-based helpers of
:mod:`shoprec.functions.ordering`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoprec.functions import ordering
from shoprec.functions.parsing import MICROS_PER_SECOND

SESSION_TIMEOUT_MINUTES = 30
EVENT_ORDER = ("event_ts", "itemid", "event")


def sorted_events(events: DataFrame) -> DataFrame:
    """Events sorted into slices by visitor and time, shared by visits, transitions and sequences."""
    rows = events.select("visitorid", "itemid", "event", "event_ts", "event_type")
    return ordering.sort_into_slices(rows, ["visitorid"], list(EVENT_ORDER))


def sessionize(
    events: DataFrame, timeout_minutes: float = SESSION_TIMEOUT_MINUTES, tagged: DataFrame | None = None
) -> DataFrame:
    """Numbers each visitor's visits from 1; a gap strictly over the timeout starts a new one.

    ``tagged`` may pass the output of :func:`sorted_events` to reuse one sort.
    """
    tagged = tagged if tagged is not None else sorted_events(events)
    with_prev = ordering.previous_within(tagged, ["visitorid"], "event_ts", "_prev_ts")
    timeout_us = int(round(timeout_minutes * 60 * MICROS_PER_SECOND))
    starts = with_prev.withColumn(
        "_start",
        F.when(
            F.col("_prev_ts").isNull()
            | ((F.unix_micros("event_ts") - F.unix_micros("_prev_ts")) > F.lit(timeout_us).cast("bigint")),
            F.lit(1),
        ).otherwise(F.lit(0)),
    )
    numbered = ordering.running_sum_within(starts, ["visitorid"], "_start", "session_id")
    return numbered.select(
        "visitorid", "itemid", "event", "event_ts", F.col("session_id").cast("bigint").alias("session_id"), "event_type"
    )


def session_features(sessions: DataFrame) -> DataFrame:
    """Per (visitor, session): events, duration in seconds, distinct items, purchases."""
    return sessions.groupBy("visitorid", "session_id").agg(
        F.count(F.lit(1)).alias("session_events"),
        ((F.max(F.unix_micros("event_ts")) - F.min(F.unix_micros("event_ts"))) / F.lit(float(MICROS_PER_SECOND))).alias(
            "session_duration"
        ),
        F.count_distinct("itemid").alias("session_unique_items"),
        F.count_if(F.col("event_type") == 3).alias("session_purchases"),
    )


def user_session_stats(features: DataFrame) -> DataFrame:
    """Per visitor: mean, sample std and max of session size, duration and items; mean purchases."""
    return features.groupBy("visitorid").agg(
        F.avg("session_events").alias("avg_session_events"),
        F.stddev_samp("session_events").alias("std_session_events"),
        F.max("session_events").alias("max_session_events"),
        F.avg("session_duration").alias("avg_session_duration"),
        F.stddev_samp("session_duration").alias("std_session_duration"),
        F.max("session_duration").alias("max_session_duration"),
        F.avg("session_unique_items").alias("avg_session_items"),
        F.stddev_samp("session_unique_items").alias("std_session_items"),
        F.max("session_unique_items").alias("max_session_items"),
        F.avg("session_purchases").alias("avg_session_purchases"),
    )
