"""Event-name sequences: transition probabilities and whole-history strings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoprec.functions import ordering
from shoprec.operators.sessions import sorted_events


def event_transitions(events: DataFrame, tagged: DataFrame | None = None) -> DataFrame:
    """P(next name | name) over each visitor's whole history, across visits.

    The full matrix of from-names (with a successor) and to-names (seen as a
    successor) is produced by exploding the short list of distinct successor
    names onto each from-name, so unseen pairs appear with 0.0.
    """
    tagged = tagged if tagged is not None else sorted_events(events)
    nxt = ordering.next_within(tagged, ["visitorid"], "event", "next_event")
    pairs = nxt.where(F.col("next_event").isNotNull()).groupBy("event", "next_event").agg(F.count(F.lit(1)).alias("n"))
    to_names = [r["next_event"] for r in pairs.select("next_event").distinct().collect()]
    if not to_names:
        schema = "event string, next_event string, probability double"
        return events.sparkSession.createDataFrame([], schema)
    from_names = pairs.groupBy("event").agg(F.sum("n").alias("_total"))
    grid = from_names.select(
        "event", "_total", F.explode(F.array(*[F.lit(name) for name in to_names])).alias("next_event")
    )
    full = grid.join(pairs, ["event", "next_event"], "left")
    return full.select(
        "event",
        "next_event",
        (F.coalesce(F.col("n"), F.lit(0)) / F.col("_total")).cast("double").alias("probability"),
    )


def user_event_sequences(events: DataFrame, tagged: DataFrame | None = None) -> DataFrame:
    """Each visitor's whole history as event names joined by '->' in time order, uncapped."""
    tagged = tagged if tagged is not None else sorted_events(events)
    joined = ordering.ordered_concat_within(tagged, ["visitorid"], "event", "->", "event_sequence")
    return joined.select("visitorid", "event_sequence", F.col("_count").cast("bigint").alias("n_events"))


def top_event_sequences(sequences: DataFrame, n: int = 10) -> DataFrame:
    """The n most common whole-history sequences, one vote per visitor; ties by text."""
    counts = sequences.groupBy("event_sequence").agg(F.count(F.lit(1)).alias("visitors"))
    top = counts.orderBy(F.col("visitors").desc(), F.col("event_sequence").asc()).limit(n)
    w = Window.orderBy(F.col("visitors").desc(), F.col("event_sequence").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "event_sequence", "visitors")
