"""Features from daily partial totals, so that a daily build reads one new day of events.

Per (visitor, item, day) the counts, first and last time and decayed strength are stored once.
They add up to the pair summary of :func:`activity.pair_summary` for any reference time. Only the
days that the edge of a trailing window cuts (one per window) are read again as events.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoprec.functions.parsing import MICROS_PER_DAY
from shoprec.operators import price
from shoprec.operators.activity import HALF_LIFE_DAYS
from shoprec.operators.temporal import WINDOW_DAYS

DECAY = -math.log(2.0) / HALF_LIFE_DAYS


def with_day(events: DataFrame) -> DataFrame:
    """Adds ``day``, the number of the event's UTC day since 1970."""
    return events.withColumn("day", F.floor(F.unix_micros("event_ts") / F.lit(MICROS_PER_DAY)).cast("int"))


def day_totals(events: DataFrame) -> DataFrame:
    """Totals per (visitor, item, day) of events with a ``day``; the strength is as of the end of that day."""
    days_left = F.col("day") + 1 - F.unix_micros("event_ts") / F.lit(float(MICROS_PER_DAY))
    weight = F.coalesce(F.col("event_type"), F.lit(0)).cast("double")
    return events.groupBy("visitorid", "itemid", "day").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(F.col("event_type") == code).alias(f"n{code}") for code in (1, 2, 3)],
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
        F.coalesce(F.sum(weight * F.exp(F.lit(DECAY) * days_left)), F.lit(0.0)).alias("decayed"),
    )


def edge_days(ref_micros: int, windows=WINDOW_DAYS) -> dict[int, int]:
    """The day in which each trailing window begins."""
    return {w: (ref_micros - w * MICROS_PER_DAY) // MICROS_PER_DAY for w in windows}


def pairs_from_totals(totals: DataFrame, events: DataFrame, ref_micros: int, windows=WINDOW_DAYS) -> DataFrame:
    """The pair summary as of ``ref_micros``. Of ``events`` only the windows' first days are read."""
    edges = edge_days(ref_micros, windows)
    to_ref = F.lit(ref_micros / MICROS_PER_DAY) - (F.col("day") + 1)
    whole = totals.select(
        "visitorid", "itemid", "n", "n1", "n2", "n3", "first_ts", "last_ts",
        (F.col("decayed") * F.exp(F.lit(DECAY) * to_ref)).alias("decayed"),
        *[
            F.when(F.col("day") > edges[w], F.col(source)).otherwise(0).alias(f"{name}{w}")
            for w in windows for name, source in (("e", "n"), ("p", "n3"))
        ],
    )
    cut = events.where(F.col("day").isin(sorted(set(edges.values()))))
    inside = {
        w: (F.col("day") == edges[w]) & (F.unix_micros("event_ts") >= F.lit(ref_micros - w * MICROS_PER_DAY)) for w in windows
    }
    partial = cut.select(
        "visitorid", "itemid",
        *[
            F.when(inside[w] & counted, 1).otherwise(0).alias(f"{name}{w}")
            for w in windows for name, counted in (("e", F.lit(True)), ("p", F.col("event_type") == 3))
        ],
    )
    sums = ["n", "n1", "n2", "n3"]
    return whole.unionByName(partial, allowMissingColumns=True).groupBy("visitorid", "itemid").agg(
        *[F.sum(c).alias(c) for c in sums],
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("decayed").alias("decayed"),
        *[F.sum(f"{name}{w}").alias(f"{name}{w}") for w in windows for name in ("e", "p")],
    ).withColumn("_ref", F.lit(ref_micros).cast("bigint"))


def category_counts_from_pairs(pairs: DataFrame, properties: DataFrame) -> DataFrame:
    """Events per (visitor, category of the item); uncategorised items are dropped."""
    cats = properties.where(F.col("categoryid").isNotNull()).select("itemid", "categoryid")
    return pairs.select("visitorid", "itemid", "n").join(cats, "itemid").groupBy("visitorid", "categoryid").agg(
        F.sum("n").alias("events")
    )


def price_profile_from_pairs(pairs: DataFrame, bands: DataFrame) -> DataFrame:
    """The visitor price profile, each pair's price counted as often as it has events."""
    priced = pairs.select("visitorid", "itemid", "n").join(
        bands.select("itemid", "price", price.band_ordinal("price").alias("band")), "itemid", "left"
    )
    # Few prices occur per visitor and band, and the spread is taken around the mean to stay exact.
    by_price = priced.groupBy("visitorid", "band", "price").agg(F.sum("n").alias("n"))
    seen = F.when(F.col("price").isNotNull(), F.col("n"))
    means = by_price.groupBy("visitorid").agg(
        F.sum(seen).alias("_n"),
        (F.sum(F.col("price") * F.col("n")) / F.sum(seen)).alias("avg_price_viewed"),
        F.max("price").alias("max_price_viewed"),
        F.min("price").alias("min_price_viewed"),
    )
    spread = by_price.join(means.select("visitorid", "avg_price_viewed"), "visitorid").groupBy("visitorid").agg(
        F.sum(F.col("n") * F.pow(F.col("price") - F.col("avg_price_viewed"), 2)).alias("_ss")
    )
    modes = by_price.where(F.col("band").isNotNull()).groupBy("visitorid", "band").agg(F.sum("n").alias("n")).groupBy(
        "visitorid"
    ).agg(F.max_by("band", F.struct("n", -F.col("band"))).alias("_mode"))
    return means.join(spread, "visitorid").join(modes, "visitorid", "left").select(
        "visitorid",
        "avg_price_viewed",
        F.when(F.col("_n") > 1, F.sqrt(F.col("_ss") / (F.col("_n") - 1))).alias("std_price_viewed"),
        "max_price_viewed",
        "min_price_viewed",
        price.band_label(F.col("_mode")).alias("preferred_price_range"),
    )
