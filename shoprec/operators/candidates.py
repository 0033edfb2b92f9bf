"""Labelled ranking candidates and their splits in time or position."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoprec.functions import ordering
from shoprec.functions.order_stats import order_statistics


def label_candidates(candidates: DataFrame, matrix: DataFrame) -> DataFrame:
    """Each candidate's observed interaction value as its label (0.0 when unobserved)."""
    joined = candidates.join(matrix.select("visitorid", "itemid", "interaction_value"), ["visitorid", "itemid"], "left")
    return joined.select(
        "visitorid", "itemid", "als_score", F.coalesce("interaction_value", F.lit(0.0)).alias("actual_score")
    )


def candidate_timestamps(candidates: DataFrame, matrix: DataFrame) -> DataFrame:
    """The pair's latest interaction time, else the earliest such time over the whole matrix."""
    earliest = matrix.agg(F.min(F.unix_micros("last_timestamp")).alias("m")).first()["m"]
    joined = candidates.join(matrix.select("visitorid", "itemid", "last_timestamp"), ["visitorid", "itemid"], "left")
    return joined.select(
        "visitorid",
        "itemid",
        F.coalesce("last_timestamp", F.timestamp_micros(F.lit(earliest).cast("bigint"))).alias("candidate_ts"),
    )


def labelled_candidates(candidates: DataFrame, matrix: DataFrame) -> DataFrame:
    """Candidates with their label and time, as ``label_candidates`` and ``candidate_timestamps`` define them, in one join."""
    earliest = matrix.agg(F.min(F.unix_micros("last_timestamp")).alias("m")).first()["m"]
    pairs = matrix.select("visitorid", "itemid", "interaction_value", "last_timestamp")
    return candidates.join(pairs, ["visitorid", "itemid"], "left").select(
        "visitorid",
        "itemid",
        "als_score",
        F.coalesce("interaction_value", F.lit(0.0)).alias("actual_score"),
        F.coalesce("last_timestamp", F.timestamp_micros(F.lit(earliest).cast("bigint"))).alias("candidate_ts"),
    )


def quantile_cut_micros(times: DataFrame, column: str, fraction: Fraction) -> int | None:
    """Linear-interpolation quantile of a timestamp column in epoch micros, fraction of a micro dropped."""
    def around(n: int) -> list[int]:
        at = fraction * (n - 1)
        return [math.floor(at), math.ceil(at)]

    found = order_statistics(times.select(F.unix_micros(column).alias("micros")), "micros", around)
    if not found:
        return None
    n, values = found[None]
    low, high = (values[p] for p in around(n))
    return low + math.floor((high - low) * (fraction * (n - 1) % 1))


def time_split(labelled: DataFrame, quantile: Fraction = Fraction(4, 5)) -> DataFrame:
    """Training rows are at or before the quantile cut of candidate times, validation after it."""
    cut_col = F.timestamp_micros(F.lit(quantile_cut_micros(labelled, "candidate_ts", quantile)).cast("bigint"))
    return labelled.select(
        "visitorid",
        "itemid",
        "als_score",
        "actual_score",
        "candidate_ts",
        cut_col.alias("cut"),
        (F.col("candidate_ts") > cut_col).alias("is_validation"),
    )


def positional_split(labels: DataFrame, ranks: DataFrame, train_fraction: Fraction = Fraction(4, 5)) -> DataFrame:
    """Without times: the first floor(0.8 n) rows by (visitor, candidate rank) train, the rest validate."""
    rows = labels.join(ranks.select("visitorid", "itemid", "rank"), ["visitorid", "itemid"])
    tagged = ordering.sort_into_slices(rows.select("visitorid", "itemid", "rank"), [], ["visitorid", "rank", "itemid"])
    n = tagged.count()
    cut = (train_fraction * n).numerator // (train_fraction * n).denominator
    placed = ordering.position_within(tagged, [], "_pos")
    return placed.select(
        "visitorid",
        "itemid",
        (F.col("_pos") + 1).alias("position"),
        ((F.col("_pos") + 1) > F.lit(cut)).alias("is_validation"),
    )


FOLDS = 5


def time_series_folds(split: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Expanding time-ordered folds: fold k validates on the k-th of the last ``folds`` blocks of n // (folds + 1) rows."""
    rows = split.select("visitorid", "itemid", "candidate_ts")
    n = rows.count()
    t = n // (folds + 1)
    tagged = ordering.sort_into_slices(rows, [], ["candidate_ts", "visitorid", "itemid"])
    placed = ordering.position_within(tagged, [], "_pos")
    roles = []
    for k in range(1, folds + 1):
        start = n - (folds + 1 - k) * t
        end = n - (folds - k) * t
        role = F.when(F.col("_pos") < start, F.lit("train")).when(F.col("_pos") < end, F.lit("validation"))
        roles.append(F.struct(F.lit(k).alias("fold"), role.alias("role")))
    exploded = placed.select("visitorid", "itemid", F.explode(F.array(*roles)).alias("f"))
    return exploded.where(F.col("f.role").isNotNull()).select(
        F.col("f.fold").cast("int").alias("fold"), "visitorid", "itemid", F.col("f.role").alias("role")
    )
