"""Skew-safe ordered scans: positions, neighbour rows and running sums in groups.

``Window.partitionBy(key)`` runs every key in a single task. When one key holds
a large share of the rows (a crawler visitor, one feature column of a profile,
or the whole table for a global numbering) that task receives all of them.

These helpers sort the rows across the cluster instead. ``orderBy`` range
partitions on the full (key, order) tuple, so a hot key is split over many
slices of similar size. Each scan is computed inside a slice with a bounded
window, and the state left by earlier slices of the same key is carried in a
small per-(slice, key) table. The sorted, tagged rows are checkpointed so every
later pass sees exactly the same slices, also after an executor is lost.

Keys must be non-NULL; order columns may contain NULLs (they sort first).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoprec.session import checkpoint_root

SLICE = "_slice"
RID = "_rid"


def _names(cols: Sequence) -> list:
    return list(cols)


def sort_into_slices(
    df: DataFrame, keys: Sequence[str], order: Sequence, checkpoint: bool = True, break_ties: bool = False
) -> DataFrame:
    """Globally sorts ``df`` by keys then order and tags each row.

    ``_slice`` is the sorted partition a row landed in and ``_rid`` increases
    along the global order (it is the slice index in the high bits and the row's
    place in the slice in the low bits). With ``break_ties`` a per-row value is
    appended to the order, so that a run of equal sort keys (many rows with
    one value) is still spread over several slices; use it where the order
    among equal keys does not matter.
    """
    extra = []
    if break_ties:
        df = df.withColumn("_tie", F.monotonically_increasing_id())
        extra = ["_tie"]
    ordered = df.orderBy(*_names(keys), *_names(order), *extra)
    tagged = ordered.select(
        "*", F.spark_partition_id().alias(SLICE), F.monotonically_increasing_id().alias(RID)
    )
    if checkpoint:
        checkpoint_root(tagged.sparkSession)
        tagged = tagged.checkpoint(eager=True)
    return tagged


def _slice_window(keys: Sequence[str]):
    return Window.partitionBy(SLICE, *keys).orderBy(RID)


def _key_window(keys: Sequence[str]):
    return Window.partitionBy(*keys).orderBy(SLICE) if keys else Window.orderBy(SLICE)


def _attach(tagged: DataFrame, seg: DataFrame, keys: Sequence[str]) -> DataFrame:
    return tagged.join(seg, [SLICE, *keys], "inner")


def position_within(tagged: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """0-based position of each row in the global order of its key group."""
    seg = tagged.groupBy(SLICE, *keys).agg(F.min(RID).alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = _key_window(keys).rowsBetween(Window.unboundedPreceding, -1)
    seg = seg.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    out = _attach(tagged, seg.select(SLICE, *keys, "_first", "_off"), keys)
    return out.withColumn(name, F.col(RID) - F.col("_first") + F.col("_off")).drop("_first", "_off")


def previous_within(tagged: DataFrame, keys: Sequence[str], column: str | Column, name: str) -> DataFrame:
    """Value of ``column`` on the previous row of the same key (NULL on the first)."""
    return _neighbour(tagged, keys, column, name, step=-1)


def next_within(tagged: DataFrame, keys: Sequence[str], column: str | Column, name: str) -> DataFrame:
    """Value of ``column`` on the next row of the same key (NULL on the last)."""
    return _neighbour(tagged, keys, column, name, step=1)


def _neighbour(tagged: DataFrame, keys, column, name: str, step: int) -> DataFrame:
    value = F.col(column) if isinstance(column, str) else column
    local = _slice_window(keys)
    shift = F.lag if step < 0 else F.lead
    with_local = tagged.withColumn("_nb_rid", shift(RID).over(local)).withColumn("_nb_val", shift(value).over(local))
    edge = F.max_by(value, F.col(RID)) if step < 0 else F.min_by(value, F.col(RID))
    seg = tagged.groupBy(SLICE, *keys).agg(edge.alias("_edge"))
    seg = seg.withColumn("_carry", (F.lag if step < 0 else F.lead)("_edge").over(_key_window(keys)))
    out = _attach(with_local, seg.select(SLICE, *keys, "_carry"), keys)
    return out.withColumn(
        name, F.when(F.col("_nb_rid").isNull(), F.col("_carry")).otherwise(F.col("_nb_val"))
    ).drop("_nb_rid", "_nb_val", "_carry")


def running_sum_within(tagged: DataFrame, keys: Sequence[str], column: str | Column, name: str) -> DataFrame:
    """Inclusive running sum of ``column`` along the order of each key group."""
    value = F.col(column) if isinstance(column, str) else column
    upto = _slice_window(keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_local = tagged.withColumn("_loc", F.sum(value).over(upto))
    seg = tagged.groupBy(SLICE, *keys).agg(F.sum(value).alias("_s"))
    before = _key_window(keys).rowsBetween(Window.unboundedPreceding, -1)
    seg = seg.withColumn("_off", F.coalesce(F.sum("_s").over(before), F.lit(0)))
    out = _attach(with_local, seg.select(SLICE, *keys, "_off"), keys)
    return out.withColumn(name, F.col("_loc") + F.col("_off")).drop("_loc", "_off")


def ordered_concat_within(tagged: DataFrame, keys: Sequence[str], column: str, sep: str, name: str) -> DataFrame:
    """One row per key: ``column`` of all its rows joined by ``sep`` in order.

    Each slice joins its own run of a key; the per-key step only joins one
    piece per slice the key spans.
    """
    pieces = tagged.groupBy(SLICE, *keys).agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct(F.col(RID), F.col(column)))), lambda s: s[column]),
            sep,
        ).alias("_piece"),
        F.count(F.lit(1)).alias("_n"),
    )
    return pieces.groupBy(*keys).agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct(F.col(SLICE), F.col("_piece")))), lambda s: s["_piece"]),
            sep,
        ).alias(name),
        F.sum("_n").alias("_count"),
    )


def drop_tags(df: DataFrame) -> DataFrame:
    return df.drop(SLICE, RID)


def values_at_fraction(df: DataFrame, keys: Sequence[str], value: str, fractions: Sequence[float]) -> DataFrame:
    """Exact linear-interpolation quantiles per key group, without holding a group in one task.

    For each fraction p the result is the value at 0-based position p * (n - 1)
    of the ascending non-NULL values, interpolated between neighbours. Returns
    one row per key with ``n`` and one column ``q<i>`` per fraction.
    """
    base = df.where(F.col(value).isNotNull()).select(*keys, value)
    tagged = sort_into_slices(base, keys, [value], break_ties=True)
    pos = position_within(tagged, keys, "_pos")
    sizes = tagged.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")) if keys else tagged.agg(F.count(F.lit(1)).alias("n"))
    wanted = []
    for i, p in enumerate(fractions):
        exact = F.lit(p) * (F.col("n") - 1)
        wanted.append(
            F.struct(
                F.lit(i).alias("i"),
                F.floor(exact).cast("long").alias("lo"),
                F.ceil(exact).cast("long").alias("hi"),
                (exact - F.floor(exact)).alias("frac"),
            )
        )
    targets = sizes.select(*keys, "n", F.explode(F.array(*wanted)).alias("t")).select(*keys, "n", "t.*")
    lo = targets.join(pos.select(*keys, F.col("_pos").alias("lo"), F.col(value).alias("lo_v")), [*keys, "lo"]) if keys else targets.join(pos.select(F.col("_pos").alias("lo"), F.col(value).alias("lo_v")), ["lo"])
    both = lo.join(pos.select(*keys, F.col("_pos").alias("hi"), F.col(value).alias("hi_v")), [*keys, "hi"])
    interp = both.select(
        *keys,
        "n",
        "i",
        (F.col("lo_v") + (F.col("hi_v") - F.col("lo_v")) * F.col("frac")).alias("q"),
    )
    grouped = interp.groupBy(*keys, "n").pivot("i", list(range(len(fractions)))).agg(F.first("q"))
    return grouped.select(*keys, "n", *[F.col(str(i)).alias(f"q{i}") for i in range(len(fractions))])
