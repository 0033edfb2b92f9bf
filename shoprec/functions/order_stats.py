"""Exact values at chosen places of the sorted order, without sorting.

Rows are counted in bins of their range. Only the bin that holds a wanted place is looked at
again, until its values are all equal or few enough to be listed. Each pass brings a bounded
number of counts to the driver.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BINS = 1024
#: Values of a bin that are listed rather than counted again.
LISTED = 4096


def order_statistics(
    rows: DataFrame, value: str, places: Callable[[int], list[int]], key: str | None = None
) -> dict[object, tuple[int, dict[int, object]]]:
    """For each ``key`` (None: all rows together) the number of rows, and the values at the places that ``places`` picks.

    Places count from 0 in ascending order of the non-null, finite numbers in ``value``. There may
    be some thousand keys; they are held on the driver. ``rows`` are read once for each pass, so store them first.
    """
    own = F.col(key) if key else F.lit(None).cast("int")
    kept = rows.select(own.alias("key"), F.col(value).alias("value")).where(F.col("value").isNotNull())
    kind = kept.schema["value"].dataType.simpleString()
    found, ranges = {}, []
    for k, n, low, high in kept.groupBy("key").agg(F.count("*"), F.min("value"), F.max("value")).collect():
        found[k] = (n, {})
        ranges.append((k, low, high, 0, n, sorted(set(places(n)))))
    while ranges:
        ranges = [r for r in ranges if r[5]]
        for k, low, _, _, _, wanted in (r for r in ranges if r[1] == r[2]):
            found[k][1].update(dict.fromkeys(wanted, low))
        ranges = [r for r in ranges if r[1] != r[2]]
        if not ranges:
            break
        table = rows.sparkSession.createDataFrame(
            [(i, r[0], r[1], r[2], r[4] <= LISTED) for i, r in enumerate(ranges)],
            f"part int, key {kept.schema['key'].dataType.simpleString()}, low {kind}, high {kind}, listed boolean",
        )
        inside = kept.alias("v").join(F.broadcast(table).alias("r"), F.col("v.key").eqNullSafe(F.col("r.key"))).where(
            F.col("value").between(F.col("low"), F.col("high"))
        )
        share = (F.col("value").cast("double") - F.col("low")) / (F.col("high").cast("double") - F.col("low"))
        place = F.when(F.col("listed"), F.lit(-1)).otherwise(F.least(F.floor(share * BINS).cast("int"), F.lit(BINS - 1)))
        counted = inside.groupBy("part", place.alias("bin")).agg(
            F.count("*").alias("n"), F.min("value"), F.max("value"), F.sort_array(F.collect_list(F.when(F.col("listed"), F.col("value"))))
        )
        reached, narrowed = {}, []
        for part, place, n, low, high, listed in sorted(counted.collect(), key=lambda r: r[:2]):
            k, _, _, before, _, wanted = ranges[part]
            start = before + reached.get(part, 0)
            reached[part] = reached.get(part, 0) + n
            hit = [p for p in wanted if start <= p < start + n]
            if place < 0:
                found[k][1].update({p: listed[p - start] for p in hit})
            elif hit:
                narrowed.append((k, low, high, start, n, hit))
        ranges = narrowed
    return found
