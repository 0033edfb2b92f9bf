"""Price bands, visitor price profiles and prices relative to their category."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Price bands, cheapest first: (label, upper bound inclusive). Above the last bound is very_high.
PRICE_BANDS = (("very_low", 10.0), ("low", 50.0), ("medium", 100.0), ("high", 500.0))
TOP_BAND = "very_high"
BAND_LABELS = tuple(label for label, _ in PRICE_BANDS) + (TOP_BAND,)
MIN_STD = 1e-6


def band_ordinal(price_col: str = "price"):
    """1..5 for the five right-closed bands; NULL for zero, negative or missing prices."""
    p = F.col(price_col)
    expr = F.when(p.isNull() | (p <= 0), F.lit(None))
    for i, (_, upper) in enumerate(PRICE_BANDS, start=1):
        expr = expr.when(p <= F.lit(upper), F.lit(i))
    return expr.otherwise(F.lit(len(PRICE_BANDS) + 1)).cast("int")


def band_label(ordinal_col):
    expr = None
    for i, label in enumerate(BAND_LABELS, start=1):
        expr = (F.when if expr is None else expr.when)(ordinal_col == F.lit(i), F.lit(label))
    return expr


def item_price_bands(properties: DataFrame) -> DataFrame:
    """Each item's latest price and its band label."""
    return properties.select("itemid", "price", band_label(band_ordinal("price")).alias("price_bucket"))


def user_price_profile(events: DataFrame, bands: DataFrame) -> DataFrame:
    """Per visitor: mean, sample std, max, min of the prices on their rows, and the modal band.

    Every event row counts once per occurrence. Ties between bands go to the
    cheaper band (the smallest ordinal).
    """
    priced = events.select("visitorid", "itemid").join(
        bands.select("itemid", "price", band_ordinal("price").alias("_band")), "itemid", "left"
    )
    agg = priced.groupBy("visitorid").agg(
        F.avg("price").alias("avg_price_viewed"),
        F.stddev_samp("price").alias("std_price_viewed"),
        F.max("price").alias("max_price_viewed"),
        F.min("price").alias("min_price_viewed"),
        F.mode("_band", True).alias("_mode"),
    )
    return agg.select(
        "visitorid",
        "avg_price_viewed",
        "std_price_viewed",
        "max_price_viewed",
        "min_price_viewed",
        band_label(F.col("_mode")).alias("preferred_price_range"),
    )


def item_price_zscore(properties: DataFrame) -> DataFrame:
    """Price relative to the mean and sample std of priced items in the same category."""
    stats = (
        properties.where(F.col("categoryid").isNotNull())
        .groupBy("categoryid")
        .agg(F.avg("price").alias("category_mean_price"), F.stddev_samp("price").alias("category_std_price"))
    )
    joined = properties.select("itemid", "categoryid", "price").join(stats, "categoryid", "left")
    z = F.when(
        F.col("price").isNotNull() & F.col("category_std_price").isNotNull(),
        (F.col("price") - F.col("category_mean_price")) / F.greatest(F.col("category_std_price"), F.lit(MIN_STD)),
    )
    return joined.select(
        "itemid", "categoryid", "price", "category_mean_price", "category_std_price", z.alias("price_vs_category")
    )
