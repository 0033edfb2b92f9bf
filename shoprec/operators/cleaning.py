"""Cleaning of the raw exports: events, the item-property change log and the category tree."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoprec.functions.parsing import decimal_or_null, epoch_ms_to_ts, whole_or_null

# Event names with a numeric code; any other name keeps a NULL code.
EVENT_CODES = {"view": 1, "addtocart": 2, "transaction": 3}

# Properties that become columns of the item property table.
TEXT_PROPERTIES = ("brand", "color", "description", "title")
NUMERIC_PROPERTIES = ("available", "price")
ID_PROPERTIES = ("categoryid",)


def event_code(col: str = "event"):
    """1, 2, 3 for the exact names view, addtocart, transaction; NULL otherwise."""
    expr = None
    for name, code in EVENT_CODES.items():
        expr = (F.when if expr is None else expr.when)(F.col(col) == F.lit(name), F.lit(code))
    return expr.cast("int")


def clean_events(raw: DataFrame) -> DataFrame:
    """Types and codes the raw event export.

    Epoch milliseconds become a UTC timestamp, rows without an item are dropped,
    and known names are coded. Names are matched exactly; repeated rows stay.
    """
    return raw.where(F.col("itemid").isNotNull()).select(
        epoch_ms_to_ts("timestamp").alias("event_ts"),
        F.col("visitorid").cast("bigint").alias("visitorid"),
        F.col("itemid").cast("bigint").alias("itemid"),
        F.col("event"),
        event_code("event").alias("event_type"),
        F.col("transactionid").cast("bigint").alias("transactionid"),
    )


def latest_item_properties(props: DataFrame) -> DataFrame:
    """Latest non-NULL value per (item, property).

    The greatest timestamp wins; equal timestamps resolve to the greatest value
    in binary string order. Values are returned exactly as stored.
    """
    latest = (
        props.where(F.col("value").isNotNull())
        .groupBy("itemid", "property")
        .agg(F.max(F.struct("timestamp", "value")).alias("_latest"))
    )
    return latest.select(
        "itemid",
        "property",
        F.col("_latest.value").alias("value"),
        epoch_ms_to_ts(F.col("_latest.timestamp")).alias("updated_at"),
    )


def item_property_table(latest: DataFrame) -> DataFrame:
    """One row per item; each known property as a typed column from its latest value.

    The latest text decides: an invalid newest price gives NULL even when an
    older price was valid. Conditional aggregation with a fixed list of names
    replaces a data-dependent pivot. Accepts either the latest values (one row
    per item and property, with ``updated_at``) or the raw change log (with
    ``timestamp``), in which case picking the latest value and pivoting happen
    in the same single aggregate per item.
    """
    names = (*NUMERIC_PROPERTIES, *ID_PROPERTIES, *TEXT_PROPERTIES)
    order = "timestamp" if "timestamp" in latest.columns else "updated_at"
    rows = latest.where(F.col("value").isNotNull()) if order == "timestamp" else latest

    def pick(name):
        return F.max(F.when(F.col("property") == F.lit(name), F.struct(F.col(order).alias("t"), F.col("value"))))

    wide = rows.groupBy("itemid").agg(*[pick(p)["value"].alias(p) for p in names])
    return wide.select(
        "itemid",
        decimal_or_null("available").alias("available"),
        "brand",
        whole_or_null("categoryid").alias("categoryid"),
        "color",
        "description",
        decimal_or_null("price").alias("price"),
        "title",
    )


def clean_category_tree(tree: DataFrame) -> DataFrame:
    """Typed, de-duplicated (category, parent) edges with a one-level path text."""
    typed = tree.select(
        F.col("categoryid").cast("bigint").alias("categoryid"),
        whole_or_null("parentid").alias("parentid"),
    ).distinct()
    return typed.select(
        "categoryid",
        "parentid",
        F.concat_ws(
            "/", F.coalesce(F.col("parentid").cast("string"), F.lit("root")), F.col("categoryid").cast("string")
        ).alias("category_path"),
    )
