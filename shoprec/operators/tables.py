"""Assembly of the visitor and item feature tables from their parts.

Every part is an aggregate keyed by the same id, so the joins line up on one
hash partitioning and Catalyst needs no extra exchange for most of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

USER_COLUMNS = (
    "visitorid", "total_events", "first_activity", "last_activity", "unique_items_viewed", "total_purchases",
    "activity_duration_days", "event_view_count", "event_addtocart_count", "event_transaction_count",
    "view_to_cart_rate", "cart_to_purchase_rate", "user_1d_events", "user_1d_unique_items", "user_1d_purchases",
    "user_7d_events", "user_7d_unique_items", "user_7d_purchases", "user_30d_events", "user_30d_unique_items",
    "user_30d_purchases", "avg_session_events", "std_session_events", "max_session_events", "avg_session_duration",
    "std_session_duration", "max_session_duration", "avg_session_items", "std_session_items", "max_session_items",
    "avg_session_purchases", "avg_price_viewed", "std_price_viewed", "max_price_viewed", "min_price_viewed",
    "preferred_price_range", "category_diversity",
)

ITEM_COLUMNS = (
    "itemid", "total_interactions", "unique_visitors", "total_purchases", "view_to_cart_rate",
    "cart_to_purchase_rate", "popularity_score", "available", "brand", "categoryid", "color", "description",
    "price", "title", "item_1d_views", "item_1d_purchases", "item_7d_views", "item_7d_purchases",
    "item_30d_views", "item_30d_purchases", "price_bucket", "price_vs_category", "category_path",
)


def user_feature_table(summary, session_stats, price_profile, diversity) -> DataFrame:
    """One row per visitor with events; parts without a row for the visitor give NULLs.

    ``summary`` holds the activity, funnel and window columns (one row per visitor).
    """
    out = summary
    for part in (session_stats, price_profile, diversity):
        out = out.join(part, "visitorid", "left")
    return out.select(*USER_COLUMNS)


def item_feature_table(summary, properties, bands, zscore, tree) -> DataFrame:
    """One row per item with events; price and categoryid appear once.

    ``summary`` holds the activity, funnel, popularity and window columns (one row per item).
    """
    paths = tree.groupBy("categoryid").agg(F.min("category_path").alias("category_path"))
    out = (
        summary.join(properties, "itemid", "left")
        .join(bands.select("itemid", "price_bucket"), "itemid", "left")
        .join(zscore.select("itemid", "price_vs_category"), "itemid", "left")
        .join(paths, "categoryid", "left")
    )
    return out.select(*ITEM_COLUMNS)
