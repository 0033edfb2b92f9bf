"""Explicit schemas of every input table; nothing is inferred at read time."""

from __future__ import annotations

from pyspark.sql import types as T

SHOP_EVENTS = T.StructType(
    [
        T.StructField("timestamp", T.LongType()),
        T.StructField("visitorid", T.LongType()),
        T.StructField("event", T.StringType()),
        T.StructField("itemid", T.LongType()),
        T.StructField("transactionid", T.LongType()),
    ]
)

ITEM_PROPERTIES = T.StructType(
    [
        T.StructField("timestamp", T.LongType()),
        T.StructField("itemid", T.LongType()),
        T.StructField("property", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

# The second property export carries the same columns in another order.
ITEM_PROPERTIES_ITEM_FIRST = T.StructType(
    [
        T.StructField("itemid", T.LongType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("property", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

CATEGORY_TREE = T.StructType(
    [
        T.StructField("categoryid", T.LongType()),
        T.StructField("parentid", T.StringType()),
    ]
)

EVENT_POSTS = T.StructType(
    [
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

REQUEST_LOG = T.StructType(
    [
        T.StructField("request_id", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("n_items", T.IntegerType()),
        T.StructField("include_metadata", T.BooleanType()),
        T.StructField("min_confidence", T.DoubleType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("latency_ms", T.DoubleType()),
        T.StructField("model_version", T.StringType()),
    ]
)

SERVED_RECS = T.StructType(
    [
        T.StructField("request_id", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("item_id", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("confidence_lower", T.DoubleType()),
        T.StructField("confidence_upper", T.DoubleType()),
        T.StructField("model_version", T.StringType()),
    ]
)

USER_FACTORS = T.StructType(
    [
        T.StructField("visitorid", T.LongType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("factors", T.ArrayType(T.FloatType())),
    ]
)

ITEM_FACTORS = T.StructType(
    [
        T.StructField("itemid", T.LongType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("factors", T.ArrayType(T.FloatType())),
    ]
)

MONITOR_LOG = T.StructType(
    [
        T.StructField("written_at", T.TimestampType()),
        T.StructField("log", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)

# One online event body as posted.
EVENT_BODY = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("item_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("metadata", T.MapType(T.StringType(), T.StringType())),
    ]
)

DRIFT_ENTRY = T.StructType(
    [
        T.StructField("ks_statistic", T.DoubleType()),
        T.StructField("p_value", T.DoubleType()),
        T.StructField("mean_difference", T.DoubleType()),
        T.StructField("std_difference", T.DoubleType()),
    ]
)

# One monitoring record: the union of the performance and drift record fields.
METRICS_RECORD = T.StructType(
    [
        T.StructField("timestamp", T.StringType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("ndcg", T.DoubleType()),
        T.StructField("business_metrics", T.MapType(T.StringType(), T.DoubleType())),
        T.StructField(
            "uncertainty_metrics",
            T.StructType(
                [
                    T.StructField("avg_confidence_interval", T.DoubleType()),
                    T.StructField("coverage", T.DoubleType()),
                ]
            ),
        ),
        T.StructField("drift_metrics", T.MapType(T.StringType(), DRIFT_ENTRY)),
        T.StructField("drift_detected", T.BooleanType()),
    ]
)

TABLES = {
    "shop_events": SHOP_EVENTS,
    "item_props_part1": ITEM_PROPERTIES,
    "item_props_part2": ITEM_PROPERTIES_ITEM_FIRST,
    "category_tree": CATEGORY_TREE,
    "event_posts": EVENT_POSTS,
    "request_log": REQUEST_LOG,
    "served_recs": SERVED_RECS,
    "user_factors": USER_FACTORS,
    "item_factors": ITEM_FACTORS,
    "monitor_log": MONITOR_LOG,
}
