"""Feature jobs: each reads the raw tables of a data folder and returns one result table.

Every function takes ``(spark, root)`` where ``root`` is the folder holding the
tables as ``<name>.parquet``. The composition helpers at the top are shared by
all jobs, so a job reads exactly the raw columns it needs and Catalyst prunes
the rest at the scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoprec.operators import activity, category, cleaning, price, raw_checks, sequences, sessions, tables, temporal
from shoprec.session import materialize, run_folder, use_utc
from shoprec.sources import schemas, sinks, snapshots
from shoprec.sources.tables import read_item_properties, read_raw, read_table


# ---------------------------------------------------------------- shared inputs
def events_clean(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return cleaning.clean_events(read_table(spark, root, "shop_events"))


def item_properties(spark: SparkSession, root: str) -> DataFrame:
    """The typed item property table, straight from the change log in one aggregate per item."""
    use_utc(spark)
    return cleaning.item_property_table(read_item_properties(spark, root))


def category_tree(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_category_tree(read_table(spark, root, "category_tree"))


def user_parts(
    events: DataFrame, props: DataFrame, pairs: DataFrame | None = None, ordered: DataFrame | None = None
) -> dict[str, DataFrame]:
    pairs = pairs if pairs is not None else activity.pair_summary(events)
    sess = sessions.session_features(sessions.sessionize(events, tagged=ordered))
    counts = category.user_category_counts(events, props)
    return {
        "summary": activity.visitor_summary(pairs),
        "session_stats": sessions.user_session_stats(sess),
        "price_profile": price.user_price_profile(events, price.item_price_bands(props)),
        "diversity": category.category_diversity(counts),
    }


def build_user_features(
    events: DataFrame, props: DataFrame, pairs: DataFrame | None = None, ordered: DataFrame | None = None
) -> DataFrame:
    """The visitor feature table; activity, funnel and windows come from one shared pair summary,
    visit statistics from the events sorted by visitor (``ordered``, sorted here when not given)."""
    return tables.user_feature_table(**user_parts(events, props, pairs, ordered))


def build_item_features(events: DataFrame, props: DataFrame, tree: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """The item feature table; activity, funnel, popularity and windows come from the pair summary."""
    pairs = pairs if pairs is not None else activity.pair_summary(events)
    return tables.item_feature_table(
        activity.item_summary(pairs),
        props,
        price.item_price_bands(props),
        price.item_price_zscore(props),
        tree,
    )


# ---------------------------------------------------------------- checks and cleaning
def raw_data_checks(spark: SparkSession, root: str) -> DataFrame:
    """Failing rows of each quality check of the raw exports, to read before the daily build."""
    return raw_checks.raw_data_checks(
        read_table(spark, root, "shop_events"), read_item_properties(spark, root), read_table(spark, root, "category_tree")
    )


def clean_events(spark: SparkSession, root: str) -> DataFrame:
    return events_clean(spark, root)


def latest_item_properties(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return cleaning.latest_item_properties(read_item_properties(spark, root))


def item_property_table(spark: SparkSession, root: str) -> DataFrame:
    return item_properties(spark, root)


def clean_category_tree(spark: SparkSession, root: str) -> DataFrame:
    return category_tree(spark, root)


def category_hierarchy(spark: SparkSession, root: str) -> DataFrame:
    return category.category_hierarchy(category_tree(spark, root))


# ---------------------------------------------------------------- activity
def user_activity(spark: SparkSession, root: str) -> DataFrame:
    return activity.user_activity(events_clean(spark, root))


def user_funnel(spark: SparkSession, root: str) -> DataFrame:
    return activity.user_funnel(events_clean(spark, root))


def item_activity(spark: SparkSession, root: str) -> DataFrame:
    return activity.item_activity(events_clean(spark, root))


def item_funnel(spark: SparkSession, root: str) -> DataFrame:
    return activity.item_funnel(events_clean(spark, root))


def item_popularity(spark: SparkSession, root: str) -> DataFrame:
    return activity.item_popularity(activity.item_activity(events_clean(spark, root)))


def interaction_matrix(spark: SparkSession, root: str) -> DataFrame:
    return activity.interaction_matrix(events_clean(spark, root))


def visitor_top_items(spark: SparkSession, root: str) -> DataFrame:
    return activity.visitor_top_items(activity.interaction_matrix(events_clean(spark, root)))


# ---------------------------------------------------------------- windows
def user_window_features(spark: SparkSession, root: str) -> DataFrame:
    return temporal.user_window_features(events_clean(spark, root))


def item_window_features(spark: SparkSession, root: str) -> DataFrame:
    return temporal.item_window_features(events_clean(spark, root))


# ---------------------------------------------------------------- price
def item_price_bands(spark: SparkSession, root: str) -> DataFrame:
    return price.item_price_bands(item_properties(spark, root))


def user_price_profile(spark: SparkSession, root: str) -> DataFrame:
    return price.user_price_profile(events_clean(spark, root), price.item_price_bands(item_properties(spark, root)))


def item_price_zscore(spark: SparkSession, root: str) -> DataFrame:
    return price.item_price_zscore(item_properties(spark, root))


# ---------------------------------------------------------------- category
def user_category_counts(spark: SparkSession, root: str) -> DataFrame:
    return category.user_category_counts(events_clean(spark, root), item_properties(spark, root))


def category_diversity(spark: SparkSession, root: str) -> DataFrame:
    return category.category_diversity(
        category.user_category_counts(events_clean(spark, root), item_properties(spark, root))
    )


# ---------------------------------------------------------------- sessions and sequences
def sessionize(spark: SparkSession, root: str) -> DataFrame:
    return sessions.sessionize(events_clean(spark, root)).drop("event_type")


def session_features(spark: SparkSession, root: str) -> DataFrame:
    return sessions.session_features(sessions.sessionize(events_clean(spark, root)))


def user_session_stats(spark: SparkSession, root: str) -> DataFrame:
    return sessions.user_session_stats(sessions.session_features(sessions.sessionize(events_clean(spark, root))))


def event_transitions(spark: SparkSession, root: str) -> DataFrame:
    return sequences.event_transitions(events_clean(spark, root))


def user_event_sequences(spark: SparkSession, root: str) -> DataFrame:
    return sequences.user_event_sequences(events_clean(spark, root))


def top_event_sequences(spark: SparkSession, root: str) -> DataFrame:
    return sequences.top_event_sequences(sequences.user_event_sequences(events_clean(spark, root)))


# ---------------------------------------------------------------- feature tables
def visitor_features(spark: SparkSession, root: str) -> DataFrame:
    return build_user_features(events_clean(spark, root), item_properties(spark, root))


def item_features(spark: SparkSession, root: str) -> DataFrame:
    return build_item_features(events_clean(spark, root), item_properties(spark, root), category_tree(spark, root))


def events_until(events: DataFrame) -> dt.datetime | None:
    """Time of the latest event, which snapshots built from the events keep with their record."""
    micros = activity.latest_event_micros(events)
    return None if micros is None else dt.datetime.fromtimestamp(0, dt.timezone.utc) + dt.timedelta(microseconds=micros)


def _publish(spark: SparkSession, root: str, name: str, table: DataFrame) -> DataFrame:
    store = snapshots.snapshot_store(spark, root)
    return snapshots.publish(table, store, name, events_until(events_clean(spark, root)))


def user_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """The visitor features, published as the newest snapshot and read back from it."""
    return _publish(spark, root, "user_features", visitor_features(spark, root))


def item_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """The item features, published as the newest snapshot and read back from it."""
    return _publish(spark, root, "item_features", item_features(spark, root))


# ---------------------------------------------------------------- exports and the daily job
RAW_SAMPLE_ROWS = 1000


def export_raw_sample(raw: DataFrame, path: str, n: int = RAW_SAMPLE_ROWS) -> str:
    """Writes the first n rows of the raw export, in a stated total order, as one headed CSV."""
    first = raw.orderBy(
        F.col("timestamp").asc(),
        F.col("visitorid").asc(),
        F.col("itemid").asc_nulls_first(),
        F.col("event").asc(),
        F.col("transactionid").asc_nulls_first(),
    ).limit(n)
    return sinks.write_csv_report(first, path)


def raw_sample_export(spark: SparkSession, root: str) -> DataFrame:
    path = export_raw_sample(read_table(spark, root, "shop_events"), run_folder(spark, "raw_sample"))
    return sinks.read_csv_report(spark, path, schemas.SHOP_EVENTS)


FEATURE_TABLES = (
    "events_clean", "item_properties", "category_features", "user_features", "item_features",
    "interaction_matrix", "session_features", "event_transitions", "top_event_sequences",
)


def feature_build(spark: SparkSession, root: str, out: str, fmt: str = "parquet") -> DataFrame:
    """The daily feature job: raw tables in, nine feature tables written under ``out``.

    ``fmt`` is ``parquet`` or ``csv`` (headed exports, read with their declared schemas).

    Cleaned events are written first and every later table reads that written
    copy, so all tables come from one reading of the raw inputs and the lineage
    of each later stage starts at a stored table. One (visitor, item) pair
    summary, stored under the checkpoint root, feeds the visitor, item and
    interaction tables, so the events are shuffled once for all of them. Returns a manifest with the
    row count of every written table.
    """
    use_utc(spark)
    paths = {}

    def publish(name: str, df: DataFrame) -> DataFrame:
        paths[name] = sinks.write_table(df, f"{out}/{name}")
        return spark.read.parquet(paths[name])

    events = publish("events_clean", cleaning.clean_events(read_raw(spark, root, "shop_events", fmt)))
    props = publish("item_properties", cleaning.item_property_table(read_item_properties(spark, root, fmt)))
    tree = cleaning.clean_category_tree(read_raw(spark, root, "category_tree", fmt))
    publish("category_features", category.category_hierarchy(tree))
    pairs = materialize(activity.pair_summary(events), "pair_summary")
    ordered = sessions.sorted_events(events)
    publish("user_features", build_user_features(events, props, pairs, ordered))
    publish("item_features", build_item_features(events, props, tree, pairs))
    publish("interaction_matrix", activity.matrix_from_pairs(pairs))
    publish("session_features", sessions.session_features(sessions.sessionize(events, tagged=ordered)))
    publish("event_transitions", sequences.event_transitions(events, tagged=ordered))
    publish("top_event_sequences", sequences.top_event_sequences(sequences.user_event_sequences(events, tagged=ordered)))
    rows = [(name, spark.read.parquet(paths[name]).count()) for name in FEATURE_TABLES]
    schema = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType())])
    return spark.createDataFrame(rows, schema)


#: Tables of the daily build that serving and monitoring look up by name.
SERVED_TABLES = ("user_features", "item_features", "interaction_matrix")


def daily_feature_build(spark: SparkSession, root: str) -> DataFrame:
    """The daily feature job into a folder of its own, whose tables become the newest snapshots once all are written."""
    store = snapshots.snapshot_store(spark, root)
    out = snapshots.new_folder(store, "daily_build")
    manifest = feature_build(spark, root, out)
    until = events_until(spark.read.parquet(f"{out}/events_clean"))
    for name in SERVED_TABLES:
        snapshots.record(spark, store, name, f"{out}/{name}", until)
    return manifest
