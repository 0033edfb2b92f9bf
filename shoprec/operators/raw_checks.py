"""Quality checks of the raw exports: how many rows fail each one.

Equal rows are counted first, with partial counts before the shuffle, so a busy
visitor or item costs a task no more than its distinct rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoprec.functions.parsing import decimal_or_null, whole_or_null
from shoprec.operators.cleaning import event_code


def _counted(rows: DataFrame, *keys) -> DataFrame:
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))


def _where(condition: Column) -> Column:
    return F.when(condition, F.col("_n")).otherwise(F.lit(0))


def _report(source: str, groups: DataFrame, rows: Column, **failed: Column) -> DataFrame:
    """One row per check; ``rows`` and ``failed`` give the number of rows and of failing rows of each group."""
    totals = groups.agg(
        F.coalesce(F.sum(rows), F.lit(0)).alias("row_count"),
        *[F.coalesce(F.sum(n), F.lit(0)).alias(name) for name, n in failed.items()],
    )
    checks = F.array(*[F.struct(F.lit(name).alias("check_name"), F.col(name).alias("failed_count")) for name in failed])
    return totals.select(F.lit(source).alias("source"), "row_count", F.inline(checks))


def raw_data_checks(events: DataFrame, properties: DataFrame, tree: DataFrame) -> DataFrame:
    """source, check_name, row_count and failed_count; a row may fail several checks.

    An item's values conflict when two or more different ones carry the same time; all rows
    of that item, property and time then fail. A repeated row fails from its second occurrence on.
    """
    n, repeated, none = F.col("_n"), F.col("_n") - 1, F.lit(0)
    categories = tree.select("categoryid").distinct()

    event_rows = _report(
        "events", _counted(events, *events.columns), n,
        missing_item=_where(F.col("itemid").isNull()), unknown_event=_where(event_code().isNull()), repeated_row=repeated,
    )

    # Long descriptions are compared by their digest.
    key = ["itemid", "property", "timestamp"]
    priced = (F.col("property") == "price") & F.col("value").isNotNull()
    bad_price = (priced & decimal_or_null("value").isNull()).alias("bad_price")
    values = _counted(properties, *key, F.sha2("value", 256).alias("digest"), bad_price)
    moments = values.groupBy(*key).agg(
        F.sum("_n").alias("_n"), F.count("digest").alias("values"), F.sum(repeated).alias("repeated"),
        F.sum(_where(F.col("digest").isNull())).alias("missing"), F.sum(_where(F.col("bad_price"))).alias("bad"),
    )
    property_rows = _report(
        "item_properties", moments, n,
        missing_value=F.col("missing"), bad_price=F.col("bad"), unknown_category=none,
        conflicting_value=_where(F.col("values") > 1), repeated_row=F.col("repeated"),
    )
    named = properties.where((F.col("property") == "categoryid") & F.col("value").isNotNull())
    named = _counted(named, whole_or_null("value").alias("categoryid")).join(categories, "categoryid", "left_anti")

    tree_rows = _report("category_tree", _counted(tree, *tree.columns), n, unknown_parent=none, repeated_row=repeated)
    parents = _counted(tree, whole_or_null("parentid").alias("categoryid")).where(F.col("categoryid").isNotNull())
    parents = parents.join(categories, "categoryid", "left_anti")

    parts = [
        event_rows, property_rows, _report("item_properties", named, none, unknown_category=n),
        tree_rows, _report("category_tree", parents, none, unknown_parent=n),
    ]
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part)
    return every.groupBy("source", "check_name").agg(
        F.sum("row_count").alias("row_count"), F.sum("failed_count").alias("failed_count")
    )
