"""Category graph closure and per-visitor category features."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoprec.session import materialize

DIVERSITY_EPSILON = 1e-10


def category_closure(edges: DataFrame) -> DataFrame:
    """All (ancestor, node) pairs of a directed parent->child edge table.

    Computed by iterated self-join: each round extends every known path by one
    edge and keeps only pairs not seen before; it stops when a round adds
    nothing, so a cycle also ends. A node is never its own ancestor. Each round
    stores its new pairs as a table under the checkpoint root, so plans stay short.
    """
    e = edges.select(F.col("parentid").alias("ancestor"), F.col("categoryid").alias("node")).distinct()
    levels = [materialize(e.where(F.col("ancestor") != F.col("node")), "closure")]
    while True:
        step = (
            levels[-1].alias("f")
            .join(e.alias("e"), F.col("f.node") == F.col("e.ancestor"))
            .select(F.col("f.ancestor").alias("ancestor"), F.col("e.node").alias("node"))
            .where(F.col("ancestor") != F.col("node"))
            .distinct()
        )
        for seen in levels:
            step = step.join(seen, ["ancestor", "node"], "left_anti")
        fresh = materialize(step, "closure")
        if fresh.isEmpty():
            break
        levels.append(fresh)
    closure = levels[0]
    for level in levels[1:]:
        closure = closure.unionByName(level)
    return closure


def category_hierarchy(tree: DataFrame) -> DataFrame:
    """Per node of the edge graph: distinct ancestors (depth) and distinct descendants."""
    edges = tree.where(F.col("parentid").isNotNull()).select("categoryid", "parentid")
    closure = category_closure(edges)
    nodes = (
        edges.select(F.col("categoryid").alias("categoryid"))
        .unionByName(edges.select(F.col("parentid").alias("categoryid")))
        .distinct()
    )
    depth = closure.groupBy(F.col("node").alias("categoryid")).agg(F.count_distinct("ancestor").alias("depth"))
    subs = closure.groupBy(F.col("ancestor").alias("categoryid")).agg(F.count_distinct("node").alias("subcategories"))
    return nodes.join(depth, "categoryid", "left").join(subs, "categoryid", "left").select(
        "categoryid",
        F.coalesce("depth", F.lit(0)).cast("bigint").alias("depth"),
        F.coalesce("subcategories", F.lit(0)).cast("bigint").alias("subcategories"),
    )


def user_category_counts(events: DataFrame, properties: DataFrame) -> DataFrame:
    """Events per (visitor, category of the item); uncategorised items are dropped."""
    cats = properties.where(F.col("categoryid").isNotNull()).select("itemid", "categoryid")
    return events.select("visitorid", "itemid").join(cats, "itemid").groupBy("visitorid", "categoryid").agg(
        F.count(F.lit(1)).alias("events")
    )


def category_diversity(counts: DataFrame, epsilon: float = DIVERSITY_EPSILON) -> DataFrame:
    """Smoothed entropy of each visitor's category shares over all K categories seen.

    The K - k categories a visitor never touched have share 0; their smoothed
    terms are added in closed form instead of materialising the zeros.
    """
    k_all = counts.agg(F.count_distinct("categoryid").alias("k")).first()["k"]
    per_visitor = Window.partitionBy("visitorid")
    shares = counts.select(
        "visitorid",
        (F.col("events") / F.sum("events").over(per_visitor)).alias("p"),
    )
    e = F.lit(epsilon)
    agg = shares.groupBy("visitorid").agg(
        F.sum((F.col("p") + e) * F.log(F.col("p") + e)).alias("_s"), F.count(F.lit(1)).alias("_k")
    )
    unseen = (F.lit(k_all) - F.col("_k")).cast("double") * F.lit(epsilon * math.log(epsilon))
    return agg.select("visitorid", (-F.col("_s") - unseen).alias("category_diversity"))
