"""Connected components of a graph that stays distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoprec.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """node and component (its least node) for every node of ``edges`` (columns a and b, in either direction).

    In each pass a node takes the least label around it, then its label's own label, so long
    chains shorten fast. Passes end when none changes a label.
    """
    both = edges.select("a", "b").union(edges.select("b", "a")).where("a <> b").distinct()
    links = materialize(both, "links")
    labels = materialize(
        links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least")).select("node", F.least("node", "least").alias("component")),
        "labels",
    )
    while True:
        around = links.join(labels, links["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("least"))
        nearer = labels.join(around, labels["node"] == around["a"]).select(
            "node", F.col("component").alias("was"), F.least("component", "least").alias("component")
        )
        ahead = labels.select(F.col("node").alias("component"), F.col("component").alias("next"))
        stepped = materialize(
            nearer.join(ahead, "component").select("node", "was", F.least("component", "next").alias("component")), "labels"
        )
        changed = stepped.where("was <> component").limit(1).count()
        labels = stepped.select("node", "component")
        if not changed:
            return labels
