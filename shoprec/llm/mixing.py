"""Mixing of sources to target weights under one token budget.

Documents hang in a tree (domain, language, source). The budget flows down by weight. A
node that cannot fill its share leaves the rest to its siblings, and only what all of them
lack goes back up. Each leaf then takes whole epochs of its documents and a prefix, by
tokens, of one more epoch; every epoch has its own seeded order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoprec.session import materialize

LEVELS = ("domain", "lang", "source")
#: The 63-bit order values are searched 12 bits at a time for the end of a leaf's prefix.
_SHIFTS = (51, 39)


def _weight(level: str, weights: Mapping[str, Mapping[str, float]]) -> Column:
    """The node's weight among its siblings; 1 where none is given."""
    found = F.lit(None).cast("double")
    for value, weight in weights.get(level, {}).items():
        found = F.when(F.col(level) == value, F.lit(float(weight))).otherwise(found)
    return F.coalesce(found, F.lit(1.0))


def _share_out(nodes: DataFrame, parent: Sequence[str]) -> DataFrame:
    """Splits ``budget`` among the children of each parent by ``weight``, none above its ``capacity``.

    In order of capacity per weight, the level at which the rest of the budget meets the rest
    of the weights rises until the first child that isn't filled; its maximum is each
    child's tokens per unit of weight.
    """
    siblings = Window.partitionBy(*[F.col(c) for c in parent]) if parent else Window.partitionBy(F.lit(0))
    ordered = siblings.orderBy(F.col("capacity") / F.col("weight"), "node")
    before = F.coalesce(F.sum("capacity").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(ordered.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levelled = nodes.withColumn("level", (F.col("budget") - before) / weight_left)
    return levelled.withColumn("budget", F.least("capacity", F.max("level").over(siblings) * F.col("weight"))).drop("level")


def leaf_budgets(
    supply: DataFrame, weights: Mapping[str, Mapping[str, float]], budget_share: float, max_epochs: int,
    levels: Sequence[str] = LEVELS,
) -> DataFrame:
    """Token budget of each leaf. ``supply``: one row per leaf with the levels and its ``tokens``."""
    whole = Window.partitionBy(F.lit(0))
    capacity = supply.withColumn("capacity", F.col("tokens").cast("double") * max_epochs)
    budgets = None
    for depth, level in enumerate(levels):
        path, parent = list(levels[:depth + 1]), list(levels[:depth])
        nodes = capacity.groupBy(*path).agg(F.sum("capacity").alias("capacity"))
        nodes = nodes.withColumn("weight", _weight(level, weights)).withColumn("node", F.col(level))
        nodes = nodes.where("weight > 0 and capacity > 0")
        if budgets is None:
            nodes = nodes.withColumn("budget", F.sum("capacity").over(whole) / max_epochs * budget_share)
        else:
            nodes = nodes.join(budgets, parent)
        budgets = _share_out(nodes, parent).select(*path, "budget")
    return supply.join(budgets, list(levels))


def _order(seed: int, epoch: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), epoch, F.col("id"), F.col("version")), 1)


def _prefix_ends(rows: DataFrame, levels: Sequence[str]) -> DataFrame:
    """For each leaf the last order value whose running tokens stay within ``rest``.

    Sums by ever finer ranges of the order value lead to the range that holds the end; only
    its few documents are then sorted, however large the leaf is.
    """
    keys = list(levels)
    by_range = Window.partitionBy(*keys).orderBy("range")
    found = None
    for shift in _SHIFTS:
        ranged = rows.withColumn("range", F.shiftright("order", shift))
        if found is not None:
            ranged = ranged.drop("rest").join(found, keys).where(F.shiftright("order", _SHIFTS[0]) == F.col("end_range"))
        sums = ranged.groupBy(*keys, "range").agg(F.sum("tokens").alias("tokens"), F.first("rest").alias("rest"))
        running = sums.withColumn("before", F.sum("tokens").over(by_range) - F.col("tokens"))
        found = running.where("before <= rest and rest < before + tokens").select(
            *keys, F.col("range").alias("end_range"), (F.col("rest") - F.col("before")).alias("rest")
        )
    last = rows.drop("rest").join(found, keys).where(F.shiftright("order", _SHIFTS[-1]) == F.col("end_range"))
    running = last.withColumn("upto", F.sum("tokens").over(Window.partitionBy(*keys).orderBy("order")))
    return running.groupBy(*keys).agg(
        F.coalesce(
            F.max(F.when(F.col("upto") <= F.col("rest"), F.col("order"))),
            F.shiftleft(F.first("end_range"), _SHIFTS[-1]) - 1,
        ).alias("end")
    )


def mix_sources(
    docs: DataFrame, weights: Mapping[str, Mapping[str, float]], budget_share: float = 1.0, max_epochs: int = 1,
    seed: int = 7, levels: Sequence[str] = LEVELS,
) -> DataFrame:
    """The documents chosen for the mixture, once for each epoch they are in, with ``epoch`` from 0.

    ``weights`` gives, by level and value, a node's weight among its siblings (1 if absent; 0
    leaves the node out). The budget is ``budget_share`` of all tokens, a token being a run of
    characters other than white space. No leaf gives more than ``max_epochs`` times its
    tokens. Null levels form a node of their own. Texts without tokens (null, empty) cost
    nothing and stay in every whole epoch and, by their place, in the last one; a leaf of only such texts is
    left out. Rows equal in doc_id and text share one place in the order. An input column named ``epoch`` is replaced.
    """
    names = [c for c in docs.columns if c != "epoch"]
    nodes = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in levels]
    keyed = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"), *nodes,
        F.col("doc_id").alias("id"), F.xxhash64("text").alias("version"),
    )
    tokens = F.coalesce(F.regexp_count("row.text", F.lit(r"\S+")), F.lit(0)).cast("long")
    measured = materialize(keyed.select(*levels, "id", "version", tokens.alias("tokens")), "mixture-tokens")
    supply = measured.groupBy(*levels).agg(F.sum("tokens").alias("tokens"))
    budgets = leaf_budgets(supply, weights, budget_share, max_epochs, levels)
    # A thousandth of a token forgives rounding where a leaf gives all it has.
    whole = F.floor((F.col("budget") + 1e-3) / F.col("tokens"))
    leaves = materialize(
        budgets.select(*levels, whole.alias("whole"), F.greatest(F.col("budget") - whole * F.col("tokens"), F.lit(0.0)).alias("rest")),
        "mixture-budgets",
    )
    rows = measured.join(leaves, list(levels)).select(
        *levels, "tokens", "rest", _order(seed, F.col("whole")).alias("order")
    )
    ends = leaves.join(materialize(_prefix_ends(rows, levels), "mixture-prefixes"), list(levels), "left")
    placed = keyed.join(ends.select(*levels, "whole", "end"), list(levels))
    in_last = F.coalesce(_order(seed, F.col("whole")) <= F.col("end"), F.lit(False)) & (F.col("whole") < max_epochs)
    epochs = F.filter(F.sequence(F.lit(0), F.col("whole").cast("int")), lambda e: (e < F.col("whole")) | in_last)
    return placed.select("row", F.explode(epochs).alias("epoch")).select("row.*", "epoch")
