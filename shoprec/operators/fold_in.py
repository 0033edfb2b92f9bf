"""Factors of visitors whom the saved model lacks, from their history and the saved item factors.

With the item factors fixed, implicit-feedback least squares has a closed solution for each
visitor, so nothing is fitted again. All items enter through one small matrix of sums; only
the items a visitor interacted with are added for that visitor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoprec.session import materialize

REGULARISATION = 0.01
#: Items of one visitor that are summed at a time; a longer history is split over tasks.
BLOCK = 4_096


def _item_sums(item_factors: DataFrame) -> np.ndarray:
    """Sum over all items of the outer product of the item's factors with themselves."""

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                vectors = np.stack(batch["factors"].to_numpy()).astype(np.float64)
                yield pd.DataFrame({"sums": [(vectors.T @ vectors).ravel()]})

    cells = item_factors.select("factors").mapInPandas(partial, "sums array<double>").select(F.posexplode("sums"))
    total = cells.groupBy("pos").agg(F.sum("col").alias("total")).orderBy("pos").collect()  # one row per pair of factors
    width = round(len(total) ** 0.5)
    return np.array([r["total"] for r in total]).reshape(width, width)


def new_visitor_factors(
    item_factors: DataFrame, matrix: DataFrame, known: DataFrame, regularisation: float = REGULARISATION, block: int = BLOCK
) -> DataFrame:
    """visitorid and factors of every visitor outside ``known`` with a positive interaction with an item of the model.

    Interaction strength w gives an item the target 1 with weight 1 + w; all other items have
    the target 0 with weight 1.
    """
    base = _item_sums(item_factors)
    width = len(base)
    base = base + regularisation * np.eye(width)

    def solve(sums: np.ndarray) -> np.ndarray:
        return np.linalg.solve(base + sums[:-width].reshape(width, width), sums[-width:])

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for visitor, n, weights, vectors in zip(batch["visitorid"], batch["n"], batch["weights"], batch["vectors"]):
                y, w = np.stack(vectors).astype(np.float64), np.asarray(weights, dtype=np.float64)[:, None]
                sums = np.concatenate([((w * y).T @ y).ravel(), ((1 + w) * y).sum(axis=0)])
                rows.append((visitor, solve(sums), None) if n <= block else (visitor, None, sums))
            yield pd.DataFrame(rows, columns=["visitorid", "factors", "sums"])

    def solve_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"visitorid": batch["visitorid"], "factors": [solve(np.asarray(s)) for s in batch["sums"]]})

    liked = matrix.where(F.col("interaction_value") > 0).select("visitorid", "itemid", "interaction_value")
    liked = liked.join(known.select("visitorid"), "visitorid", "left_anti").join(item_factors.select("itemid", "factors"), "itemid")
    sizes = liked.groupBy("visitorid").agg(F.count(F.lit(1)).alias("n"))
    part = F.pmod(F.xxhash64("itemid"), F.ceil(F.col("n") / block))
    blocks = liked.join(sizes, "visitorid").groupBy("visitorid", "n", part.alias("part")).agg(
        F.collect_list("interaction_value").alias("weights"), F.collect_list("factors").alias("vectors")
    )
    found = materialize(
        blocks.mapInPandas(add_up, "visitorid long, factors array<double>, sums array<double>"), "new-visitor-factors"
    )
    cells = found.where(F.col("sums").isNotNull()).select("visitorid", F.posexplode("sums")).groupBy("visitorid", "pos")
    cells = cells.agg(F.sum("col").alias("total")).groupBy("visitorid")
    sums = cells.agg(F.transform(F.array_sort(F.collect_list(F.struct("pos", "total"))), lambda c: c["total"]).alias("sums"))
    return found.where(F.col("factors").isNotNull()).select("visitorid", "factors").unionByName(
        sums.mapInPandas(solve_all, "visitorid long, factors array<double>")
    )
