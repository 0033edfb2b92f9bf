"""Approximate nearest neighbours by permutations of pivots.

A vector is represented by its nearest pivots in order. Each pivot's inverted file lists the
vectors that have it among theirs, with its rank. Vectors whose ranks differ least from the
query's (footrule distance) are then ranked by exact cosine.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Pivots, sampled by a hash of the id; how many of the nearest represent a vector.
PIVOTS, NEAREST = 256, 128
#: Vectors to a part of the index, queries to a block, and what is ranked exactly of a part: a share, and at least so many.
PART_ROWS, BLOCK_ROWS, RERANKED, LEAST_RERANKED = 8_192, 4_096, 0.15, 256
_NEIGHBOURS = "query_id long, vec_id long, score double"


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id and vector of the rows that can take part; one row, with the least vector, for a repeated id.

    Null ids and vectors, zero vectors, null or non-finite components and vectors of
    another length than most take no part.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    nonzero = F.exists("vector", lambda x: x != 0)
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
    rows = rows.where(F.col("vec_id").isNotNull() & finite & nonzero)
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.where(F.size("vector") == (usual["n"] if usual else 0))
    return rows.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # the squares of tiny or huge values stay finite
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def _nearest_pivots(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :NEAREST]


def _search_part(part: pd.DataFrame, queries: pd.DataFrame, pivots: np.ndarray, k: int) -> pd.DataFrame:
    part = part.sort_values("vec_id")
    ids = part["vec_id"].to_numpy()
    vectors = _unit(np.stack(part["vector"].to_numpy()))
    asked = _unit(np.stack(queries["vector"].to_numpy()))
    order, asked_order = _nearest_pivots(vectors, pivots), _nearest_pivots(asked, pivots)
    width = order.shape[1]
    # Inverted files: entries sorted by pivot, cut where the pivot changes.
    entries = np.argsort(order.ravel(), kind="stable")
    cuts = np.searchsorted(order.ravel()[entries], np.arange(len(pivots) + 1))
    owner, rank = entries // width, entries % width
    many = min(len(ids), max(LEAST_RERANKED, 4 * k, int(RERANKED * len(ids))))
    found = []
    for query_id, vector, wanted in zip(queries["query_id"], asked, asked_order):
        distance = np.full(len(ids), width * width)
        for place, pivot in enumerate(wanted):
            posted = slice(cuts[pivot], cuts[pivot + 1])
            distance[owner[posted]] -= width - np.abs(rank[posted] - place)
        # The place in id order breaks ties, and makes room for none of a run of equal vectors to be lost to chance.
        near = np.argpartition(distance * len(ids) + np.arange(len(ids)), many - 1)[:many]
        near = near[ids[near] != query_id]
        score = (vectors[near] * vector).sum(axis=1)
        best = np.lexsort((ids[near], -score))[:k]
        found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[near[best]], "score": score[best]}))
    return pd.concat(found)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` nearest of ``vectors`` to each of ``queries`` by cosine: query_id, rank, vec_id, score.

    Both have vec_id and embedding. A query's own id is no candidate. Ties go to the smaller
    vec_id. Index parts and query blocks meet in tasks of bounded size; each gives k rows a query.
    """
    rows, asked = usable_vectors(vectors), usable_vectors(queries)
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).collect()
    if not sample:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    pivots = _unit(np.array([r["vector"] for r in sample]))
    parts, blocks = max(1, -(-rows.count() // PART_ROWS)), max(1, -(-asked.count() // BLOCK_ROWS))

    def spread(df: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        dealt = df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n)))
        return dealt.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(m - 1)).cast("array<long>")))

    def search(part: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if part.empty or block.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return _search_part(part, block, pivots, k)

    index = spread(rows, "part", parts, "block", blocks).groupBy("part", "block")
    block = spread(asked, "block", blocks, "part", parts).withColumnRenamed("vec_id", "query_id").groupBy("part", "block")
    found = index.cogroup(block).applyInPandas(search, _NEIGHBOURS)
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
