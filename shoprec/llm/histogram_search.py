"""Exact search for the largest inner products, by histograms of all scores.

Every query is scored against every candidate, but scores are never rows. Tasks count them in
bins; the bins' sums over the cluster show in which bin a query's k-th best score lies, and the
next pass divides that bin. When bins are one wide, the k-th score is known exactly, and a last
pass keeps only what reaches it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoprec.llm.vectors import matrix
from shoprec.session import materialize, run_folder

#: Bins of a histogram; a power of two, so that dividing by a bin's width is exact.
BINS = 1024
#: Candidates to a chunk, queries to a block, and bytes of queries that a pass sends to all executors.
CHUNK_ROWS, BLOCK_QUERIES, PASS_BYTES = 2048, 1024, 32 * 1024 * 1024


def _chunks(candidates: DataFrame, first: int, last: int) -> DataFrame:
    """Candidates packed into matrices, each to meet the query blocks from ``first`` to ``last``."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, vectors = batch.column(0).to_numpy(), matrix(batch.column(1)).astype(float)
            for start in range(0, len(ids), CHUNK_ROWS):
                part = slice(start, start + CHUNK_ROWS)
                yield pa.record_batch(
                    [pa.array([ids[part].tobytes()], pa.binary()), pa.array([vectors[part].tobytes()], pa.binary())],
                    ["chunk_ids", "chunk"],
                )

    packed = candidates.select("vec_id", "vector").mapInArrow(pack, "chunk_ids binary, chunk binary")
    return packed.withColumn("block", F.explode(F.sequence(F.lit(first), F.lit(last))))


def _scored(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """For each chunk and block: the block, query ids, their low ends and places left, candidate ids, and scores.

    A query's score with its own row is minus infinity.
    """
    for batch in batches:
        for block, chunk_ids, chunk, asked in zip(*(batch.column(c) for c in ("block", "chunk_ids", "chunk", "asked"))):
            queries, vectors, low, left = asked.values.flatten()
            queries, ids = queries.to_numpy(), np.frombuffer(chunk_ids.as_buffer(), dtype=np.int64)
            rows = np.frombuffer(chunk.as_buffer(), dtype=float).reshape(len(ids), -1)
            scores = matrix(vectors).astype(float) @ rows.T
            _, own, same = np.intersect1d(queries, ids, assume_unique=True, return_indices=True)
            scores[own, same] = -np.inf
            yield block.as_py(), queries, low.to_numpy(), left.to_numpy(), ids, scores


def _count(width: float):
    """Counts scores in bins ``width`` wide from each query's low end; from the best down, as far as its k-th can lie."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {}
        for block, queries, low, left, _, scores in _scored(batches):
            bins = np.floor((scores - low[:, None]) / width)
            inside = (bins >= 0) & (bins < BINS)
            at = (bins + np.arange(len(queries))[:, None] * BINS)[inside].astype(np.int64)
            counts = np.bincount(at, minlength=len(queries) * BINS).reshape(len(queries), BINS)
            # Every chunk meets the same block, whose queries come in the order of the first.
            own = held.setdefault(block, [queries, left, 0])
            own[2] = own[2] + counts
        for queries, left, counts in held.values():
            above = np.cumsum(counts[:, ::-1], axis=1)[:, ::-1] - counts
            query, bin_ = np.nonzero((counts > 0) & (above < left[:, None]))
            yield pa.record_batch([queries[query], bin_, counts[query, bin_]], ["query_id", "bin", "many"])

    return run


def _reach(k: int):
    """Scores that reach the query's k-th best; of a chunk at most ``k`` for each query, ties to smaller ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, queries, low, _, ids, scores in _scored(batches):
            query, place = np.nonzero(scores >= low[:, None])
            found = scores[query, place]
            order = np.lexsort((ids[place], -found, query))
            query, place, found = query[order], place[order], found[order]
            kept = np.arange(len(query)) - np.searchsorted(query, query) < k
            yield pa.record_batch(
                [queries[query[kept]], ids[place[kept]], found[kept].astype(np.int64)], ["query_id", "vec_id", "score"]
            )

    return run


def _narrowed(bounds: DataFrame, counts: DataFrame, width: float) -> DataFrame:
    """The bin in which each query's k-th best score lies, and the score's place in it from the best."""
    best_first = Window.partitionBy("query_id").orderBy(F.desc("bin"))
    total = F.sum("many").over(Window.partitionBy("query_id"))
    summed = counts.groupBy("query_id", "bin").agg(F.sum("many").alias("many")).select(
        "query_id", "bin", "many", F.sum("many").over(best_first).alias("reached"), total.alias("total")
    )
    placed = summed.join(bounds, "query_id").withColumn("left", F.least("left", "total"))  # fewer candidates than k: all
    hit = placed.where((F.col("reached") >= F.col("left")) & (F.col("reached") - F.col("many") < F.col("left")))
    return hit.select(
        "query_id", (F.col("low") + F.col("bin") * width).alias("low"),
        (F.col("left") - F.col("reached") + F.col("many")).alias("left"),
    )


def largest_products(candidates: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` candidates with the largest inner product with each query: query_id, rank, vec_id, score.

    Both have vec_id and vector, equally long arrays of whole numbers whose products add up to less
    than 2**53. A query's own id is no candidate; with fewer candidates than ``k`` all are returned.
    Ties go to the smaller vec_id. Of rows with one id, the least vector counts; null ids take no part.

    The candidates are read where they lie. A pass takes as many queries as fit ``PASS_BYTES``,
    which bounds what is broadcast; further queries follow in further passes.
    """
    spark = candidates.sparkSession
    one_each = lambda df: df.where("vec_id is not null").groupBy("vec_id").agg(F.min("vector").alias("vector"))
    rows = materialize(one_each(candidates), "candidates")
    asked = one_each(queries)
    norm = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    longest = rows.agg(F.max(norm).alias("norm"), F.max(F.size("vector")).alias("size")).first()
    many, largest = asked.agg(F.count("*"), F.max(norm)).first()
    result = "query_id long, rank int, vec_id long, score long"
    if longest["norm"] is None or not many:
        return spark.createDataFrame([], result)
    limit = math.floor(math.sqrt(longest["norm"]) * math.sqrt(largest) * (1 + 1e-9)) + 1
    if limit >= 2**53:
        raise ValueError("inner products of these vectors aren't exact as doubles: use fewer steps a unit")
    rounds = 1
    while BINS**rounds <= 2 * limit:
        rounds += 1
    blocks = math.ceil(many / BLOCK_QUERIES)
    asked = materialize(asked.select(
        F.col("vec_id").alias("query_id"), "vector", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block")
    ), "queries")
    at_once = max(1, PASS_BYTES // (BLOCK_QUERIES * 8 * max(1, longest["size"])))
    path = run_folder(spark, "largest_products")
    for first in range(0, blocks, at_once):
        last = min(first + at_once, blocks) - 1
        now, chunks = asked.where(F.col("block").between(first, last)), _chunks(rows, first, last)

        def scored(bounds: DataFrame, function, schema: str) -> DataFrame:
            each = now.join(bounds, "query_id").groupBy("block").agg(
                F.sort_array(F.collect_list(F.struct("query_id", "vector", "low", "left"))).alias("asked")
            )
            return chunks.join(F.broadcast(each), "block").mapInArrow(function, schema)

        bounds = now.select("query_id", F.lit(-float(limit)).alias("low"), F.lit(k).cast("long").alias("left"))
        for step in range(rounds - 1, -1, -1):
            width = float(BINS**step)
            counts = scored(bounds, _count(width), "query_id long, bin long, many long")
            bounds = materialize(_narrowed(bounds, counts, width), "bounds")
        found = scored(bounds, _reach(k), "query_id long, vec_id long, score long")
        best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).write.mode("append").parquet(path)
    return spark.read.schema(result).parquet(path)
