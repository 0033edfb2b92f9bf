"""Whitening of embeddings: projections on the principal directions, each with variance 1.

The directions come from the centred rows themselves, never from a product of them, so small
variances keep their digits. Every partition reduces its rows to a triangle by blockwise QR;
triangles are stacked and reduced in turn until one is left, which has as many rows as a vector
has components. Its singular values and vectors are those of all rows (see ``bidiagonal``).
"""

from __future__ import annotations

import decimal
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoprec.llm.bidiagonal import right_singular_vectors
from shoprec.llm.vectors import matrix
from shoprec.session import materialize

#: Triangles that one task, or the driver at the end, reduces at once.
STACKED = 32
#: Rows added to a triangle at once.
BLOCK_ROWS = 4096


@dataclass(frozen=True)
class Whitening:
    """Mean (``sums`` / ``n``), principal directions as columns, their variances, and the variance of all dimensions.

    identity_error is the largest absolute entry of the covariance of the whitened rows less the identity.
    """

    n: int
    sums: list[int]
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    def centred(self, codes: np.ndarray) -> np.ndarray:
        """Rows less the mean. The whole part of the mean goes first, without rounding."""
        whole, rest = self._mean()
        return (codes - whole) - rest / self.n

    def _mean(self) -> tuple[np.ndarray, np.ndarray]:
        parts = [divmod(s, self.n) for s in self.sums]
        return np.array([p[0] for p in parts], dtype=np.int64), np.array([p[1] for p in parts], dtype=np.int64)

    def whiten(self, codes: np.ndarray) -> np.ndarray:
        return self.centred(codes) @ (self.directions / np.sqrt(self.variances))

    def deviations(self, codes: np.ndarray) -> list[int]:
        """Exact sum over dimensions of (n * x - sum)**2 of each row."""
        whole, rest = self._mean()
        near = codes - whole
        widest = max(int(np.abs(near).max(initial=0)), self.n)
        if len(whole) * widest * widest >= 2**63:
            near, rest = near.astype(object), rest.astype(object)
        squares, mixed = (near * near).sum(axis=1), (near * rest).sum(axis=1)
        own = sum(int(r) ** 2 for r in rest)
        return [self.n * self.n * int(a) - 2 * self.n * int(b) + own for a, b in zip(squares, mixed)]


def _triangle(blocks: Iterator[np.ndarray]) -> np.ndarray | None:
    """R of the QR factorisation of all blocks' rows, with as many rows as columns."""
    held = None
    for block in blocks:
        for start in range(0, len(block), BLOCK_ROWS):
            rows = block[start:start + BLOCK_ROWS]
            held = np.linalg.qr(rows if held is None else np.vstack([held, rows]), mode="r")
    if held is None:
        return None
    return np.vstack([held, np.zeros((held.shape[1] - len(held), held.shape[1]))])


def _sums(vectors: DataFrame) -> tuple[int, list[int]]:
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                total = matrix(batch.column(0)).sum(axis=0)
                places = np.arange(len(total), dtype=np.int32)
                yield pa.record_batch([places, np.full(len(total), batch.num_rows), total], ["place", "n", "total"])

    parts = vectors.select("vector").mapInArrow(add, "place int, n long, total long")
    rows = parts.groupBy("place").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).orderBy("place").collect()
    return (rows[0]["n"] if rows else 0), [r["total"] for r in rows]


def _one_triangle(vectors: DataFrame, centre: Whitening) -> np.ndarray:
    """The triangle of all centred rows, merged in a tree of bounded stacks."""
    size = len(centre.sums)

    def reduce_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = None

        def centred() -> Iterator[np.ndarray]:
            nonlocal part
            for batch in batches:
                if batch.num_rows:
                    part = batch.column(0)[:1]
                    yield centre.centred(matrix(batch.column(1)))

        held = _triangle(centred())
        if held is not None:
            yield pa.record_batch([part, pa.array([held.ravel()], pa.list_(pa.float64()))], ["part", "triangle"])

    def merge(stack: pd.DataFrame) -> pd.DataFrame:
        held = _triangle(np.reshape(t, (size, size)) for t in stack["triangle"])
        return pd.DataFrame({"part": [int(stack["part"].min())], "triangle": [held.ravel()]})

    schema = "part int, triangle array<double>"
    triangles = materialize(
        vectors.select(F.spark_partition_id().alias("part"), "vector").mapInArrow(reduce_rows, schema), "triangles"
    )
    while (many := triangles.count()) > STACKED:
        group = F.pmod(F.hash("part"), F.lit(math.ceil(many / STACKED)))
        triangles = materialize(triangles.groupBy(group).applyInPandas(merge, schema), "triangles")
    return _triangle(np.reshape(r["triangle"], (size, size)) for r in triangles.orderBy("part").collect())


def _identity_error(vectors: DataFrame, fitted: Whitening) -> float:
    m = len(fitted.variances)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows and m:
                white = np.hstack([fitted.whiten(matrix(batch.column(0))), np.ones((batch.num_rows, 1))])
                yield pa.record_batch([np.arange((m + 1) ** 2, dtype=np.int32), (white.T @ white).ravel()], ["place", "total"])

    parts = vectors.select("vector").mapInArrow(products, "place int, total double")
    rows = parts.groupBy("place").agg(F.sum("total").alias("total")).orderBy("place").collect()
    if not rows:  # no direction has any variance
        return 0.0
    sums = np.array([r["total"] for r in rows]).reshape(m + 1, m + 1) / fitted.n
    return float(np.abs(sums[:m, :m] - np.outer(sums[m, :m], sums[m, :m]) - np.eye(m)).max())


def fit_whitening(vectors: DataFrame, components: int = 16) -> Whitening | None:
    """Whitening of the distinct rows of ``vectors`` (vector: whole numbers, equally long); None without rows.

    At most ``components`` directions, by falling variance; directions without variance can't be
    whitened and are left out. Copies count once, so that a vector repeated often doesn't pull
    the directions towards itself.
    """
    distinct = materialize(vectors.select("vector").distinct(), "distinct_vectors")
    n, sums = _sums(distinct)
    if not n:
        return None
    centre = Whitening(n, sums, np.empty((len(sums), 0)), np.empty(0), 0.0)
    squares, directions, total = right_singular_vectors(_one_triangle(distinct, centre), components)
    fitted = Whitening(n, sums, directions, squares / n, total / n)
    return replace(fitted, identity_error=_identity_error(distinct, fitted))


def whiten(vectors: DataFrame, fitted: Whitening) -> DataFrame:
    """vec_id, ``whitened`` (one value for each direction) and ``deviation`` of every row.

    deviation is the exact sum over dimensions of (n * x - sum)**2: n**2 times the squared distance from the mean.
    """
    exact = pa.decimal128(38, 0)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                codes = matrix(batch.column(1))
                white = pa.array(list(fitted.whiten(codes)), pa.list_(pa.float64()))
                far = pa.array([decimal.Decimal(x) for x in fitted.deviations(codes)], exact)
                yield pa.record_batch([batch.column(0), white, far], ["vec_id", "whitened", "deviation"])

    return vectors.select("vec_id", "vector").mapInArrow(
        apply, "vec_id long, whitened array<double>, deviation decimal(38,0)"
    )
