"""Embedding rows as whole-number vectors, and their Arrow batches as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Codes beyond this are not exact as doubles.
LARGEST_CODE = 2.0**52


def fixed_point(vectors: DataFrame, steps: int, origin: int = 0) -> DataFrame:
    """vec_id and vector: every component as the whole number ``floor(steps * component) + origin``.

    Null vectors, vectors with null or non-finite components or with codes beyond 2**52,
    and vectors of another length than most are left out. Repeated rows stay. Columns other
    than vec_id and embedding are ignored.
    """
    def usable(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x * steps) < LARGEST_CODE - abs(origin))

    values = F.col("embedding").cast("array<double>")
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), values.alias("vector"))
    rows = rows.where(F.forall("vector", usable))
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    codes = F.transform("vector", lambda x: F.floor(x * steps).cast("long") + F.lit(origin).cast("long"))
    return rows.where(F.size("vector") == (usual["n"] if usual else 0)).select("vec_id", codes.alias("vector"))


def matrix(column: pa.Array) -> np.ndarray:
    """A batch's column of equally long lists as one row for each list."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1) if len(column) else values.reshape(0, 0)
