"""The search by score histograms against scoring everything, on small made-up rows."""

from __future__ import annotations

import numpy as np
import pytest

from shoprec.llm import histogram_search
from shoprec.llm.histogram_search import largest_products

SCHEMA = "vec_id long, vector array<long>, score string"


def brute_force(rows: dict, asked: list, k: int) -> list[tuple]:
    found = []
    for q in asked:
        best = sorted((-int(np.dot(rows[q], v)), i) for i, v in rows.items() if i != q)[:k]
        found += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    return sorted(found)


def searched(spark, rows: dict, asked: list, k: int) -> list[tuple]:
    table = spark.createDataFrame([(i, [int(x) for x in v], "other") for i, v in rows.items()], SCHEMA)
    return sorted(tuple(r) for r in largest_products(table, table.where(table.vec_id.isin(asked)), k).collect())


@pytest.mark.parametrize("spread", [1, 300, 40_000_000])
def test_equal_to_scoring_everything(spark, monkeypatch, spread):
    """Narrow values give long ties; wide ones take several rounds. Small blocks take several passes."""
    monkeypatch.setattr(histogram_search, "BLOCK_QUERIES", 4)
    monkeypatch.setattr(histogram_search, "CHUNK_ROWS", 16)
    monkeypatch.setattr(histogram_search, "PASS_BYTES", 4 * 8 * 5)
    rng = np.random.default_rng(spread)
    rows = {int(i): rng.integers(-spread, spread, 5, endpoint=True) for i in rng.permutation(400)[:230]}
    rows |= {1000 + i: rows[min(rows)] for i in range(60)}
    asked = sorted(rows)[::20]
    assert searched(spark, rows, asked, 5) == brute_force(rows, asked, 5)


def test_few_candidates_and_odd_rows(spark):
    assert searched(spark, {1: [0, 0], 2: [0, 0], 7: [3, -1]}, [1, 7], 5) == [(1, 1, 2, 0), (1, 2, 7, 0), (7, 1, 1, 0), (7, 2, 2, 0)]
    assert searched(spark, {3: [5]}, [3], 5) == [] == searched(spark, {}, [], 5)
    repeated = spark.createDataFrame([(1, [1], ""), (2, [4], ""), (2, [3], ""), (2, [3], ""), (None, [9], "")], SCHEMA)
    assert [tuple(r) for r in largest_products(repeated, repeated.where("vec_id = 1")).collect()] == [(1, 1, 2, 3)]
    with pytest.raises(ValueError, match="exact"):
        searched(spark, {1: [2**40], 2: [2**40]}, [1], 1)
