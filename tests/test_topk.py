"""Exact top-k scoring against scoring everything, on invented vectors of very different lengths."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoprec.functions import topk

RNG = np.random.default_rng(9)


def made_up_targets(n: int = 300) -> dict[int, np.ndarray]:
    """Lengths fall steeply; every tenth vector repeats another, so scores tie."""
    found = {i: RNG.standard_normal(6) * 0.97**i for i in range(n)}
    return found | {i + 1000: found[i] for i in range(0, n, 10)}


def brute_force(queries: dict, targets: dict, k: dict, cosine: bool) -> list[tuple]:
    out = []
    for q, vector in queries.items():
        scores = {t: float(v @ vector) for t, v in targets.items()}
        if cosine:
            scores = {t: s / np.linalg.norm(vector) / np.linalg.norm(targets[t]) for t, s in scores.items()}
        # Equal vectors may differ in the last digits.
        order = sorted(scores, key=lambda t: (not (cosine and t == q), -round(scores[t], 12), t))[:k[q]]
        out += [(q, rank, t) for rank, t in enumerate(order, 1)]
    return sorted(out)


@pytest.mark.parametrize("cosine", [False, True])
@pytest.mark.parametrize("broadcast_bytes", [topk.DEFAULT_BROADCAST_BYTES, 16 * 6 * 8 * 3])
def test_equal_to_scoring_everything(spark, cosine, broadcast_bytes):
    targets = made_up_targets()
    queries = {i: targets[i] for i in range(0, 300, 7)} if cosine else {i: RNG.standard_normal(6) for i in range(50)}
    k = {q: q % 9 if q != 14 else 400 for q in queries}
    table = lambda rows: spark.createDataFrame([(i, v.tolist()) for i, v in rows.items()], "id long, vec array<double>")
    wanted = F.when(F.col("id") == 14, 400).otherwise(F.col("id") % 9)
    got = topk.block_top_k(table(queries), table(targets), wanted, cosine=cosine, block_rows=16, broadcast_bytes=broadcast_bytes)
    assert sorted((r["qid"], r["rank"], r["tid"]) for r in got.collect()) == brute_force(queries, targets, k, cosine)


def test_blocks_of_short_vectors_are_skipped():
    targets = made_up_targets()
    ids = np.array(sorted(targets, key=lambda t: -np.linalg.norm(targets[t])))
    queries, k = RNG.standard_normal((20, 6)), np.full(20, 5)
    best = topk.BestTargets(np.arange(20), queries, k, [([], [])] * 20, cosine=False)
    blocks = np.split(ids, range(10, len(ids), 10))
    for met, block in enumerate(blocks):
        vectors = np.stack([targets[t] for t in block])
        if not best.add(np.linalg.norm(vectors[0]), block, vectors):
            break
    assert met < len(blocks) / 2 and best.scored < 20 * met
    found = sorted((q, rank, int(t)) for q, (tids, _) in enumerate(best.found()) for rank, t in enumerate(tids, 1))
    assert found == brute_force(dict(enumerate(queries)), targets, dict.fromkeys(range(20), 5), False)


def test_blocks_in_other_directions_are_skipped():
    middles = np.eye(8) * 5
    targets = [RNG.standard_normal((40, 8)) * 0.1 + middle for middle in middles]
    blocks = [topk.Block(np.linalg.norm(v, axis=1).max(), np.arange(40) + 40 * i, v, False) for i, v in enumerate(targets)]
    queries = middles.repeat(4, axis=0) + RNG.standard_normal((32, 8)) * 0.1
    best = topk.BestTargets(np.arange(32), queries, np.full(32, 5), [([], [])] * 32, cosine=False)
    best.meet(blocks)
    assert best.scored <= 32 * 3
    found = sorted((q, rank, int(t)) for q, (tids, _) in enumerate(best.found()) for rank, t in enumerate(tids, 1))
    assert found == brute_force(dict(enumerate(queries)), dict(enumerate(np.concatenate(targets))), dict.fromkeys(range(32), 5), False)


def test_single_precision_vectors_and_many_equal_scores(spark):
    vectors = RNG.standard_normal((20, 6)).astype(np.float32).astype(float)
    targets = {i: vectors[i % 20] for i in range(400)}
    table = lambda rows: spark.createDataFrame([(i, v.tolist()) for i, v in rows.items()], "id long, vec array<float>")
    queries = {i: targets[i] for i in range(10)}
    got = topk.block_top_k(table(queries), table(targets), 7, block_rows=64)
    assert sorted((r["qid"], r["rank"], r["tid"]) for r in got.collect()) == brute_force(queries, targets, dict.fromkeys(queries, 7), False)


def test_no_queries_and_no_targets(spark):
    some = spark.createDataFrame([(1, [1.0, 2.0])], "id long, vec array<double>")
    assert topk.block_top_k(some, some.where("false"), 3).count() == 0
    assert topk.block_top_k(some.where("false"), some, 3).count() == 0
    assert topk.block_top_k(some, some, 0).count() == 0


def test_scores_below_zero(spark):
    """Targets that all point away from the queries: the best scores are negative, and lengths differ widely."""
    targets = {i: -np.abs(RNG.standard_normal(6)) * 1.2 ** (i % 50) for i in range(300)}
    queries = {i: np.abs(RNG.standard_normal(6)) for i in range(20)}
    table = lambda rows: spark.createDataFrame([(i, v.tolist()) for i, v in rows.items()], "id long, vec array<double>")
    got = topk.block_top_k(table(queries), table(targets), 5, block_rows=16)
    assert sorted((r["qid"], r["rank"], r["tid"]) for r in got.collect()) == brute_force(queries, targets, dict.fromkeys(queries, 5), False)
