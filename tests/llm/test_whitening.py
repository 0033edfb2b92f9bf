"""Whitening against dense linear algebra on small made-up rows with odd ones among them."""

from __future__ import annotations

import numpy as np
import pytest

from shoprec.llm import bidiagonal, vectors, whitening

SCHEMA = "vec_id long, embedding array<double>, vector string"
RNG = np.random.default_rng(4)


def embeddings(spark, rows):
    return spark.createDataFrame([(i, None if r is None else [*map(float, r)], "other") for i, r in enumerate(rows)], SCHEMA)


@pytest.mark.parametrize("name", ["random", "equal", "pairs", "constant", "few_rows", "graded"])
def test_singular_vectors_of_a_triangle(name):
    turn = np.linalg.qr(RNG.standard_normal((40, 40)))[0]
    rows = RNG.standard_normal((90, 40))
    rows = {
        "random": rows, "equal": turn, "pairs": np.repeat(np.arange(20.0, 0, -1), 2)[:, None] * turn,
        "constant": rows * (np.arange(40) % 7 > 0), "few_rows": rows[:6], "graded": np.vstack([turn * 1e-3, rows * 1e3]),
    }[name]
    square = np.linalg.qr(np.vstack([rows, np.zeros((40, 40))]), mode="r")
    squares, found, total = bidiagonal.right_singular_vectors(square, 16)
    want = np.linalg.svd(square, compute_uv=False)
    assert len(squares) == (6 if name == "few_rows" else 16)
    assert np.allclose(np.sqrt(squares), want[:len(squares)], rtol=1e-13) and np.isclose(total, (want**2).sum(), rtol=1e-13)
    assert np.abs(found.T @ found - np.eye(len(squares))).max() < 1e-11
    assert np.abs(square.T @ (square @ found) - found * squares).max() < 1e-12 * want[0] ** 2


def test_whitened_rows_equal_dense_algebra(spark):
    made = list(RNG.standard_normal((300, 12)) @ RNG.standard_normal((12, 12)))
    odd = [None, [1.0] * 11, [float("nan")] * 12, [float("inf")] + [0.0] * 11, [1e300] * 12, []]
    codes = vectors.fixed_point(embeddings(spark, made + [made[0]] * 50 + odd), steps=64, origin=1_000_000)
    fitted = whitening.fit_whitening(codes, components=5)
    x = np.floor(64 * np.array(made)).astype(np.int64) + 1_000_000
    centred = x - x.mean(axis=0)
    variances, directions = np.linalg.eigh(centred.T @ centred / len(x))
    variances, directions = variances[::-1][:5], directions[:, ::-1][:, :5]
    assert fitted.n == 300 and fitted.sums == x.sum(axis=0).tolist() and fitted.identity_error < 1e-10
    assert np.allclose(fitted.variances, variances, rtol=1e-9)
    got = {r["vec_id"]: r for r in whitening.whiten(codes, fitted).collect()}
    assert sorted(got) == list(range(350))
    want = centred @ directions / np.sqrt(variances)
    assert all(np.allclose(np.abs(got[i]["whitened"]), np.abs(want[i]), atol=1e-8) for i in range(300))
    assert all(int(got[i]["deviation"]) == sum(int(d) ** 2 for d in 300 * x[i] - x.sum(axis=0)) for i in range(300))
    assert got[349]["whitened"] == got[0]["whitened"]


def test_triangles_merge_in_a_tree(spark, monkeypatch):
    monkeypatch.setattr(whitening, "STACKED", 2)
    codes = vectors.fixed_point(embeddings(spark, RNG.standard_normal((200, 6))).repartition(9), steps=1000)
    assert whitening.fit_whitening(codes, components=6).identity_error < 1e-10


def test_rows_without_variance(spark):
    assert whitening.fit_whitening(vectors.fixed_point(embeddings(spark, []), steps=64)) is None
    same = vectors.fixed_point(embeddings(spark, [[1, 2]] * 3), steps=64)
    fitted = whitening.fit_whitening(same)
    assert (fitted.n, len(fitted.variances), fitted.identity_error) == (1, 0, 0.0)
    assert [list(r["whitened"]) for r in whitening.whiten(same, fitted).collect()] == [[], [], []]
