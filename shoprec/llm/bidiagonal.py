"""Singular values and right singular vectors of a small square matrix.

Householder reflections bring the matrix to upper bidiagonal form. The differential
quotient-difference algorithm with shifts (dqds; Fernando and Parlett, 1994) then finds every
singular value to high relative accuracy, and a twisted factorisation for each wanted value
gives its vector (Dhillon and Parlett, 2004). The matrix has one row and column for each
dimension of the vectors it sums up, so this part doesn't grow with their number.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps
#: Values closer than this, relative to the larger, share a cluster whose vectors are made orthogonal.
CLUSTER_GAP = 1e-6
#: Solves for a vector of a cluster, each followed by orthogonalisation.
CLUSTER_SOLVES = 4


def _reflector(x: np.ndarray) -> np.ndarray:
    """Unit vector v for which x - 2 v (v.x) has zeros below its first entry; zeros if x has them already."""
    v = x.astype(float)
    if not v[1:].any():
        return np.zeros_like(v)
    v[0] += np.copysign(np.linalg.norm(v), v[0])
    return v / np.linalg.norm(v)


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """diagonal, entries above it, and V, for which matrix @ V equals an orthogonal matrix times the bidiagonal one."""
    a, n = np.array(matrix, dtype=float), len(matrix)
    right = np.eye(n)
    for k in range(n):
        v = _reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        if k < n - 2:
            v = _reflector(a[k, k + 1:])
            a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ v, v)
            right[:, k + 1:] -= 2 * np.outer(right[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def _transform(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]]:
    """One dqds step: the new q and e, and the intermediate d. Stops early at a negative d, which a smaller shift avoids."""
    d, new_q, new_e, seen = q[0] - shift, [], [], []
    for i, off in enumerate(e):
        seen.append(d)
        if d < 0:
            return new_q, new_e, seen
        total = d + off
        ratio = q[i + 1] / total if total > 0 else 0.0
        new_q.append(total)
        new_e.append(off * ratio)
        d = d * ratio - shift if total > 0 else q[i + 1] - shift
    return [*new_q, d], new_e, [*seen, d]


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squares of the singular values of an upper bidiagonal matrix, largest first."""
    found: list[float] = []
    parts = [((diagonal**2).tolist(), (above**2).tolist(), 0.0)]
    while parts:
        q, e, moved = parts.pop()
        while len(q) > 1 and max(q) + max(e) > EPS * moved:
            cut = next((i for i in range(len(e) - 1, -1, -1) if e[i] <= (8 * EPS) ** 2 * (moved + min(q[i], q[i + 1]))), None)
            if cut is not None:
                parts.append((q[:cut + 1], e[:cut], moved))
                q, e = q[cut + 1:], e[cut + 1:]
                continue
            # The smaller eigenvalue of the last two rows is a near guess, mostly a little high.
            mean, product = (q[-2] + e[-1] + q[-1]) / 2, q[-2] * q[-1]
            guess = product / (mean + np.sqrt(max(mean * mean - product, 0.0))) if mean > 0 else 0.0
            new_q, new_e, d = _transform(q, e, guess)
            if len(d) == len(q) and d[-1] < 0:  # only the last is negative: it says by how much the guess was high
                guess = (guess + d[-1]) * (1 - 4 * EPS)
                new_q, new_e, d = _transform(q, e, max(guess, 0.0))
            if d[-1] < 0:
                # The entries d of an unshifted step sum up to a shift that is never too high.
                safe = _transform(q, e, 0.0)[2]
                guess = (1 - 1e-12) / sum(1 / x for x in safe) if min(safe) > 0 else 0.0
                new_q, new_e, d = _transform(q, e, guess)
                if d[-1] < 0:
                    guess = 0.0
                    new_q, new_e, d = _transform(q, e, 0.0)
            q, e, moved = new_q, new_e, moved + max(guess, 0.0)
        found += [moved + x for x in q]
    return np.sort(found)[::-1]


def _twisted_solver(q: np.ndarray, ratio: np.ndarray, value: float):
    """Solves (B'B - value I) z = right side by a factorisation from both ends that meets where its pivot is least.

    ``q`` and ``ratio`` are the squared diagonal of B and its entries above the diagonal over the diagonal.
    """
    n, tiny = len(q), EPS**2
    held = lambda x: x if abs(x) > tiny else -tiny
    down, low, s = np.empty(n), np.empty(n - 1), np.empty(n)
    s[0] = -value
    for i in range(n - 1):
        down[i] = held(s[i] + q[i])
        low[i] = q[i] * ratio[i] / down[i]
        s[i + 1] = low[i] * ratio[i] * s[i] - value
    up, high, p = np.empty(n), np.empty(n - 1), np.empty(n)
    p[-1] = q[-1] - value
    for i in range(n - 2, -1, -1):
        up[i + 1] = held(q[i] * ratio[i] ** 2 + p[i + 1])
        high[i] = q[i] * ratio[i] / up[i + 1]
        p[i] = p[i + 1] * q[i] / up[i + 1] - value
    meeting = s + p + value
    twist = int(np.argmin(np.abs(meeting)))

    def back(y: np.ndarray) -> np.ndarray:
        for i in range(twist - 1, -1, -1):
            y[i] -= low[i] * y[i + 1]
        for i in range(twist, n - 1):
            y[i + 1] -= high[i] * y[i]
        return y

    def solve(right: np.ndarray | None = None) -> np.ndarray:
        """The vector for the right side, or without one for the unit vector of the twist; of length 1."""
        y = np.zeros(n)
        if right is None:
            y[twist] = 1.0
        else:
            y = right.copy()
            for i in range(twist):
                y[i + 1] -= low[i] * y[i]
            for i in range(n - 2, twist - 1, -1):
                y[i] -= high[i] * y[i + 1]
            y[:twist] /= down[:twist]
            y[twist + 1:] /= up[twist + 1:]
            y[twist] /= held(meeting[twist])
        z = back(y)
        z /= np.abs(z).max()
        return z / np.linalg.norm(z)

    return solve


def right_singular_vectors(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, float]:
    """Squares of the largest singular values, their right vectors as columns, and the sum of all squares.

    At most ``most`` of them, and none that rounding could have made from zero. Vectors of
    equal values are any orthonormal basis of their space; signs are arbitrary.
    """
    n, largest = len(matrix), np.abs(matrix).max(initial=0.0)
    if not largest > 0:
        return np.empty(0), np.empty((n, 0)), 0.0
    diagonal, above, right = bidiagonalise(matrix / largest)
    squares = squared_singular_values(diagonal, above)
    unit = squares[0]
    kept = squares[squares > (4 * n * EPS) ** 2 * unit][:most]
    # A zero on the diagonal would end the chain of ratios; so small a value in its place changes no kept result.
    q = np.maximum(np.abs(diagonal), EPS**1.5 * np.sqrt(unit)) ** 2 / unit
    ratio = above / np.sqrt(q[:-1] * unit) * np.where(diagonal[:-1] < 0, -1, 1)
    vectors, noise = np.zeros((n, len(kept))), np.random.default_rng(0)
    for j, value in enumerate(kept / unit):
        solve = _twisted_solver(q, ratio, value)
        z = solve()
        near = vectors[:, [i for i in range(j) if kept[i] / unit - value <= CLUSTER_GAP * kept[i] / unit]]
        if near.shape[1]:
            z = noise.standard_normal(n)
            for _ in range(CLUSTER_SOLVES):
                for _ in range(2):
                    z -= near @ (near.T @ z)
                z = solve(z / np.linalg.norm(z))
            for _ in range(2):
                z -= near @ (near.T @ z)
            z /= np.linalg.norm(z)
        vectors[:, j] = z
    return kept * largest**2, right @ vectors, float(squares.sum()) * largest**2
