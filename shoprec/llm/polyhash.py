"""Polynomial prefix hashes: any span's hash from two array look-ups.

For codes c and base b, ``sums[i]`` is the sum of ``c[j] * b**j`` for j < i, modulo a prime.
The hash of a span is the difference of two sums, moved back by ``b**-start``, so equal
spans hash alike wherever they stand and in whichever text.
"""

from __future__ import annotations

import functools

import numpy as np

#: Two primes just under 2**31, so products of residues fit 64 bits, and a base for each.
PRIMES = (2_147_483_647, 2_147_483_629)
BASES = (1_103_515_247, 1_566_083_941)


@functools.lru_cache(maxsize=8)
def _powers(which: int, inverse: bool, doublings: int) -> np.ndarray:
    prime = PRIMES[which]
    base = pow(BASES[which], -1, prime) if inverse else BASES[which]
    found = np.ones(1, dtype=np.uint64)
    for _ in range(doublings):
        found = np.concatenate([found, found * np.uint64(pow(base, len(found), prime)) % np.uint64(prime)])
    return found


def powers(which: int, n: int, inverse: bool = False) -> np.ndarray:
    return _powers(which, inverse, max(20, (n - 1).bit_length()))[:n]


class PrefixHashes:
    """Span hashes of one sequence of small integers (bytes or code points)."""

    def __init__(self, codes: np.ndarray, moduli: int = 2):
        self.n = len(codes)
        values = codes.astype(np.uint64) + np.uint64(1)
        self.sums = []
        for which in range(moduli):
            prime = np.uint64(PRIMES[which])
            sums = np.zeros(self.n + 1, dtype=np.uint64)
            np.cumsum(values * powers(which, self.n) % prime, out=sums[1:])
            self.sums.append(sums % prime)

    def spans(self, length: int, which: int = 0) -> np.ndarray:
        """Hashes of all spans of ``length``, by start."""
        sums, prime = self.sums[which], np.uint64(PRIMES[which])
        many = self.n - length + 1
        return (sums[length:] + prime - sums[:many]) * powers(which, many, inverse=True) % prime

    def span(self, start: int, length: int) -> int:
        """One span's hash over all moduli, as one integer."""
        found = 0
        for which, sums in enumerate(self.sums):
            prime = PRIMES[which]
            value = (int(sums[start + length]) - int(sums[start])) % prime
            found = found << 31 | value * pow(BASES[which], -start, prime) % prime
        return found

    def common_extension(self, start: int, other: PrefixHashes, other_start: int) -> int:
        """Length of the longest span equal from both starts on, by binary search over span hashes."""
        low, high = 0, min(self.n - start, other.n - other_start)
        while low < high:
            middle = (low + high + 1) // 2
            if self.span(start, middle) == other.span(other_start, middle):
                low = middle
            else:
                high = middle - 1
        return low
