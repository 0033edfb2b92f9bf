"""Suffix arrays by induced sorting, and permuted longest common prefixes.

Array operations stand in for the linear scans: a bucket's suffixes induce those before
them all at once, in the order in which a scan would meet them. Runs of one character take
a turn for each character of the run.
"""

from __future__ import annotations

import numpy as np


def _smaller_types(text: np.ndarray) -> np.ndarray:
    """True where a suffix is smaller than the next one. The last character is the least and unique."""
    ends = np.concatenate([np.flatnonzero(text[1:] != text[:-1]), [len(text) - 1]])
    smaller = np.concatenate([text[ends[:-1]] < text[ends[:-1] + 1], [True]])
    return np.repeat(smaller, np.diff(ends, prepend=-1))


def _induce(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """All suffixes sorted, from the sorted leftmost-smaller ones."""
    letters = int(text.max()) + 1
    sizes = np.bincount(text, minlength=letters)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    larger_ends = starts + np.bincount(text[~smaller], minlength=letters)
    found = np.empty(len(text), dtype=np.int64)
    found[0] = len(text) - 1
    present = np.flatnonzero(sizes).tolist()

    def place(scanned: np.ndarray, kind: bool, free: np.ndarray, step: int) -> None:
        before = scanned[scanned > 0] - 1
        before = before[smaller[before] == kind]
        if not len(before):
            return
        first = text[before]
        order = np.argsort(first, kind="stable")
        before, first = before[order], first[order]
        counts = np.bincount(first, minlength=letters)
        turn = np.arange(len(before)) - (np.cumsum(counts) - counts)[first]
        found[free[first] + step * turn] = before
        free += step * counts

    free = starts.copy()
    cuts = np.searchsorted(text[leftmost], np.arange(letters + 1))
    for letter in present:
        done = int(starts[letter])
        while done < free[letter]:
            done, scanned = int(free[letter]), found[done:free[letter]]
            place(scanned, False, free, 1)
        place(leftmost[cuts[letter]:cuts[letter + 1]], False, free, 1)
    free = ends - 1
    for letter in reversed(present[1:]):
        done = int(ends[letter]) - 1
        while done > free[letter]:
            done, scanned = int(free[letter]), found[free[letter] + 1:done + 1][::-1]
            place(scanned, True, free, -1)
        place(found[starts[letter]:larger_ends[letter]][::-1], True, free, -1)
    return found


def _names(text: np.ndarray, ordered: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """Names of the leftmost-smaller substrings (up to the next one's start) in text order.

    A name is the place, in order, of the first substring that is equal.
    """
    place = np.searchsorted(leftmost, ordered)
    lengths = np.diff(leftmost, append=len(text))[place] + 1
    differs = lengths[1:] != lengths[:-1]
    open_pairs = np.flatnonzero(~differs)
    at = 0
    while len(open_pairs):
        same = text[ordered[open_pairs] + at] == text[ordered[open_pairs + 1] + at]
        differs[open_pairs[~same]] = True
        at += 1
        open_pairs = open_pairs[same & (lengths[open_pairs] > at)]
    names = np.empty(len(leftmost), dtype=np.int64)
    names[place] = _group_starts(differs)
    return names


def _group_starts(differs: np.ndarray) -> np.ndarray:
    """For each member of an ordered list, where its group starts; differs: whether a member starts one, from the second on."""
    return np.maximum.accumulate(np.where(np.concatenate([[True], differs]), np.arange(len(differs) + 1), 0))


def _sorted_by_names(names: np.ndarray) -> np.ndarray:
    """The order of all suffixes of ``names``: spans of 1, 2, 4, ... names are ranked from their halves.

    Only suffixes that still share a name are sorted again.
    """
    n, span = len(names), 1
    tied = np.flatnonzero(np.bincount(names, minlength=n)[names] > 1)
    while len(tied):
        ahead = tied + span
        following = np.where(ahead < n, names[np.minimum(ahead, n - 1)] + 1, 0)
        both = names[tied] * (n + 1) + following
        order = np.argsort(both)
        tied, both = tied[order], both[order]
        group = names[tied]
        starts = _group_starts(both[1:] != both[:-1])
        named = group + starts - _group_starts(group[1:] != group[:-1])
        names[tied] = named
        tied = tied[np.bincount(starts, minlength=len(starts))[starts] > 1]
        span *= 2
    order = np.empty(n, dtype=np.int64)
    order[names] = np.arange(n)
    return order


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in order. ``text``: small integers, of which the last is the least and unique."""
    if len(text) == 1:
        return np.zeros(1, dtype=np.int64)
    smaller = _smaller_types(text)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    by_letter = leftmost[np.argsort(text[leftmost], kind="stable")]
    is_leftmost = np.zeros(len(text), dtype=bool)
    is_leftmost[leftmost] = True
    induced = _induce(text, smaller, by_letter)
    ordered = induced[is_leftmost[induced]]
    names = _names(text, ordered, leftmost)
    return _induce(text, smaller, leftmost[_sorted_by_names(names)])


def common_prefixes(text: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """For each start, in text order, the length of the prefix shared with the suffix sorted before it.

    Where the characters before both starts agree, the length is one less than at the start
    before; only the others are compared.
    """
    n = len(text)
    before = np.empty(n, dtype=np.int64)
    before[suffixes[1:]] = suffixes[:-1]
    before[suffixes[0]] = -1
    starts = np.arange(n)
    follows = (starts > 0) & (before > 0)
    follows[follows] = text[starts[follows] - 1] == text[before[follows] - 1]
    heads = np.flatnonzero(~follows)
    shared = np.zeros(n, dtype=np.int64)
    active = heads[before[heads] >= 0]
    at = 0
    while len(active):
        a, b = active + at, before[active] + at
        inside = np.maximum(a, b) < n
        active = active[inside][text[a[inside]] == text[b[inside]]]
        at += 1
        shared[active] = at
    head = np.maximum.accumulate(np.where(follows, 0, starts))
    return np.maximum(shared[head] - (starts - head), 0)
