"""Periodic runs of words: stretches that repeat the same few words at least four times in a row.

In a run with period q every word equals the one q places on, for at least three periods. Any
sequence of words shorter than that overlap therefore occurs again q places on. Sequences of a
length that such an overlap guarantees are looked up in an index, and every two neighbouring
occurrences in a text are a seed on the diagonal of their distance. Seeds extend along the
diagonal; a seed inside what its diagonal has covered already opens no further run.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Least words and least periods of a run.
LEAST_WORDS, LEAST_PERIODS = 6, 4
#: Bytes of text that a task looks through at once; a longer text is looked through alone.
GROUP_BYTES = 4 * 1024 * 1024
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _overlap(period: int) -> int:
    """Words of the shortest run with this period that equal the word one period on."""
    return max(LEAST_WORDS, LEAST_PERIODS * period) - period


def _period_classes() -> Iterator[tuple[int, int, int]]:
    """First and last period of each class, and the length of the seeds that find its runs.

    A seed is at least as long as any two periods of its class together. Then it can't occur
    nearer than one period on, unless the run has a shorter period too (Fine and Wilf). So
    neighbouring occurrences are enough, and their number doesn't exceed the number of words.
    """
    first = 1
    while True:
        last = (_overlap(first) + 1) // 2
        yield first, last, _overlap(first)
        first = last + 1


def periodic_runs(words: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """start, length and period of every run in texts of numbered words, one row for each.

    ``ends`` has for each word where its text ends. Words of different texts have different numbers.
    """
    at, names, length = np.arange(len(words)), words.astype(np.int64), 1
    found = [np.empty((0, 3), dtype=np.int64)]
    longest = int((ends - at).max(initial=0))

    def lengthen(to: int) -> np.ndarray:
        """Names the sequences of ``to`` words by their first and last ``length`` words, and gives where each occurs next."""
        nonlocal at, names, length
        known = np.full(len(words) + 1, -1, dtype=np.int64)
        known[at] = names
        fits = at + to <= ends[at]
        at, names = at[fits], names[fits]
        rest = known[at + to - length]
        at, names = at[rest >= 0], (names * len(known) + rest)[rest >= 0]
        order = np.argsort(names, kind="stable")
        same = np.diff(names[order]) == 0
        following = np.full(len(at), -1, dtype=np.int64)
        following[order[:-1][same]] = at[order[1:][same]]
        names[order] = np.cumsum(np.concatenate([[0], ~same])) if len(order) else names
        # What occurs once starts no longer sequence that occurs twice.
        again = np.zeros(len(at), dtype=bool)
        again[order[:-1][same]] = again[order[1:][same]] = True
        at, names, length = at[again], names[again], to
        return following[again]

    for first, last, seed in _period_classes():
        if LEAST_PERIODS * first > longest or not len(at):
            break
        while 2 * length < seed:
            lengthen(2 * length)
        lag = lengthen(seed) - at
        seeded = (lag >= first) & (lag <= last)
        start, period = at[seeded], lag[seeded]
        along = np.lexsort((start, period))
        start, period = start[along], period[along]
        # The furthest word that the diagonal's last seed has covered, as the place where the next would continue it.
        opens = np.concatenate([[True], (start[1:] > start[:-1] + 1) | (period[1:] != period[:-1])])[:len(start)]
        closes = np.concatenate([opens[1:], [True]])[:len(start)]
        runs = np.stack([start[opens], start[closes] - start[opens] + period[opens] + seed, period[opens]], axis=1)
        found.append(runs[runs[:, 1] >= np.maximum(LEAST_WORDS, LEAST_PERIODS * runs[:, 2])])
    return np.concatenate(found)


def _describe(texts: list[bytes]) -> Iterator[tuple[int, list[dict], bytes]]:
    """Number of words, runs, and what is left without repetitions, of each text."""
    words = [text.split() for text in texts]
    sizes = np.array([len(w) for w in words], dtype=np.int64)
    ends = np.cumsum(sizes)
    flat = list(itertools.chain.from_iterable(words))
    code = {word: i for i, word in enumerate(dict.fromkeys(flat))}
    codes = np.fromiter(map(code.__getitem__, flat), dtype=np.int64, count=len(flat))
    owner = np.repeat(np.arange(len(texts)), sizes)
    runs = periodic_runs(codes + owner * len(code), ends[owner])
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    change = np.zeros(len(flat) + 1, dtype=np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(change)[:-1] == 0
    cuts = np.searchsorted(runs[:, 0], np.concatenate([[0], ends]))
    for i, (own, end) in enumerate(zip(words, ends.tolist())):
        start, mine = end - len(own), runs[cuts[i]:cuts[i + 1]]
        left = own if not len(mine) else list(itertools.compress(own, kept[start:end].tolist()))
        listed = [{"start": s - start, "length": n, "period": q} for s, n, q in mine.tolist()]
        yield len(own), listed, b" ".join(left)


def find_runs(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, runs (start, length and period in words, by start and period) and collapsed of every row.

    Words are separated by ASCII white space. A run is a stretch of at least 6 words and 4 times its
    smallest period that can't be extended with that period. ``collapsed`` has the text's words, joined
    by one space, without those after the first period of any run. A null text counts as empty.
    Repeated rows and ids each keep a row. Columns other than doc_id and text are ignored.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary()).to_pylist()
            group = np.cumsum([len(t) for t in texts]) // GROUP_BYTES
            for rows in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(group)) + 1):
                if len(rows):
                    n_words, runs, left = zip(*_describe([texts[i] for i in rows]))
                    yield pa.record_batch(
                        [batch.column(0)[rows[0]:rows[-1] + 1], pa.array(n_words, pa.int64()), pa.array(runs, _RUNS),
                         pa.array(left, pa.binary()).cast(pa.string())],
                        ["doc_id", "n_words", "runs", "collapsed"],
                    )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(
        find, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    )


def summarise_runs(found: DataFrame) -> DataFrame:
    """One row for each of ``find_runs``: how many runs, the most repetitive one, and digests of all runs and of the rest.

    The most repetitive run has the most periods; ties go to the first start, then the shortest period.
    """
    def order(a, b):
        more, less = a["length"] * b["period"], b["length"] * a["period"]
        first = F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["period"] - b["period"])
        return F.when(more > less, -1).when(more < less, 1).otherwise(F.signum(first).cast("int"))

    line = lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n"))
    best = found.withColumn("best", F.get(F.array_sort("runs", order), F.lit(0)))
    return best.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
