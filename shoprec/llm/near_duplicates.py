"""Near-duplicate documents: Jaccard similarity of five-word shingles, with Bayesian pruning.

Texts of equal words form one class of copies, which takes part once. Classes that agree in
a band of MinHash values meet in a bucket. There their values are compared a few at a
time; a pair is dropped once the chance that it reaches the threshold, given the matches so
far, is below the tolerance. What is left is verified on the full shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoprec.llm.components import connected_components
from shoprec.llm.polyhash import PRIMES, PrefixHashes, powers
from shoprec.session import materialize

WORDS, THRESHOLD = 5, 0.8
#: A pair at the threshold misses all bands with a chance of 3 in a million.
BANDS, ROWS = 24, 4
#: MinHash values compared at a time, and the chance below which a pair is dropped.
STEP, TOLERANCE = 16, 1e-7
#: Members of a bucket that meet in one group. Larger buckets are split, and every two of their blocks meet.
BLOCK = 512
#: Rows that a task holds: with MinHash values only, and with texts.
VALUE_ROWS, TEXT_ROWS = 20_000, 4_000

_RANDOM = np.random.default_rng(20_240_229)
_FACTORS = _RANDOM.integers(1, 2**63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_OFFSETS = _RANDOM.integers(0, 2**63, BANDS * ROWS, dtype=np.uint64)


def _least_matches(threshold: float) -> list[int]:
    """By number of steps: the fewest matches with which a pair stays.

    With every similarity equally likely beforehand, m matches among n values leave the
    threshold t a chance that equals that of at most m successes in n + 1 trials of chance t.
    """
    found = []
    for n in range(STEP, BANDS * ROWS + 1, STEP):
        chance, m = 0.0, -1
        while chance < TOLERANCE:
            m += 1
            chance += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        found.append(m)
    return found


def normal_words(text: str) -> str:
    return " ".join(text.lower().split())


def shingles(words: str) -> np.ndarray:
    """Sorted distinct hashes of all runs of five words; of the whole text, if it has fewer; none without words."""
    if not words:
        return np.empty(0, dtype=np.uint64)
    codes = np.frombuffer(words.encode("utf-32-le"), dtype="<u4")
    spaces = np.flatnonzero(codes == 32)
    starts, ends = np.concatenate([[0], spaces + 1]), np.concatenate([spaces, [len(codes)]])
    run = min(WORDS, len(starts))
    starts, ends = starts[:len(starts) - run + 1], ends[run - 1:]
    hashes, found = PrefixHashes(codes), np.uint64(0)
    for which, sums in enumerate(hashes.sums):
        prime = np.uint64(PRIMES[which])
        moved = (sums[ends] + prime - sums[starts]) % prime * powers(which, hashes.n, inverse=True)[starts] % prime
        found = found << np.uint64(31) | moved
    return np.unique(found)


def minhash(hashes: np.ndarray) -> np.ndarray:
    least = np.full(BANDS * ROWS, 2**64 - 1, dtype=np.uint64)
    for at in range(0, len(hashes), 4096):
        mixed = hashes[at:at + 4096][None, :] * _FACTORS[:, None] + _OFFSETS[:, None]
        np.minimum(least, mixed.min(axis=1), out=least)
    return (least >> np.uint64(32)).astype("<u4")


def _describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text in batch["text"]:
            words = normal_words(text)
            values = minhash(shingles(words)) if words else None
            buckets = None
            if words:
                bands = np.ascontiguousarray(values).view("<u8").reshape(BANDS, ROWS // 2)
                mixed = (bands[:, 0] * _FACTORS[:BANDS] + bands[:, 1]) * _FACTORS[BANDS:2 * BANDS]
                buckets = (mixed ^ mixed >> np.uint64(29)).view(np.int64)
            rows.append((hashlib.md5(words.encode()).digest(), values.tobytes() if words else None, buckets))
        made = pd.DataFrame(rows, columns=["copy", "values", "buckets"])
        yield pd.concat([batch[["doc_id", "version"]].astype({"doc_id": "Int64"}).reset_index(drop=True), made], axis=1)


def _linked(values: np.ndarray, block: np.ndarray, band: int, least: list[int]) -> Iterator[tuple[int, np.ndarray]]:
    """Each member with the later members that may be near it and first meet it in this band."""
    apart = block[0] != block[-1]
    for i in range(len(values) - 1):
        others = np.arange(i + 1, len(values))
        if apart:  # pairs inside a block meet where it is alone
            others = others[block[others] != block[i]]
        matches = np.zeros(len(others), dtype=np.int64)
        for step, needed in enumerate(least):
            part = slice(step * STEP, (step + 1) * STEP)
            matches = matches + (values[others, part] == values[i, part]).sum(axis=1)
            stay = matches >= needed
            others, matches = others[stay], matches[stay]
            if not len(others):
                break
        if len(others) and band:
            earlier = (values[others, :band * ROWS] == values[i, :band * ROWS]).reshape(len(others), band, ROWS)
            others = others[~earlier.all(axis=2).any(axis=1)]
        if len(others):
            yield i, others


def _groups(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
    rows = rows.sort_values(["bucket", "band", "low", "high", "block", "copy"], ignore_index=True)
    keys = rows[["bucket", "band", "low", "high"]].to_numpy()
    cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
    for start, end in zip([0, *cuts], [*cuts, len(rows)]):
        if end - start > 1:
            yield rows.iloc[start:end]


def _values(group: pd.DataFrame) -> np.ndarray:
    return np.frombuffer(b"".join(group["values"]), dtype="<u4").reshape(len(group), -1)


def near_duplicates(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row for each document: doc_id, copy_id, class_id and n_links.

    copy_id is the least doc_id with the same words (lower case, any white space between
    them). n_links counts the other texts, copies taken as one, whose similarity is at least
    ``threshold``. class_id is the least doc_id that a chain of such links reaches. A text of
    fewer than five words is one shingle. Texts without words (null, empty) are copies of each other
    and have no links. Rows with a null id belong to classes like any other, but never name them.
    """
    least = _least_matches(threshold)
    texts = docs.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("version"), F.coalesce("text", F.lit("")).alias("text")
    )
    schema = "doc_id long, version long, copy binary, values binary, buckets array<long>"
    described = materialize(texts.mapInPandas(_describe, schema), "minhash")
    copies = materialize(
        described.groupBy("copy").agg(
            F.min("doc_id").alias("copy_id"),
            F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "version")).alias("at"),
            F.first("values").alias("values"), F.first("buckets").alias("buckets"),
        ),
        "copies",
    )
    met = copies.select("copy", F.posexplode("buckets").alias("band", "bucket"))
    shared = met.groupBy("bucket", "band").count().where("count > 1")
    blocks = F.ceil(F.col("count") / BLOCK).cast("int")
    members = met.join(shared, ["bucket", "band"]).withColumn("blocks", blocks)
    members = members.withColumn("block", F.pmod(F.hash("copy"), "blocks")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    grouped = materialize(
        members.select(
            "copy", "bucket", "band", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
        ),
        "bucket-members",
    )
    key = ["copy", "bucket", "band", "block", "low", "high"]

    def dealt(rows: DataFrame, size: int) -> DataFrame:
        """Whole groups, many to a task."""
        parts = max(1, -(-grouped.count() // size))
        return rows.withColumn("part", F.pmod(F.xxhash64("bucket", "band", "low", "high"), F.lit(parts))).groupBy("part")

    def prune(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for group in _groups(rows):
            near = np.zeros(len(group), dtype=bool)
            for i, others in _linked(_values(group), group["block"].to_numpy(), group["band"].iat[0], least):
                near[i] = near[others] = True
            if near.any():
                found.append(group.loc[near, key])
        return pd.concat(found) if found else rows.iloc[:0][key]

    def verify(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        sets: dict[bytes, np.ndarray] = {}
        for group in _groups(rows):
            names = group["copy"].tolist()
            for name, text in zip(names, group["text"]):
                if name not in sets:
                    sets[name] = shingles(normal_words(text))
            links, root = [0] * len(names), list(range(len(names)))

            def top(i: int) -> int:
                while root[i] != i:
                    root[i] = i = root[root[i]]
                return i

            for i, others in _linked(_values(group), group["block"].to_numpy(), group["band"].iat[0], least):
                own = sets[names[i]]
                for j in others.tolist():
                    both = len(np.intersect1d(own, sets[names[j]], assume_unique=True))
                    if both >= threshold * (len(own) + len(sets[names[j]]) - both):
                        links[i] += 1
                        links[j] += 1
                        root[top(i)] = top(j)
            found += [(name, names[top(i)], links[i]) for i, name in enumerate(names) if links[i]]
        return pd.DataFrame(found, columns=["a", "b", "links"])

    types = "copy binary, bucket long, band int, block int, low int, high int"
    near = materialize(
        dealt(grouped.join(copies.select("copy", "values"), "copy"), VALUE_ROWS).applyInPandas(prune, types), "near-members"
    )
    wanted = copies.join(near.select("copy").distinct(), "copy", "left_semi").select("copy", "values", "at.doc_id", "at.version")
    same = texts["doc_id"].eqNullSafe(wanted["doc_id"]) & (texts["version"] == wanted["version"])
    whole = texts.join(wanted, same).select("copy", "values", "text").dropDuplicates(["copy"])
    # A row for each member and group: its links there, and one neighbour that stands for all it is linked with.
    links = materialize(
        dealt(near.join(whole, "copy"), TEXT_ROWS).applyInPandas(verify, "a binary, b binary, links long"), "near-links"
    )
    classes = connected_components(links)
    named = classes.join(copies, classes["node"] == copies["copy"]).groupBy("component").agg(F.min("copy_id").alias("class_id"))
    found = classes.join(named, "component").select(F.col("node").alias("copy"), "class_id")
    counted = links.groupBy(F.col("a").alias("copy")).agg(F.sum("links").alias("n_links"))
    summary = copies.select("copy", "copy_id").join(found, "copy", "left").join(counted, "copy", "left")
    return described.select("doc_id", "copy").join(summary, "copy").select(
        "doc_id", "copy_id", F.coalesce("class_id", "copy_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def keep_one_of_each(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with one document of each class, that with the least doc_id. Rows without an id stay."""
    ids = near_duplicates(docs, threshold).where("doc_id = class_id").select("doc_id").distinct()
    first = docs.where("doc_id is not null").join(ids, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return first.unionByName(docs.where("doc_id is null"))
