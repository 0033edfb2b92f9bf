"""Document fingerprints from polynomial prefix hashes, and likeness between them.

A fingerprint is the hash of the whole text followed by a sketch: the span hashes of all
``SPAN`` characters in a row fall into 64 cells, and each cell keeps 16 bits of its
smallest. Texts that share most spans agree in most cells.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoprec.llm.polyhash import PrefixHashes
from shoprec.session import materialize

SPAN = 16
CELLS = 64
_EMPTY = np.uint64(2**64 - 1)
RESULT = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double, kept_prefix long"
)


def prefix_hashes(text: str) -> PrefixHashes:
    return PrefixHashes(np.frombuffer(text.encode("utf-32-le"), dtype="<u4"))


def fingerprint(hashes: PrefixHashes) -> str:
    """16 hexadecimal digits for the whole text, then 4 for each cell (0000: no span fell there)."""
    cells = np.full(CELLS, _EMPTY)
    if hashes.n:
        mixed = hashes.spans(min(SPAN, hashes.n)) * np.uint64(0x9E3779B97F4A7C15)
        np.minimum.at(cells, (mixed >> np.uint64(58)).astype(np.int64), mixed << np.uint64(6))
    kept = np.where(cells == _EMPTY, np.uint64(0), (cells >> np.uint64(20)) % np.uint64(65_535) + np.uint64(1))
    return f"{hashes.span(0, hashes.n):016x}" + kept.astype(">u2").tobytes().hex()


def likeness(a: str, b: str) -> float:
    """Share of the cells in use that agree; 1 for equal texts, 0 between an empty and another text."""
    if a == b:
        return 1.0
    x, y = (np.frombuffer(bytes.fromhex(f[16:]), dtype=">u2") for f in (a, b))
    used = int(((x > 0) | (y > 0)).sum())
    return float(((x == y) & (x > 0)).sum() / used) if used else 0.0


def _describe(doc_id, text: str, following: str, own: tuple | None, its: tuple | None) -> tuple:
    """A row of RESULT; own and its: hashes and fingerprint of both texts, where known."""
    moved = len(text) // 3
    edited = text[:len(text) - moved] + following[:moved]
    hashes, mark = own or _marked(text)
    edited_hashes, edited_mark = _marked(edited)
    next_mark = (its or _marked(following))[1]
    return (
        doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest(), mark, edited_mark,
        likeness(mark, edited_mark), likeness(mark, next_mark), hashes.common_extension(0, edited_hashes, 0),
    )


def _marked(text: str) -> tuple[PrefixHashes, str]:
    hashes = prefix_hashes(text)
    return hashes, fingerprint(hashes)


def _frame(rows: list[tuple], columns: list[str]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of its edited text, in which the last third of the characters gives way
    to as many from the start of the next document (by descending doc_id; after the last, the first).

    kept_prefix is the length of the longest common start of the text and its edited text.
    A null text counts as empty. Null ids come last; rows with equal ids are ordered by
    a hash of their text, and repeated rows each keep a row. A single document is its own next.

    The texts are sorted once over the cluster. Only the last text of each sorted slice
    has its next elsewhere; those texts, one for each slice, are stored and joined.
    """
    columns = [field.split()[0] for field in RESULT.split(", ")]
    edges = ["slice", "first_text", "last_text"]

    def consecutive(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = last = mark = None
        part = 0
        for batch in batches:
            rows = []
            for part, doc_id, text in zip(batch["slice"], batch["doc_id"].astype("Int64"), batch["text"]):
                own = _marked(text)
                if last is None:
                    first = text
                else:
                    rows.append(_describe(*last, text, mark, own))
                last, mark = (doc_id, text), own
            yield _frame(rows, columns).assign(slice=None, first_text=None, last_text=None)
        if last is not None:
            end = dict.fromkeys(columns) | dict(zip(edges, (part, first, last[1]))) | {"doc_id": last[0]}
            yield pd.DataFrame([end]).astype({"doc_id": "Int64"})

    def joined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = zip(batch["doc_id"].astype("Int64"), batch["last_text"], batch["following"])
            yield _frame([_describe(*row, None, None) for row in rows], columns)

    slices = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Range bounds are sampled to the driver, so the order rests on a hash of the text, not on the text.
    order = [F.desc_nulls_last("doc_id"), F.asc("version")]
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = texts.withColumn("version", F.xxhash64("text")).repartitionByRange(slices, *order).sortWithinPartitions(*order)
    found = materialize(
        ordered.withColumn("slice", F.spark_partition_id()).mapInPandas(
            consecutive, RESULT + ", slice int, first_text string, last_text string"
        ),
        "fingerprints",
    )
    ends = found.where(F.col("slice").isNotNull())
    # One row for each slice, whatever the number of documents.
    whole = Window.orderBy("slice")
    after = F.coalesce(F.lead("slice").over(whole), F.min("slice").over(Window.partitionBy(F.lit(0))))
    turns = ends.select("slice", after.alias("next_slice"))
    heads = ends.select(F.col("slice").alias("next_slice"), F.col("first_text").alias("following"))
    last = ends.select("slice", "doc_id", "last_text").join(turns, "slice").join(heads, "next_slice")
    return found.where(F.col("slice").isNull()).select(columns).unionByName(
        last.select("doc_id", "last_text", "following").mapInPandas(joined, RESULT)
    )
