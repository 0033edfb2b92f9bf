"""Removal of passages that occur more than once anywhere, exact to the byte.

Every string of ``LENGTH`` bytes has an anchor: the 64 bytes in it with the least hash. Equal
strings have equal anchors, so a string can only repeat where its anchor does. The
stretches around repeated anchors meet in shards. Each shard's suffix array, built by induced
sorting, and its common prefixes tell which strings occur twice.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoprec.llm.polyhash import PRIMES, PrefixHashes, powers
from shoprec.llm.suffix_array import common_prefixes, suffix_array
from shoprec.session import materialize

LENGTH, ANCHOR = 400, 64
#: Bytes hashed at a time.
SEGMENT = 1 << 18
#: Stretches in a shard, and stretches of one anchor that meet at once; of more, every two blocks meet.
SHARD, BLOCK = 1_000, 512
_STRETCH = "doc_id long, version long, anchor long, stretch long, start long, size int"


def _span_hashes(hashes: PrefixHashes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    found = np.zeros(len(starts), dtype=np.uint64)
    for which, sums in enumerate(hashes.sums):
        prime = np.uint64(PRIMES[which])
        moved = (sums[ends] + prime - sums[starts]) % prime * powers(which, hashes.n, inverse=True)[starts] % prime
        found = found << np.uint64(31) | moved
    return found.view(np.int64)


def _least_of_each(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours, from running minima of blocks in both directions."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    forward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    many = len(values) - width + 1
    return np.minimum(backward[:many], forward[width - 1:width - 1 + many])


def _parts(texts: list[bytes], length: int) -> Iterator[list[tuple[int, int, bytes]]]:
    """Lists of (text, start, bytes) of about SEGMENT bytes; long texts are cut so that each string lies in one part."""
    parts, total = [], 0
    for i, text in enumerate(texts):
        for base in range(0, len(text) - length + 1, SEGMENT):
            parts.append((i, base, text[base:base + SEGMENT + length - 1]))
            total += len(parts[-1][2])
            if total >= SEGMENT:
                yield parts
                parts, total = [], 0
    if parts:
        yield parts


def stretches(texts: list[bytes], length: int = LENGTH) -> Iterator[tuple[np.ndarray, ...]]:
    """Text number, anchor hash, content hash, start and size of the stretches that hold all strings of one anchor.

    Each string of ``length`` bytes lies whole in exactly one stretch.
    """
    for parts in _parts(texts, length):
        hashes = PrefixHashes(np.frombuffer(b"".join(data for _, _, data in parts), dtype=np.uint8))
        mixed = (hashes.spans(ANCHOR) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32) << np.uint64(32)
        least = _least_of_each(mixed | np.arange(len(mixed), dtype=np.uint64), length - ANCHOR + 1)
        sizes = np.array([len(data) for _, _, data in parts])
        ends = np.cumsum(sizes)
        # Strings that run into the next part are none; the rest change stretch with the anchor or the part.
        inside = np.repeat(np.arange(len(parts)), sizes)[:len(least)]
        starts = np.flatnonzero(np.arange(len(least)) + length <= ends[inside])
        anchors, inside = (least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64), inside[starts]
        changes = np.flatnonzero((anchors[1:] != anchors[:-1]) | (inside[1:] != inside[:-1]))
        first, last = np.concatenate([[0], changes + 1]), np.concatenate([changes, [len(starts) - 1]])
        at, part, begin, end = anchors[first], inside[first], starts[first], starts[last] + length
        owner, base = (np.array([p[k] for p in parts])[part] for k in (0, 1))
        yield (
            owner, _span_hashes(hashes, at, at + ANCHOR), _span_hashes(hashes, begin, end),
            base + begin - (ends - sizes)[part], end - begin,
        )


def repeated_starts(texts: list[bytes], copies: np.ndarray, length: int) -> list[np.ndarray]:
    """For each text the starts of its strings of ``length`` bytes that occur elsewhere in the texts.

    ``copies`` says which texts stand for several equal ones; all their strings occur elsewhere.
    """
    joined = np.frombuffer(b"\xff".join(texts) + b"\xff", dtype=np.uint8).astype(np.int16) + 1  # UTF-8 has no 0xff
    joined = np.concatenate([joined, np.zeros(1, dtype=np.int16)])
    order = suffix_array(joined)
    long = common_prefixes(joined, order)[order] >= length
    repeated = np.zeros(len(joined), dtype=bool)
    repeated[order[long]] = True
    repeated[order[np.flatnonzero(long) - 1]] = True
    found, at = [], 0
    for text, copied in zip(texts, copies):
        many = len(text) - length + 1
        found.append(np.arange(many) if copied else np.flatnonzero(repeated[at:at + many]))
        at += len(text) + 1
    return found


def _runs(starts: np.ndarray) -> tuple[list[int], list[int]]:
    """First and last of each run of neighbouring starts."""
    breaks = np.flatnonzero(np.diff(starts) != 1)
    return starts[np.concatenate([[0], breaks + 1])].tolist(), starts[np.concatenate([breaks, [len(starts) - 1]])].tolist()


def remove_repeated_passages(docs: DataFrame, length: int = LENGTH, with_text: bool = False) -> DataFrame:
    """Removes every byte covered by a string of ``length`` bytes that also starts anywhere else.

    One row for each document: doc_id, n_bytes, n_removed, n_spans (removed runs) and
    kept_sha256; ``with_text`` adds the bytes left as ``kept``. Strings are judged on the input, may overlap,
    and never cross documents. Null texts count as empty. A repeated row is a second document, so its text repeats.
    """

    def anchored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = batch[["doc_id", "version"]].astype({"doc_id": "Int64"})
            for owner, anchor, stretch, start, size in stretches([text.encode() for text in batch["text"]], length):
                made = rows.iloc[owner].reset_index(drop=True)
                yield made.assign(anchor=anchor, stretch=stretch, start=start, size=size)

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, wanted in zip(batch["text"], batch["wanted"]):
                data = text.encode()
                rows += [
                    (w["anchor"], w["stretch"], w["copied"], w["blocks"], data[w["start"]:w["start"] + w["size"]])
                    for w in wanted
                ]
            yield pd.DataFrame(rows, columns=["anchor", "stretch", "copied", "blocks", "data"])

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates(["anchor", "stretch"]).sort_values(["anchor", "stretch"])
        found = []
        starts = repeated_starts(rows["data"].tolist(), rows["copied"].to_numpy(), length)
        for anchor, stretch, repeated in zip(rows["anchor"], rows["stretch"], starts):
            if len(repeated):
                found.append((anchor, stretch, *_runs(repeated)))
        return pd.DataFrame(found, columns=["anchor", "stretch", "firsts", "lasts"])

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, covered in zip(batch["doc_id"].astype("Int64"), batch["text"], batch["covered"]):
                data, kept, end, spans = text.encode(), [], 0, 0
                runs = sorted((c["start"] + a, c["start"] + b + length) for c in (covered if covered is not None else ())
                              for a, b in zip(c["firsts"], c["lasts"]))
                for start, stop in runs:
                    if start > end or not spans:
                        kept.append(data[end:start])
                        spans += 1
                    end = max(end, stop)
                left = b"".join([*kept, data[end:]])
                row = (doc_id, len(data), len(data) - len(left), spans, hashlib.sha256(left).hexdigest())
                rows.append((*row, left) if with_text else row)
            names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", *["kept"] * with_text]
            yield pd.DataFrame(rows, columns=names).astype({"doc_id": "Int64"})

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "version", F.xxhash64("text")
    )
    same = ["doc_id", "version"]
    found = materialize(texts.where(F.octet_length("text") >= length).mapInPandas(anchored, _STRETCH), "anchors")
    often = found.groupBy("anchor").count().where("count > 1").select("anchor")
    placed = materialize(found.join(often, "anchor"), "repeated-anchors")
    distinct = placed.groupBy("anchor", "stretch").agg(
        (F.count("*") > 1).alias("copied"), F.min(F.struct(*same, "start", "size")).alias("at")
    )
    blocks = distinct.groupBy("anchor").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    wanted = distinct.join(blocks, "anchor").groupBy(F.col("at.doc_id").alias("at_id"), F.col("at.version").alias("at_version")).agg(
        F.collect_list(F.struct("anchor", "stretch", "copied", "blocks", "at.start", "at.size")).alias("wanted")
    )

    def of_document(other: str):
        return texts["doc_id"].eqNullSafe(F.col(f"{other}_id")) & (texts["version"] == F.col(f"{other}_version"))

    holders = texts.join(wanted, of_document("at")).select("text", "wanted")
    pieces = materialize(
        holders.mapInPandas(extract, "anchor long, stretch long, copied boolean, blocks int, data binary"), "stretches"
    )
    shards = max(1, -(-pieces.count() // SHARD))
    block = F.pmod(F.hash("stretch"), "blocks")
    met = pieces.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pair = [F.least("block", "other"), F.greatest("block", "other")]
    dealt = met.withColumn("shard", F.pmod(F.xxhash64("anchor", *pair), F.lit(shards)))
    repeated = dealt.select("shard", "anchor", "stretch", "copied", "data").groupBy("shard").applyInPandas(
        search, "anchor long, stretch long, firsts array<long>, lasts array<long>"
    )
    covered = placed.join(materialize(repeated, "repeated-strings"), ["anchor", "stretch"]).groupBy(
        F.col("doc_id").alias("in_id"), F.col("version").alias("in_version")
    ).agg(F.collect_set(F.struct("start", "firsts", "lasts")).alias("covered"))
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept binary" * with_text
    return texts.join(covered, of_document("in"), "left").select("doc_id", "text", "covered").mapInPandas(cut, schema)
