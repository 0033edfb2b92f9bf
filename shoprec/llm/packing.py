"""Packing of documents into fixed-length training sequences, best two fit.

A sequence is filled greedily with the longest pieces that fit. Then its smallest piece
gives way to two unpacked ones if those fill the gap and its place more tightly. Only
lengths travel: token ids stay in the task that made them, unless asked for.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoprec.llm.encoding import load_tokenizer
from shoprec.session import materialize

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
#: Pieces packed together by one task. Each task leaves at most a few loose sequences.
PIECES_PER_TASK = 50_000


def token_pieces(docs: DataFrame, tokenizer_path: str, size: int = 2048, end_id: int = 0, with_ids: bool = False):
    """Every document's ids and ``end_id``, cut into pieces of ``size`` only where longer.

    ``with_ids`` adds the ids themselves as a column ``ids`` (array of int). A null or empty text gives one piece
    that holds just ``end_id``. Repeated rows are packed as often as they occur.
    """
    ending = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = load_tokenizer(tokenizer_path)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].array, batch["text"]):
                ids = tokenizer.ids(text) + ending
                for piece, at in enumerate(range(0, len(ids), 4 * size)):
                    part = ids[at:at + 4 * size]
                    row = (None if pd.isna(doc_id) else int(doc_id), piece, at // 4, len(part) // 4, zlib.crc32(part))
                    rows.append((*row, list(memoryview(part).cast("I"))) if with_ids else row)
            made = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids])
            yield made.astype({"doc_id": "Int64"})

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInPandas(cut, PIECE_SCHEMA + ", ids array<int>" * with_ids)


def best_two_fit(lengths: list[int], size: int) -> tuple[list[int], list[int]]:
    """Sequence number and offset of each length, all of which are between 1 and ``size``."""
    waiting: dict[int, list[int]] = defaultdict(list)
    for i, length in enumerate(lengths):
        waiting[length].append(i)
    present = sum(1 << length for length in waiting)  # bit n: a piece of length n waits

    def longest(most: int) -> int:
        return (present & ((2 << most) - 1)).bit_length() - 1 if most > 0 else 0

    def take(length: int) -> int:
        nonlocal present
        i = waiting[length].pop()
        if not waiting[length]:
            present ^= 1 << length
        return i

    sequence, offset, number = [0] * len(lengths), [0] * len(lengths), 0
    while present:
        chosen, gap = [], size
        while (length := longest(gap)) > 0:
            chosen.append(take(length))
            gap -= length
        if gap and present:
            smallest = lengths[chosen[-1]]
            room, best, pair = gap + smallest, smallest, None
            first = longest(room - 1)
            while first > 0 and 2 * first > best and best < room:
                second = longest(min(first, room - first))
                if second == first and len(waiting[first]) < 2:
                    second = longest(first - 1)
                if second > 0 and first + second > best:
                    best, pair = first + second, (first, second)
                first = longest(first - 1)
            if pair:
                back = chosen.pop()
                chosen += [take(pair[0]), take(pair[1])]
                waiting[smallest].append(back)
                present |= 1 << smallest
        at = 0
        for i in chosen:
            sequence[i], offset[i] = number, at
            at += lengths[i]
        number += 1
    return sequence, offset


def pack(pieces: DataFrame, size: int = 2048) -> DataFrame:
    """``pieces`` (any columns, with ``length`` from 1 to ``size``) with sequence_id and offset.

    Offsets in a sequence are gapless from 0. The pieces are stored first and dealt out
    evenly by their place in that table, so copies of a document never crowd one task
    and a repeated task packs the same pieces.
    """
    stored = materialize(pieces, "token-pieces")
    tasks = max(1, -(-stored.count() // PIECES_PER_TASK))
    dealt = stored.withColumn("_task", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(tasks)))

    def fill(rows: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = best_two_fit(rows["length"].tolist(), size)
        first = int(rows["_task"].iloc[0]) << 32
        return rows.drop(columns="_task").assign(sequence_id=[first + s for s in sequence], offset=offset)

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in stored.schema.fields)
    return dealt.groupBy("_task").applyInPandas(fill, f"{fields}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_path: str, size: int = 2048) -> DataFrame:
    """One row per piece of every document: doc_id, piece, start, length, ids_crc32, sequence_id, offset."""
    return pack(token_pieces(docs, tokenizer_path, size), size)
