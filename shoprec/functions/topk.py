"""Exact top-k scoring of query vectors against target vectors, by blocks of targets that lie close together.

Targets are dealt to the nearest of a sample of them and packed into blocks with a centre and a
radius. No target scores above the product of query and centre plus the query's length times the
radius. A query meets its most promising blocks first. Most others can't beat its k-th best score
then and are skipped. The rest are screened in single precision with a margin for its error, and
what passes is scored in double precision. No pair is ever a row, and queries are scored where they lie.

Blocks go to the executors in waves of bounded size, longest vectors first. A query that isn't done
after a wave meets the next one with the best targets it has so far.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoprec.session import materialize, run_folder

DEFAULT_BLOCK_ROWS = 1024
#: Bytes of target vectors that a wave sends to all executors.
DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024
#: Bytes of target vectors that pass through the driver at once.
SENT_AT_ONCE = 32 * 1024 * 1024
#: Most targets that others are grouped around.
MOST_CENTRES = 4096
QUERIES_AT_ONCE = 1024
#: Bounds are widened by this share, more than rounding can take from a product.
SLACK = 1e-9

_STATE = "id long, vec array<double>, k int, tids array<long>, scores array<double>, done boolean"
_NAMES = ["id", "vec", "k", "tids", "scores", "done"]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1) if len(column) else np.empty((0, 0))


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(vectors, dtype=float).sum(axis=1))


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / _lengths(vectors)[:, None]


def _true_places(flags: np.ndarray) -> np.ndarray:
    """Flat places of the few true values in rows of a multiple of eight, looked up eight at a time."""
    some = np.flatnonzero(flags.view(np.uint64).ravel() != 0)
    place = np.flatnonzero(flags.reshape(-1, 8)[some].ravel())
    return some[place >> 3] * 8 + (place & 7)


def pack_blocks(targets: DataFrame, block_rows: int, cosine: bool = False) -> DataFrame:
    """Stored blocks of neighbouring ``targets(id, vec)``: number, length of the longest vector, ids and vectors as bytes.

    With ``cosine`` neighbours are vectors of similar direction. Vectors keep their precision.
    """
    kind = targets.schema["vec"].dataType.elementType.simpleString()
    kind = kind if kind == "float" else "double"
    stored = materialize(targets.select(F.col("id").cast("long").alias("id"), F.col("vec").cast(f"array<{kind}>").alias("vec")), "targets")
    wanted = min(MOST_CENTRES, -(-4 * stored.count() // block_rows))
    sample = stored.orderBy(F.xxhash64("id"), "id").limit(wanted).select("vec").toArrow().column(0).combine_chunks()
    centres = _matrix(sample).astype(float)
    centres = _unit(centres) if cosine else centres[np.argsort(-_lengths(centres), kind="stable")]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squares = np.square(centres).sum(axis=1)
        for batch in batches:
            for part in (batch.slice(i, QUERIES_AT_ONCE) for i in range(0, batch.num_rows, QUERIES_AT_ONCE)):
                vectors = _matrix(part.column(1)).astype(float)
                apart = squares - 2 * ((_unit(vectors) if cosine else vectors) @ centres.T)
                group = apart.argmin(axis=1)
                columns = [pa.array(group, pa.int32()), pa.array(apart[np.arange(len(group)), group]), *part.columns]
                yield pa.record_batch(columns, ["group", "apart", "id", "vec"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group, ids, vectors = batch.column(0).to_numpy(), batch.column(2).to_numpy(), _matrix(batch.column(3))
            starts = np.flatnonzero(np.diff(group, prepend=-1))
            for start, end in zip(starts, [*starts[1:], len(group)]):
                for i in range(start, end, block_rows):
                    part = slice(i, min(i + block_rows, end))
                    packed = [pa.array([x[part].tobytes()], pa.binary()) for x in (ids, vectors)]
                    yield pa.record_batch([pa.array([_lengths(vectors[part]).max()]), *packed], ["longest", "ids", "vectors"])

    dealt = stored.mapInArrow(deal, f"group int, apart double, id long, vec array<{kind}>")
    ordered = dealt.repartitionByRange("group", "apart", "id").sortWithinPartitions("group", "apart", "id")
    blocks = ordered.mapInArrow(pack, "longest double, ids binary, vectors binary")
    return materialize(blocks.select(F.monotonically_increasing_id().alias("number"), F.lit("f4" if kind == "float" else "f8").alias("kind"), "*"), "target_blocks")


@dataclass
class Block:
    """Targets that lie close together; with ``cosine`` their directions do."""

    longest: float
    ids: np.ndarray
    vectors: np.ndarray
    cosine: bool

    def __post_init__(self):
        screened = _unit(self.vectors) if self.cosine else self.vectors
        # Rows that pass no comparison make the number of rows a multiple of eight. The last column takes off a query's floor.
        self.single = np.full((-(-len(screened) // 8) * 8, screened.shape[1] + 1), np.nan, dtype=np.float32)
        self.single[:len(screened), :-1] = screened
        self.single[:len(screened), -1] = -1.0
        self.centre = screened.mean(axis=0, dtype=float)
        self.radius = float(_lengths(screened - self.centre).max())


class BestTargets:
    """The best targets so far of a group of queries, ties to smaller ids; ``scored`` counts blocks times queries."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: np.ndarray, held: list[tuple], cosine: bool):
        self.ids, self.k, self.cosine = ids, k, cosine
        self.vectors = vectors
        self.lengths = _lengths(vectors)
        self.screened = _unit(vectors) if cosine else vectors
        self.single = np.zeros((len(ids), vectors.shape[1] + 1), dtype=np.float32)
        self.single[:, :-1] = self.screened
        self.reach = np.ones(len(ids)) if cosine else self.lengths
        #: Most that single precision can take from a product with a vector of length 1 less a floor of up to three times that.
        self.error = (vectors.shape[1] + 9) * 2.0**-22
        query = np.repeat(np.arange(len(ids)), [len(t) for t, _ in held])
        target = np.concatenate([np.asarray(t, dtype=np.int64) for t, _ in held] or [np.empty(0, dtype=np.int64)])
        score = np.concatenate([np.asarray(s, dtype=float) for _, s in held] or [np.empty(0)])
        if cosine:
            score[target == ids[query]] = np.inf
        self.passed, self.waiting = [(query, target, score)], 0
        self.scored = 0
        self.settle()

    def settle(self, finally_sorted: bool = False) -> None:
        """Keeps the k best of what passed; ``least`` is each query's k-th best score, minus infinity while it has fewer."""
        query, target, score = (np.concatenate(x) for x in zip(*self.passed))
        if finally_sorted:
            order = np.lexsort((target, -score, query))
        else:
            order = np.argsort(-score)
            # Small integers are sorted in linear time.
            order = order[np.argsort(query[order].astype(np.min_scalar_type(len(self.ids))), kind="stable")]
        query, target, score = query[order], target[order], score[order]
        ends = np.cumsum(np.bincount(query, minlength=len(self.ids)))
        starts = np.concatenate([[0], ends[:-1]])
        full = (ends - starts >= self.k) & (self.k > 0)
        self.least = np.where(self.k <= 0, np.inf, -np.inf)
        self.least[full] = score[(starts + self.k - 1)[full]]
        place = np.arange(len(query)) - starts[query]
        kept = place < self.k[query] if finally_sorted else score >= self.least[query]
        self.passed, self.waiting = [(query[kept], target[kept], score[kept])], 0
        if not finally_sorted and kept.sum() > 2 * self.k.clip(0).sum() + len(self.ids):
            self.settle(finally_sorted=True)  # many equal scores: only the smallest ids stay

    def open(self, longest: float) -> np.ndarray:
        """Which queries a block whose longest vector has this length could still serve."""
        if self.cosine:
            return self.k > 0
        reach = self.lengths * longest
        return reach + SLACK * reach >= self.least

    def add(self, longest: float, ids: np.ndarray, vectors: np.ndarray) -> bool:
        """Scores the targets against the queries that they could serve; False if there is none."""
        active = np.flatnonzero(self.open(longest))
        if len(active):
            self.score(active, Block(longest, ids, vectors, self.cosine))
        return len(active) > 0

    def score(self, active: np.ndarray, block: Block) -> None:
        """Scores the block against the ``active`` queries."""
        self.scored += len(active)
        screened, rows = self.single[active], len(block.ids)
        reach = self.reach[active] * (1.0 if self.cosine else block.longest)
        margin = self.error * reach + 1e-30
        floor = np.clip(self.least[active], -2 * reach, 3 * reach + 1)
        fresh, most = np.flatnonzero(np.isneginf(self.least[active])), int(self.k[active].max())
        if len(fresh) and most < rows:
            scores = screened[fresh] @ block.single[:rows].T
            floor[fresh] = np.partition(scores, rows - most, axis=1)[:, rows - most] - margin[fresh]
        # Comparing with one number is much faster than with one for each query.
        screened[:, -1] = floor - margin
        passing = screened @ block.single.T >= 0
        if self.cosine:
            own = np.flatnonzero(np.isin(self.ids[active], block.ids))
            passing[own, :rows] |= self.ids[active[own], None] == block.ids
        hit, place = np.divmod(_true_places(passing), passing.shape[1])
        query, target = active[hit], block.ids[place]
        score = np.einsum("ij,ij->i", self.vectors[query], block.vectors[place].astype(float))
        if self.cosine:
            score /= self.lengths[query] * _lengths(block.vectors)[place]
            score[target == self.ids[query]] = np.inf
        self.passed.append((query, target, score))
        self.waiting += len(query)
        if self.waiting > max(len(self.passed[0][0]), len(self.ids)):
            self.settle()

    def meet(self, blocks: list[Block]) -> None:
        """Scores every block that can hold one of a query's best targets, the most promising ones first."""
        centres, radii = np.stack([b.centre for b in blocks]), np.array([b.radius for b in blocks])
        bounds = self.screened @ centres.T + np.outer(self.reach, radii)
        bounds += SLACK * np.outer(self.reach, np.sqrt(np.square(centres).sum(axis=1)) + radii)
        rows = sum(len(b.ids) for b in blocks) / len(blocks)
        first = min(len(blocks), 2 + int(2 * self.k.max(initial=0) / rows))
        near = np.zeros(bounds.shape, dtype=bool)
        np.put_along_axis(near, np.argpartition(-bounds, first - 1, axis=1)[:, :first], True, axis=1)
        near, bounds = np.ascontiguousarray(near.T), np.ascontiguousarray(bounds.T)
        for promising in (True, False):
            for block, chosen, bound in zip(blocks, near, bounds):
                active = np.flatnonzero((chosen == promising) & (bound >= self.least))
                if len(active):
                    self.score(active, block)
            self.settle()

    def found(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Target ids and scores of each query, best first."""
        self.settle(finally_sorted=True)
        query, target, score = self.passed[0]
        if self.cosine:
            score = np.where(np.isposinf(score), 1.0, score)
        cuts = np.searchsorted(query, np.arange(len(self.ids) + 1))
        return ((target[a:b], score[a:b]) for a, b in zip(cuts, cuts[1:]))


def _meet(sent: list, following: float | None, cosine: bool):
    """Lets queries meet a wave of blocks; ``following`` is the length of the longest vector after it, None after the last."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = []
        for longest, kind, ids, packed in (row for part in sent for row in part.value):
            ids = np.frombuffer(ids, dtype=np.int64)
            blocks.append(Block(longest, ids, np.frombuffer(packed, dtype=kind).reshape(len(ids), -1), cosine))
        for batch in batches:
            # Queries that want many targets go together, so that they don't slow the others.
            batch = batch.take(pa.array(np.argsort(batch.column(2).to_numpy(), kind="stable")))
            for start in range(0, batch.num_rows, QUERIES_AT_ONCE):
                part = batch.slice(start, QUERIES_AT_ONCE)
                held = list(zip(part.column(3).to_pylist(), part.column(4).to_pylist()))
                best = BestTargets(part.column(0).to_numpy(), _matrix(part.column(1)), part.column(2).to_numpy(), held, cosine)
                best.meet(blocks)
                done = np.ones(part.num_rows, dtype=bool) if following is None else ~best.open(following)
                tids, scores = zip(*best.found())
                lists = [pa.array(tids, pa.list_(pa.int64())), pa.array(scores, pa.list_(pa.float64()))]
                yield pa.record_batch([*part.columns[:3], *lists, pa.array(done)], _NAMES)

    return run


def _waves(blocks: DataFrame, most_bytes: int) -> list[tuple[list[tuple[int, int]], float]]:
    """The blocks of each wave, as first and last numbers of what is sent at once, and the length of its longest vector."""
    waves, held, sent = [], 0, 0
    sizes = blocks.select("number", "longest", F.octet_length("vectors").alias("size")).orderBy("number")
    for number, longest, size in sizes.collect():  # three numbers for each block
        if not waves or held + size > most_bytes:
            waves.append(([], 0.0))
            held = 0
        parts, most = waves[-1]
        if not parts or sent + size > SENT_AT_ONCE:
            parts.append((number, number))
            sent = 0
        parts[-1] = (parts[-1][0], number)
        waves[-1] = (parts, max(most, longest))
        held, sent = held + size, sent + size
    return waves


def _send(blocks: DataFrame, first: int, last: int):
    part = blocks.where(F.col("number").between(first, last)).orderBy("number").select("longest", "kind", "ids", "vectors")
    return blocks.sparkSession.sparkContext.broadcast([tuple(r) for r in part.collect()])


def block_top_k(
    queries: DataFrame,
    targets: DataFrame,
    k: int | Column,
    *,
    cosine: bool = False,
    block_rows: int = DEFAULT_BLOCK_ROWS,
    broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """Best targets per query: ``queries(id, vec)``, ``targets(id, vec)`` -> ``(qid, rank, tid, score)``.

    ``k`` is a literal or a per-query column (evaluated on ``queries``). With
    ``cosine`` the score is the cosine similarity and a query that is also a
    target ranks itself first with similarity 1. Ranks run from 1, ties go to the smaller target id.
    """
    spark = queries.sparkSession
    k_col = F.lit(k) if isinstance(k, int) else k
    state = queries.select(
        F.col("id").cast("long").alias("id"), F.col("vec").cast("array<double>").alias("vec"), k_col.cast("int").alias("k"),
        F.array().cast("array<long>").alias("tids"), F.array().cast("array<double>").alias("scores"),
    )
    # Scoring is heavy for the size of its input: a small file of queries still needs many tasks.
    state = state.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "id")
    blocks = pack_blocks(targets, block_rows, cosine)
    waves = _waves(blocks, broadcast_bytes)
    if not waves:
        return spark.createDataFrame([], "qid bigint, rank int, tid bigint, score double")
    path = run_folder(spark, "top_k") if len(waves) > 1 else None
    for i, (parts, _) in enumerate(waves):
        sent = [_send(blocks, first, last) for first, last in parts]
        following = max((longest for _, longest in waves[i + 1:]), default=None)
        found = state.mapInArrow(_meet(sent, following, cosine), _STATE)
        if path is None:
            break
        found = materialize(found, "top_k_wave")
        found.where("done").select("id", "tids", "scores").write.mode("append").parquet(path)
        state = found.where("not done").drop("done")
        if state.isEmpty():
            break
    if path is not None:
        found = spark.read.schema("id long, tids array<long>, scores array<double>").parquet(path)
    ranked = found.select(F.col("id").alias("qid"), F.posexplode(F.arrays_zip("tids", "scores")).alias("place", "best"))
    return ranked.select("qid", (F.col("place") + 1).alias("rank"), F.col("best.tids").alias("tid"), F.col("best.scores").alias("score"))


def dot(a: Column, b: Column) -> Column:
    """Dot product of two float arrays, widened to double, as a column expression."""
    return F.aggregate(
        F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")), F.lit(0.0).cast("double"), lambda s, v: s + v
    )
