"""Exact search for the vectors with the greatest inner products, by a table of pivots.

Every vector's angles to many pivots are computed once. Vectors that lie alike are stored together in
small blocks, with the least and greatest angle to each pivot. By the triangle inequality, the angle between
a query and any vector of a block is at least the largest gap between their angles to one pivot, which bounds
the scores in the block. A query takes the blocks in the order of their bounds and stops at the first bound
that its best scores so far exceed, so nothing is missed.

Components are rounded down to whole multiples of 1/scale: scores are exact integers that do not depend on
the order of addition.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dailymart.sources.storage import fresh_folder

PIVOTS = 64
#: Vectors that are looked at to choose the pivots, and for a first guess of each query's best scores.
SAMPLE = 2048
BLOCK = 128
#: Queries go to the tasks in blocks of so many bytes.
QUERY_BYTES = 16 << 20

INDEX = "ids binary, vectors binary, low binary, high binary, shortest double, longest double"


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)), F.lit(False))


def _matrix(vectors: pa.Array | pa.ChunkedArray, size: int, scale: int, kind: str) -> np.ndarray:
    """Vectors as rows of whole numbers; missing last components are 0."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    counts = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), size))
    out[np.arange(size) < counts[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return np.floor(out * scale).astype(kind)


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(vectors, dtype=np.float64).sum(axis=1))


def _angles(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Angles between vectors and pivots of length 1; those of a vector of zeros mean nothing, as its scores are 0."""
    length = np.maximum(_lengths(vectors), 1e-300)
    return np.arccos(np.clip(vectors.astype(np.float64) @ pivots.T / length[:, None], -1, 1)).astype(np.float32)


def _nearest_pivot(angles: np.ndarray) -> pa.Array:
    if not angles.shape[1]:
        angles = np.zeros((len(angles), 1), np.float32)
    pivot = angles.argmin(axis=1)
    return pa.StructArray.from_arrays([pa.array(pivot.astype(np.int32)), pa.array(angles[np.arange(len(angles)), pivot])], names=["pivot", "angle"])


def choose_pivots(sample: np.ndarray, most: int = PIVOTS) -> np.ndarray:
    """Vectors of a sample, each as far as can be from those before it, at length 1."""
    length = _lengths(sample)
    units = sample[length > 0] / length[length > 0, None]
    if not len(units):
        return np.zeros((0, sample.shape[1]))
    chosen, nearest = [0], units @ units[0]
    while len(chosen) < min(most, len(units)) and nearest.min() < 1 - 1e-9:
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, units @ units[chosen[-1]])
    return units[chosen]


def _pack(pivots: np.ndarray, size: int, scale: int, kind: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Blocks of the index from vectors that come sorted by where they lie."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, vectors = batch.column("id").to_numpy(), _matrix(batch.column("vector"), size, scale, kind)
            angles, lengths = _angles(vectors, pivots), _lengths(vectors)
            cuts = [slice(a, a + BLOCK) for a in range(0, len(ids), BLOCK)]
            columns = [[ids[c].tobytes() for c in cuts], [vectors[c].tobytes() for c in cuts],
                       [angles[c].min(axis=0).tobytes() for c in cuts], [angles[c].max(axis=0).tobytes() for c in cuts],
                       [lengths[c].min() for c in cuts], [lengths[c].max() for c in cuts]]
            yield pa.record_batch([pa.array(c, pa.binary() if k < 4 else pa.float64()) for k, c in enumerate(columns)],
                                  names=["ids", "vectors", "low", "high", "shortest", "longest"])

    return pack


class Best:
    """The best `k` (score, id) of each query so far, ties going to the smaller id.

    `guess` holds a (score, id) for each query that its k best vectors all reach; others are not taken in.
    """

    def __init__(self, query_ids: np.ndarray, guess: tuple[np.ndarray, np.ndarray], k: int):
        self.query_ids, self.guess = query_ids, guess
        kind = guess[0].dtype
        self.none = np.iinfo(kind).min if kind == np.int64 else -np.inf
        self.scores = np.full((len(query_ids), k), self.none, dtype=kind)
        self.ids = np.full((len(query_ids), k), np.iinfo(np.int64).max)

    def needed(self, rows: np.ndarray) -> np.ndarray:
        """The least score with which a vector can still be among the best."""
        return np.maximum(self.scores[rows, -1], self.guess[0][rows])

    def add(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Take in the scores of some queries (rows) with some vectors (columns), but for the queries' own."""
        some = (scores >= self.needed(rows)[:, None]).any(axis=1)
        rows, scores = rows[some], scores[some]
        if not len(rows):
            return
        least, last = (g[rows, None] for g in self.guess)
        reached = ((scores > least) | ((scores == least) & (ids <= last))) & (self.query_ids[rows, None] != ids)
        scores = np.concatenate([self.scores[rows], np.where(reached, scores, self.none)], axis=1)
        ids = np.concatenate([self.ids[rows], np.broadcast_to(ids, (len(rows), len(ids)))], axis=1)
        order = np.lexsort((ids, ~scores if scores.dtype == np.int64 else -scores), axis=1)[:, :self.scores.shape[1]]
        self.scores[rows] = np.take_along_axis(scores, order, axis=1)
        self.ids[rows] = np.take_along_axis(ids, order, axis=1)


def _bounds(angles: np.ndarray, lengths: np.ndarray, low: np.ndarray, high: np.ndarray, shortest: np.ndarray,
            longest: np.ndarray) -> np.ndarray:
    """The most that each query (row) can score in each block (column)."""
    gap = np.zeros((len(angles), len(low)), dtype=np.float32)
    for p in range(angles.shape[1]):
        own = angles[:, p, None]
        np.maximum(gap, np.maximum(low[:, p] - own, own - high[:, p]), out=gap)
    cosine = np.cos(np.maximum(gap.astype(np.float64) - 1e-5, 0))  # angles are rounded
    return lengths[:, None] * np.where(cosine >= 0, longest, shortest) * cosine + 1e-6 * lengths[:, None] * longest


def _search(query_ids: np.ndarray, queries: np.ndarray, guess: tuple[np.ndarray, np.ndarray], pivots: np.ndarray,
            k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each query's best scores among the blocks of a task."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(query_ids, guess, k)
        angles, lengths = _angles(queries, pivots), _lengths(queries)
        for batch in batches:
            blocks = batch.to_pydict()
            low, high = (np.frombuffer(b"".join(blocks[c]), np.float32).reshape(len(batch), len(pivots))
                         for c in ("low", "high"))
            bounds = _bounds(angles, lengths, low, high, np.array(blocks["shortest"]), np.array(blocks["longest"]))
            order = np.argsort(-bounds, axis=1)
            rows = np.arange(len(queries))
            for turn in range(len(batch)):
                block = order[rows, turn]
                going = bounds[rows, block] >= best.needed(rows)
                rows, block = rows[going], block[going]
                if not len(rows):
                    break
                by_block = np.argsort(block, kind="stable")
                for own in np.split(by_block, np.flatnonzero(np.diff(block[by_block])) + 1):
                    b = block[own[0]]
                    vectors = np.frombuffer(blocks["vectors"][b], queries.dtype).reshape(-1, queries.shape[1])
                    best.add(rows[own], np.frombuffer(blocks["ids"][b], np.int64), queries[rows[own]] @ vectors.T)
        row, place = np.nonzero(best.scores != best.none)
        yield pa.record_batch([pa.array(query_ids[row]), pa.array(best.ids[row, place]),
                               pa.array(best.scores[row, place].astype(np.int64))], names=["query_id", "id", "score"])

    return search


def _guess(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, sample: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Each query's k-th best (score, id) in a sample."""
    lowest = np.iinfo(np.int64).min if queries.dtype == np.int64 else -np.inf
    anything = np.full(len(queries), lowest, queries.dtype), np.full(len(queries), np.iinfo(np.int64).max)
    best = Best(query_ids, anything, k)
    for a in range(0, len(queries), 1024):
        rows = np.arange(a, min(a + 1024, len(queries)))
        best.add(rows, ids, queries[rows] @ sample.T)
    return best.scores[:, -1].copy(), best.ids[:, -1].copy()


def nearest(vectors: DataFrame, queries: Column, k: int = 10, key: str = "vec_id", vector: str = "embedding",
            scale: int = 1024) -> DataFrame:
    """The `k` other vectors with the greatest inner products with each vector for which `queries` is true.

    Gives `query_id`, `rank` from 1, `vec_id` and `score`, the inner product of the components times `scale`, rounded
    down; ties go to the smaller id. Vectors that are NULL or hold NULL or a component that is no finite number take no
    part; shorter ones count as filled up with zeros. Keys are whole numbers; rows of a query's own key are no
    candidates for it. A query with fewer than `k` candidates gets them all. Scores must fit 64 bits.
    """
    spark = vectors.sparkSession
    rows = vectors.where(usable(F.col(vector)) & F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"), queries.alias("asks"))
    square = F.aggregate("vector", F.lit(0.0), lambda a, x: a + F.floor(x * scale).cast("double") * F.floor(x * scale).cast("double"))
    n_queries, size, longest = rows.agg(F.count_if("asks"), F.max(F.size("vector")), F.max(square)).first()
    result = "query_id long, id long, score long"
    size, longest = max(size or 0, 1), longest or 0.0
    if longest >= 2.0 ** 63:
        raise ValueError("the vectors are too long for scores of 64 bits")
    # Whole numbers are exact in floating point up to here, and no partial sum exceeds the product of two lengths.
    kind = "float32" if longest < 2.0 ** 24 else "float64" if longest < 2.0 ** 53 else "int64"

    picked = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("id", "vector").toArrow()
    sample = _matrix(picked["vector"], size, scale, kind), picked["id"].to_numpy()
    pivots = choose_pivots(sample[0].astype(np.float64))
    place = F.arrow_udf(lambda v: _nearest_pivot(_angles(_matrix(v, size, scale, kind), pivots)), "struct<pivot:int,angle:float>")
    path = fresh_folder(spark, "vector-index")
    (rows.select("id", "vector", place("vector").alias("place")).repartitionByRange("place.pivot", "place.angle", "id")
     .sortWithinPartitions("place.pivot", "place.angle", "id").select("id", "vector")
     .mapInArrow(_pack(pivots, size, scale, kind), INDEX).write.parquet(path))
    index = spark.read.schema(INDEX).parquet(path)

    asking = rows.where("asks").select("id", "vector")
    n_blocks = max(1, math.ceil(n_queries * size * 8 / QUERY_BYTES))

    def found(block: int) -> DataFrame:
        own = asking.where(F.pmod(F.xxhash64("id"), F.lit(n_blocks)) == block).toArrow()
        ids, wanted = own["id"].to_numpy(), _matrix(own["vector"], size, scale, kind)
        return index.mapInArrow(_search(ids, wanted, _guess(ids, wanted, sample[1], sample[0], k), pivots, k), result)

    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (reduce(DataFrame.union, [found(b) for b in range(n_blocks)]).withColumn("rank", F.row_number().over(best_first))
            .where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias("vec_id"), "score"))
