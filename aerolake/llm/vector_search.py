"""Exact search for the largest inner products, by bounds that grow finer."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake.llm.vectors import blocks, usable, whole_numbers, width_of
from aerolake.llm.words import map_batches
from aerolake.llm.workspace import Workspace

SCALE = 256
# Queries are sent to the tasks in blocks of at most about so many bytes.
QUERY_BYTES = 32 << 20
QUERIES_AT_ONCE = 1024
PAIRS_AT_ONCE = 1 << 14


class Resolutions:
    """Vectors with the mean and deviation of their segments, coarse to fine.

    Over a segment of ``w`` entries the product of two vectors is at most
    ``w * (mean * mean' + deviation * deviation')``. With the segments' norms
    this is the lower bound on the distance; summed over segments it bounds
    the inner product from above, tighter for shorter segments.
    """

    def __init__(self, vectors: np.ndarray):
        size = max(2, 1 << max(vectors.shape[1] - 1, 0).bit_length())
        self.vectors = np.pad(vectors, ((0, 0), (0, size - vectors.shape[1])))
        self.levels = [self._segments(w) for w in sorted({size, max(2, size // 8), 2}, reverse=True)]
        self.norms = np.sqrt(np.square(self.vectors).sum(1))

    def _segments(self, width: int) -> np.ndarray:
        parts = self.vectors.reshape(len(self.vectors), -1, width)
        return np.concatenate([parts.mean(2), parts.std(2)], 1) * np.sqrt(width)


def exact_products(a: np.ndarray, b: np.ndarray, small: bool = False) -> np.ndarray:
    """Inner products of matching rows of whole numbers, exact to 64 bits.

    Unless they are known to be ``small``, one factor is cut in two, so that no
    sum of doubles leaves the range in which they are exact.
    """
    if small:
        return np.einsum("ij,ij->i", a, b).astype(np.int64)
    high = np.floor(b / 4096)
    return (np.einsum("ij,ij->i", a, high).astype(np.int64) * 4096
            + np.einsum("ij,ij->i", a, b - high * 4096).astype(np.int64))


class Best:
    """The ``k`` best matches so far of some queries, given by vectors and row numbers."""

    def __init__(self, queries: np.ndarray, rows: np.ndarray, k: int):
        self.queries, self.rows, self.k = Resolutions(queries), rows, k
        none = np.zeros(0, np.int64)
        self.query, self.score, self.id, self.no_id = none, none, none, none.astype(bool)
        self.least = np.full(len(rows), -np.inf)

    def add(self, found: Resolutions, rows: np.ndarray, ids: np.ndarray, no_id: np.ndarray) -> None:
        """Compare all queries with a block of vectors."""
        other = self.rows[:, None] != rows[None, :]
        slack = 0.5 + 1e-9 * self.queries.norms.max(initial=0) * found.norms.max(initial=0)
        alive = other
        for mine, theirs in zip(self.queries.levels, found.levels):
            # Only vectors that some query may still want are looked at more closely.
            kept = np.flatnonzero(alive.any(0))
            bound = np.full(alive.shape, -np.inf)
            bound[:, kept] = mine @ theirs[kept].T + slack
            alive = alive & (bound >= self.least[:, None])
        bound = np.where(alive, bound, -np.inf)
        if bound.shape[1] > self.k:
            # The true products of the most promising vectors raise the bar for the others.
            first = np.argpartition(bound, -self.k, axis=1)[:, -self.k:]
            query = np.repeat(np.arange(len(first)), self.k)
            score = self._scores(found, query, first.ravel()).astype(float)
            usable = np.take_along_axis(alive, first, 1)
            least = np.where(usable, score.reshape(first.shape), -np.inf).min(1)
            self.least = np.maximum(self.least, least)
            alive &= bound >= self.least[:, None]
        query, place = np.nonzero(alive)
        score = self._scores(found, query, place)
        good = score >= self.least[query]
        query, place, score = query[good], place[good], score[good]
        self._merge(query, score, ids[place], no_id[place])

    def _scores(self, found: Resolutions, query: np.ndarray, place: np.ndarray) -> np.ndarray:
        cuts = range(0, len(query), PAIRS_AT_ONCE)
        small = self.queries.norms.max(initial=0) * found.norms.max(initial=0) < 2 ** 52
        parts = [exact_products(self.queries.vectors[query[i:i + PAIRS_AT_ONCE]],
                                found.vectors[place[i:i + PAIRS_AT_ONCE]], small) for i in cuts]
        return np.concatenate([np.zeros(0, np.int64), *parts])

    def _merge(self, query: np.ndarray, score: np.ndarray, ids: np.ndarray, no_id: np.ndarray) -> None:
        query, score = np.concatenate([self.query, query]), np.concatenate([self.score, score])
        ids, no_id = np.concatenate([self.id, ids]), np.concatenate([self.no_id, no_id])
        order = np.lexsort((ids, no_id, -score, query))
        starts = np.searchsorted(query[order], np.arange(len(self.rows)))
        rank = np.arange(len(order)) - starts[query[order]]
        kept = order[rank < self.k]
        self.query, self.score, self.id, self.no_id = query[kept], score[kept], ids[kept], no_id[kept]
        last = order[rank == self.k - 1]
        self.least[query[last]] = np.maximum(self.least[query[last]], score[last])


def best_matches(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` rows of ``vectors`` (``vec_id``, ``embedding``) closest to each query row.

    Closeness is the inner product of the vectors' entries, each made the
    whole number ``floor(256 * c)``. Queries are the rows where ``is_query``
    holds; all rows but a query's own are searched. Blocks of queries, of a
    set size, go to every task; a task keeps the best matches of its own rows,
    and these are merged.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, all
    matches if there are fewer than ``k``, ties by the smaller ``vec_id``.
    Null vectors and such with null, infinite or undefined entries take no
    part; shorter vectors count as if they went on with zeros. Repeated rows
    are rows like any others, and each copy of a query gets its own matches.
    A row without an id may be found, after others of the same score. An
    empty table gives an empty result.
    """
    spark = vectors.sparkSession
    with Workspace(spark) as work:
        rows = work.table(vectors.where(usable()).select(
            F.col("vec_id").cast("long").alias("vec_id"), "embedding",
            F.coalesce(is_query, F.lit(False)).alias("is_query"), F.monotonically_increasing_id().alias("row")))
        width = width_of(rows)
        count = rows.where("is_query").count()
        rounds = -(-count * max(width, 1) * 8 // QUERY_BYTES)
        found = [work.table(_search_block(rows, rows.where("is_query").where(
            F.pmod(F.xxhash64("row"), F.lit(rounds)) == i), width, k)) for i in range(rounds)]
        if not found:
            return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
        every = found[0]
        for more in found[1:]:
            every = every.unionByName(more)
        best = Window.partitionBy("row").orderBy(F.desc("score"), F.asc_nulls_last("vec_id"))
        return work.result(every.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
                           .select("query_id", "rank", "vec_id", "score"))


def _search_block(rows: DataFrame, queries: DataFrame, width: int, k: int) -> DataFrame:
    """Best matches of one block of queries among the rows of each task."""
    wanted = queries.select("vec_id", "row", "embedding").toArrow().combine_chunks()
    sent = rows.sparkSession.sparkContext.broadcast(wanted)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = [(part.column("vec_id"), Best(whole_numbers(part.column("embedding"), SCALE, width),
                                              part.column("row").to_numpy(), k))
                 for part in sent.value.to_batches(QUERIES_AT_ONCE)]
        for batch in blocks(batches):
            found = Resolutions(whole_numbers(batch.column("embedding"), SCALE, width))
            ids = batch.column("vec_id")
            for _, best in asked:
                best.add(found, batch.column("row").to_numpy(), ids.fill_null(0).to_numpy(),
                         ids.is_null().to_numpy(zero_copy_only=False))
        for ids, best in asked:
            yield pa.RecordBatch.from_pydict({
                "row": best.rows[best.query], "query_id": ids.take(pa.array(best.query)),
                "vec_id": pa.array(best.id, mask=best.no_id), "score": best.score})

    return map_batches(rows.select("vec_id", "row", "embedding"), search,
                       "row long, query_id long, vec_id long, score long")
