"""Whitened principal components of vectors, by shifted Cholesky QR."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm.vectors import blocks, usable, whole_numbers, width_of
from aerolake.llm.words import map_batches

SCALE, OFFSET = 1024, 100_000
PASSES = 3
# Directions with less than this share of the largest variance hold rounding only.
NO_VARIANCE = 1e-20


@dataclass
class Whitening:
    """Sums over all vectors, and their components by falling variance.

    ``axes`` has a column for each component and ``variances`` its variance;
    ``total`` is the variance in all directions.
    """

    n: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total: float

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        return (self.n * vectors - self.sums) / self.n

    def projected(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) @ self.axes / np.sqrt(self.variances)


def _entries(vectors: pa.Array, width: int) -> np.ndarray:
    return whole_numbers(vectors, SCALE, width) + OFFSET


def _summed(rows: DataFrame, width: int, kind: str, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """``part`` of every block of vectors, added up entry by entry.

    Each task adds its own blocks first, so what is shuffled grows with the
    tasks and the vectors' length, not with the rows.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in blocks(batches):
            own = part(_entries(batch.column("embedding"), width)).ravel()
            total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_pydict({"cell": np.arange(len(total)), "value": total})

    cells = (map_batches(rows.select("embedding"), add, f"cell long, value {kind}")
             .groupBy("cell").agg(F.sum("value").alias("value")).toArrow().sort_by("cell"))
    return cells["value"].to_numpy()


def _triangle(gram: np.ndarray, shift: float) -> np.ndarray:
    """Upper triangular ``R`` with ``R.T @ R`` equal to ``gram``, shifted as far as it must be."""
    least = np.finfo(float).eps * max(np.trace(gram), np.finfo(float).tiny)
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift = max(least, 10 * shift)


def fit_whitening(vectors: DataFrame, components: int = 8) -> Whitening:
    """Learn the ``components`` directions of largest variance from all ``vectors`` (``embedding``).

    Entries become whole numbers, ``floor(1024 * c) + 100000``. The centred
    rows are made orthogonal three times over: each pass solves them against
    the triangles found so far and adds up their products, of which the next
    triangle is the Cholesky factor. The product of the triangles has
    the singular values and right vectors of all rows. Only the first pass is
    shifted, to stand nearly dependent columns.

    Directions without variance are left out, so equal vectors or an empty
    table give no component.
    """
    rows = vectors.where(usable())
    width = width_of(rows)
    n = rows.count() if width else 0
    empty = Whitening(n, np.zeros(width, np.int64), np.zeros((width, 0)), np.zeros(0), 0.0)
    if not n:
        return empty
    sums = _summed(rows, width, "long", lambda x: x.astype(np.int64).sum(0))
    factor, scale = np.eye(width), 0.0
    for done in range(PASSES):
        triangle = factor.T

        def products(x: np.ndarray) -> np.ndarray:
            turned = np.linalg.solve(triangle, ((n * x - sums) / n).T)
            return turned @ turned.T

        gram = _summed(rows, width, "double", products).reshape(width, width)
        if not done:
            scale = np.trace(gram)
            if not scale:
                return empty
        shift = 0.0 if done else 11 * (n + width + 1) * width * np.finfo(float).eps / 2 * np.linalg.norm(gram, 2)
        factor = _triangle(gram, shift) @ factor
    _, lengths, axes = np.linalg.svd(factor)
    variances = np.square(lengths) / n
    kept = min(components, int((variances > NO_VARIANCE * variances[0]).sum()))
    return Whitening(n, sums, axes[:kept].T, variances[:kept], float(variances.sum()))


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, at most in any entry."""
    kept = len(model.variances)
    if not kept:
        return 0.0

    def products(x: np.ndarray) -> np.ndarray:
        white = model.projected(x)
        return white.T @ white

    gram = _summed(vectors.where(usable()), len(model.sums), "double", products).reshape(kept, kept)
    return float(np.abs(gram / model.n - np.eye(kept)).max())


def _deviations(x: np.ndarray, model: Whitening) -> pa.Array:
    """Sum of the squares of ``n * x - sums``, exact; null where it passes 64 bits."""
    away = model.n * x.astype(np.int64) - model.sums
    if float(np.abs(away).max(initial=0)) ** 2 * max(away.shape[1], 1) < 2 ** 62:
        return pa.array(np.square(away).sum(1))
    exact = np.square(away.astype(object)).sum(1)
    return pa.array([int(v) if v < 2 ** 63 else None for v in exact], pa.int64())


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """Whitened coordinates of each of ``vectors`` (``vec_id``, ``embedding``), a row for every component.

    Returns ``vec_id``, ``component`` from 1, ``n`` (vectors learned from),
    ``deviation`` (squared distance from the mean, times ``n`` squared; null
    beyond 64 bits), ``whitened``, ``explained`` (the component's share of all
    variance) and ``identity_error``. Null vectors and such with null,
    infinite or undefined entries are left out; shorter ones count as if they
    went on with zeros. Repeated rows and rows without an id stand for
    themselves. Without any component the result is empty.
    """
    error = identity_error(vectors, model)
    kept, width = len(model.variances), len(model.sums)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            x = _entries(batch.column("embedding"), width)
            rows = pa.array(np.repeat(np.arange(len(x)), kept))
            component = np.tile(np.arange(kept), len(x))
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch.column("vec_id").take(rows), "component": (component + 1).astype(np.int32),
                "n": np.full(len(rows), model.n), "deviation": _deviations(x, model).take(rows),
                "whitened": model.projected(x).ravel(),
                "explained": (model.variances / model.total)[component], "identity_error": np.full(len(rows), error)})

    kind = vectors.schema["vec_id"].dataType.simpleString()
    rows = vectors.where(usable() if kept else F.lit(False)).select("vec_id", "embedding")
    return map_batches(rows, project, f"vec_id {kind}, component int, n long, deviation long, whitened double, "
                                      "explained double, identity_error double")
