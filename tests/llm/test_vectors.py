"""Vector search and whitening against brute force over small tables, made up here."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerolake.llm import vector_search
from aerolake.llm.vector_search import best_matches, exact_products
from aerolake.llm.whitening import fit_whitening, whiten

SCHEMA = "vec_id long, embedding array<float>, label int, row int, score int"


def spread(seed: int, n: int, width: int) -> list[list[float]]:
    points = np.random.default_rng(seed).normal(size=(n, width)) * np.linspace(2, 0.1, width)
    return (points / np.linalg.norm(points, axis=1)[:, None]).astype(np.float32).tolist()


@pytest.fixture(scope="session")
def odd_vectors(spark):
    """Copies, ties, repeated ids and rows, vectors that are null, short, empty or hold no number."""
    points = spread(1, 400, 12)
    points += [points[7]] * 150 + [None, [], [0.5], [0.1, None], [math.nan, 1.0], [math.inf], [1e30], [0.0] * 12]
    rows = [(i, p, None, i, i) for i, p in enumerate(points)]
    rows += [rows[50], rows[100], (50, points[3], None, 1, 1), (None, points[7], None, 1, 1), (None, points[50], 1, 1, 1)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5, F.col("row"))


def whole(rows, scale):
    good = [(r.vec_id, r.embedding) for r in rows if r.embedding is not None
            and all(c is not None and math.isfinite(c) and abs(c) < 2 ** 20 for c in r.embedding)]
    width = max((len(v) for _, v in good), default=0)
    return [(i, [math.floor(scale * c) for c in v] + [0] * (width - len(v))) for i, v in good]


def brute_matches(rows, every, k):
    good, out = whole(rows, 256), []
    for a, (query, vector) in enumerate(good):
        if query is not None and query % every == 0:
            scores = sorted((-sum(x * y for x, y in zip(vector, other)), i is None, i or 0)
                            for b, (i, other) in enumerate(good) if a != b)
            out += [(query, rank, None if missing else i, -s) for rank, (s, missing, i) in enumerate(scores[:k], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("query_bytes", [vector_search.QUERY_BYTES, 400])
def test_matches_equal_brute_force(odd_vectors, monkeypatch, query_bytes):
    monkeypatch.setattr(vector_search, "QUERY_BYTES", query_bytes)
    found = best_matches(odd_vectors, F.col("vec_id") % 50 == 0)
    assert sorted((tuple(r) for r in found.collect()), key=str) == brute_matches(odd_vectors.collect(), 50, 5)


def test_fewer_vectors_than_matches(spark, odd_vectors):
    few = odd_vectors.where("vec_id in (0, 1, 2)")
    assert best_matches(few, F.col("vec_id") == 0).count() == 2
    assert best_matches(few.where("vec_id = 0"), F.col("vec_id") == 0).count() == 0


def test_large_products_are_exact():
    a = np.floor(np.random.default_rng(3).uniform(-2 ** 28, 2 ** 28, (50, 64)))
    exact = [sum(int(x) * int(y) for x, y in zip(p, q)) for p, q in zip(a, a[::-1])]
    assert exact_products(a, a[::-1]).tolist() == exact


def check_whitening(vectors, components):
    model = fit_whitening(vectors)
    out = whiten(vectors, model).collect()
    good = whole(vectors.collect(), 1024)
    x = np.array([[c + 100_000 for c in v] for _, v in good], dtype=object)
    n, sums = len(x), x.sum(0)
    centred = ((n * x - sums) / n).astype(float)
    variances, axes = np.linalg.eigh(centred.T @ centred / n)
    variances, axes = variances[::-1][:components], axes[:, ::-1][:, :components]
    signs = np.sign((axes * model.axes).sum(0))
    expected = centred @ (axes * signs) / np.sqrt(variances)
    assert len(out) == n * components and {r.n for r in out} == {n}
    assert sorted({(r.component, round(r.explained, 9)) for r in out}) == [
        (i + 1, round(v / centred.var(0).sum(), 9)) for i, v in enumerate(variances)]
    deviations = ((n * x - sums) ** 2).sum(1)
    key = lambda r: (str(r[0]), r[1], r[2], round(r[3], 5))
    rows = sorted(((r.vec_id, r.component, r.deviation, r.whitened) for r in out), key=key)
    wanted = sorted(((i, c + 1, deviations[row], expected[row, c]) for row, (i, _) in enumerate(good)
                     for c in range(components)), key=key)
    assert [r[:3] for r in rows] == [r[:3] for r in wanted]
    assert np.allclose([r[3] for r in rows], [r[3] for r in wanted], atol=1e-6)
    assert all(r.identity_error < 1e-7 for r in out)


def test_whitening_equals_eigenvectors(odd_vectors):
    check_whitening(odd_vectors, 8)


def test_whitening_of_dependent_columns(spark):
    points = [(i, [c, 2 * c, float(i % 7), 3.0, float(i % 7) - c]) for i, c in enumerate(map(float, range(90)))]
    check_whitening(spark.createDataFrame(points, "vec_id long, embedding array<double>"), 2)


def test_whitening_without_variance(spark):
    same = spark.createDataFrame([(i, [0.5, 0.25]) for i in range(9)], "vec_id long, embedding array<float>")
    assert whiten(same, fit_whitening(same)).count() == 0


def test_empty_vector_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert best_matches(none, F.col("vec_id") == 0).count() == 0
    assert whiten(none, fit_whitening(none)).count() == 0
