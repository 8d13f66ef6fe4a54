"""Whitening against exact rational arithmetic; all vectors are made up."""

from __future__ import annotations

import math
import random
from fractions import Fraction

import numpy as np

from gamestream.llm.whitening import OFFSET, whiten

SCHEMA = "vec_id long, embedding array<float>, x int, id string, component double, n string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, 1, "a", 0.5, "b") for i, v in enumerate(vectors)], SCHEMA).repartition(3)


def grid(vector):
    return tuple(math.floor(64 * float(np.float32(c))) + OFFSET for c in vector)


def exact_covariance(points):
    n, size = len(points), len(points[0])
    mean = [Fraction(sum(p[i] for p in points), n) for i in range(size)]
    return mean, np.array([[float(sum((p[i] - mean[i]) * (p[j] - mean[j]) for p in points) / n) for j in range(size)] for i in range(size)])


def test_whitening_equals_exact_fit(spark):
    chance = random.Random(3)
    vectors = []
    for _ in range(150):
        a, b = chance.gauss(0, 2), chance.gauss(0, 1)
        vectors.append([a, a + b, 0.5 * b + chance.gauss(0, 0.3), chance.gauss(5, 0.2), chance.gauss(0, 0.1)])
    vectors += [vectors[0]] * 40 + [None, [], [1.0, None, 2.0, 3.0, 4.0], [float("nan")] * 5, [float("inf")] * 5, [1.0, 2.0]]
    good = vectors[:190]
    points = {grid(v) for v in good}
    mean, covariance = exact_covariance(list(points))
    values, directions = np.linalg.eigh(covariance)
    rows = whiten(table(spark, vectors), components=3).collect()
    assert len(rows) == 3 * len(good) and {r.n for r in rows} == {len(points)}
    by_component = {k: {r.vec_id: r for r in rows if r.component == k} for k in (1, 2, 3)}
    for k, found in by_component.items():
        centred = np.array([[float(x - m) for x, m in zip(grid(v), mean)] for v in good])
        want = centred @ directions[:, -k] / math.sqrt(values[-k])
        got = np.array([found[i].whitened for i in range(len(good))])
        assert np.allclose(got, want, atol=1e-9) or np.allclose(got, -want, atol=1e-9)
        assert math.isclose(found[0].explained, values[-k] / values.sum(), rel_tol=1e-9)
    n = len(points)
    for i, vector in enumerate(good):
        assert int(by_component[1][i].deviation) == sum((n * x - n * m) ** 2 for x, m in zip(grid(vector), mean))
    assert max(r.identity_error for r in rows) < 1e-9


def test_large_entries_and_flat_directions(spark):
    vectors = [[1e9, 0.0], [-1e9, 0.0], [3e9, 0.0]]
    rows = whiten(table(spark, vectors)).collect()
    points = [grid(v) for v in vectors]
    assert {r.component for r in rows} == {1}
    total = [sum(p[i] for p in points) for i in range(2)]
    assert {r.vec_id: int(r.deviation) for r in rows} == {i: sum((3 * x - s) ** 2 for x, s in zip(p, total)) for i, p in enumerate(points)}


def test_tables_without_spread_are_empty(spark):
    for vectors in ([], [None], [[1.0, 2.0]] * 3):
        assert whiten(table(spark, vectors)).count() == 0
