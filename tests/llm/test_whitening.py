"""Whitening against exact arithmetic in Python. The vectors are made up."""

import math

import numpy as np
import pytest

from weekdelta.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, component string, n int"


def test_bit_counts_give_exact_cross_products():
    rng = np.random.default_rng(3)
    for x in (rng.integers(-5, 5, (130, 3)), rng.integers(0, 1 << 40, (65, 4)), np.array([[7, -7]]), np.zeros((3, 2), int)):
        wide = x.astype(object)
        assert (whitening.cross_products(x.astype(np.int64)) == wide.T @ wide).all()


def test_whitened_vectors(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(300, 12)) @ rng.normal(size=(12, 12)) * np.linspace(.1, 1, 12)).astype(np.float32).tolist()
    vectors[7] = vectors[3]
    odd = [None, [None] * 12, [float("nan")] + [0.0] * 11, [float("inf")] * 12, []]
    frame = spark.createDataFrame([(i % 299, v, "x", 0) for i, v in enumerate(vectors + odd)], SCHEMA).repartition(5)
    found = whitening.whitened(frame).collect()
    assert len(found) == 8 * len(vectors)
    x = np.array([[math.floor(1024 * float(c)) + 100_000 for c in v] for v in vectors], object)
    sums, n = x.sum(axis=0), len(x)
    deviations = sorted(int(d) for d in ((n * x - sums) ** 2).sum(axis=1))
    covariance = np.cov(x.astype(float).T, bias=True)
    values = np.linalg.eigvalsh(covariance)[::-1]
    for k in range(1, 9):
        rows = [r for r in found if r.component == k]
        assert sorted(r.deviation for r in rows) == deviations and {r.n for r in rows} == {n}
        assert rows[0].explained == pytest.approx(values[k - 1] / values.sum(), rel=1e-9)
        assert rows[0].identity_error < 1e-9
    by_vector = {}
    for r in found:
        by_vector.setdefault((r.vec_id, r.deviation), []).append((r.component, r.whitened))
    w = np.array([[y for _, y in sorted(rows)] for rows in by_vector.values()])
    assert w.shape == (n, 8) and np.abs(np.cov(w.T, bias=True) - np.eye(8)).max() < 1e-9


def test_few_equal_or_no_vectors(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0], "x", 0), (None, [1.0, 2.0], "x", 0)], SCHEMA)
    assert {(r.component, r.n, r.deviation, r.whitened, r.explained) for r in whitening.whitened(same).collect()} \
        == {(1, 2, 0, 0.0, 0.0), (2, 2, 0, 0.0, 0.0)}
    for rows in ([], [(1, None, "x", 0), (2, [], "x", 0)]):
        assert whitening.whitened(spark.createDataFrame(rows, SCHEMA)).count() == 0
