"""Whitening: the factorisation against numpy's, results against a plain computation, odd vectors."""

from __future__ import annotations

import math
import os
from fractions import Fraction

import numpy as np
import pytest

from telcolake.llm.whitening import document_whitening, jacobi_columns, pivoted_cholesky, whiten

SCHEMA = "vec_id long, embedding array<float>, label int, x int, row string, whitened string"


@pytest.mark.parametrize("d, rank", [(1, 1), (5, 5), (8, 3), (33, 33), (64, 20)])
def test_eigenvectors_of_a_covariance(d, rank):
    rng = np.random.default_rng(d)
    a = rng.normal(size=(d, rank)) * 10.0 ** -rng.integers(0, 4, rank)
    a = a @ a.T
    l = pivoted_cholesky(a)
    assert np.allclose(l @ l.T, a, atol=1e-14 * np.trace(a)) and l.shape[1] <= d
    values, rows = jacobi_columns(l)
    assert np.allclose(values[:rank], np.linalg.eigvalsh(a)[::-1][:rank], rtol=1e-9, atol=1e-13 * values[0])
    assert np.allclose(rows @ rows.T, np.eye(len(rows)), atol=1e-9) or rank < d
    assert np.allclose(a @ rows[0], values[0] * rows[0], atol=1e-12 * values[0])


def test_small_eigenvalues_keep_their_digits():
    scale = np.diag([1.0, 1e-6])
    a = scale @ np.array([[1, 0.5], [0.5, 1]]) @ scale
    values, _ = jacobi_columns(pivoted_cholesky(a))
    assert math.isclose(values[1], 0.75e-12, rel_tol=1e-9)


def test_equals_a_plain_computation(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    table = {}
    for r in spark.read.parquet(f"{base}/embeddings.parquet").collect():
        if r.embedding and all(c is not None and math.isfinite(c) for c in r.embedding):
            table.setdefault(r.vec_id, []).append(tuple(math.floor(256 * c) for c in r.embedding))
    x = np.array(sorted({v for vs in table.values() for v in vs}), dtype=float)
    n, sums = len(x), x.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    got = document_whitening(spark, base).collect()
    assert len(got) == 4 * sum(map(len, table.values()))
    signs = {}
    for r in got:
        options = []
        for v in table[r.vec_id]:
            want = (np.array(v) - sums / n) @ vectors[:, -r.component] / math.sqrt(values[-r.component])
            exact = sum((n * c - int(s)) ** 2 for c, s in zip(v, sums))
            sign = signs.setdefault(r.component, 1 if want * r.whitened > 0 else -1)
            options.append(math.isclose(want * sign, r.whitened, abs_tol=1e-8) and exact == r.deviation)
        assert any(options) and r.n == n and r.identity_error < 1e-9
        assert math.isclose(r.explained, values[-r.component] / values.sum(), rel_tol=1e-9)


def test_odd_vectors(spark):
    rows = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [3.0, 2.0]), (3, None), (4, []), (5, [1.0, None]), (6, [float("nan"), 1.0]),
            (7, [float("inf"), 1.0]), (None, [1.0, 2.0]), (8, [1.0]), (9, [1e30, 2.0])]
    table = spark.createDataFrame([(i, v, 0, 1, "r", "w") for i, v in rows], SCHEMA)
    small = whiten(table.where("vec_id is null or vec_id < 9")).collect()
    assert sorted(str(r.row.vec_id) for r in small) == ["1", "1", "2", "None"]
    for r in small:
        assert r.n == 2 and math.isclose(abs(r.whitened[0]), 1) and r.whitened[1] is None and r.explained == [1, 0]
        assert Fraction(r.deviation) == 512**2
    assert whiten(table).count() == 5
    assert whiten(table.limit(0)).count() == 0
    alone = whiten(table.where("vec_id = 2")).collect()
    assert alone[0].whitened == [None, None] and alone[0].identity_error is None
