"""Nearest neighbours by posting lists against brute force, and odd vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from telcolake.llm import postings
from telcolake.llm.postings import distances, fit_centres, lift, lists_to_open, nearest_vectors
from telcolake.llm.vectors import best_of_rows

SCHEMA = "vec_id long, embedding array<float>, label int, v int, list string"


def brute_force(rows, k, every):
    """The ``k`` largest inner products of each query among all other ids, ties to the smaller id."""
    table = {i: np.array(v, dtype=np.float32).astype(float) for i, v, *_ in rows}
    return {
        q: sorted(((-(table[q] @ v), i) for i, v in table.items() if i != q))[:k] for q in table if q % every == 0
    }


def test_best_of_rows_breaks_ties_by_column():
    scores = np.array([[1.0, 3, 3, 3, 0], [5, 5, 5, 5, 5]])
    row, column = best_of_rows(scores, 2)
    assert list(zip(row, column)) == [(0, 1), (0, 2), (1, 0), (1, 1)]
    assert len(best_of_rows(np.zeros((0, 3)), 2)[0]) == 0


def test_graph_finds_the_nearest_centres():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(6000, 8))
    centres = fit_centres(x, 10.0, 300)
    lifted = lift(x[:500], 10.0)
    best, far = centres.nearest(lifted, 16)
    true = np.linalg.norm(lifted[:, None] - centres.points, axis=2)
    assert np.mean(best[:, 0] == true.argmin(axis=1)) > 0.97 and (np.diff(far, axis=1) >= 0).all()
    sizes = np.bincount(true.argmin(axis=1), minlength=300)
    assert sizes.max() < 20


def test_distance_and_contents_decide_how_many_lists_open():
    rng = np.random.default_rng(4)
    centres = fit_centres(rng.normal(size=(3000, 6)), 6.0, 60)
    x, held = lift(rng.normal(size=(200, 6)), 6.0), np.full(60, 5)
    far = distances(x, centres.points)
    for reach, need in ((1.5, 0), (1.0, 43), (9.0, 0)):
        row, _, at = lists_to_open(centres, x, reach, held, need, 4)
        want = np.maximum((far <= reach * far.min(axis=1, keepdims=True)).sum(axis=1), -(-need // 5))
        got = np.bincount(row, minlength=200)
        assert np.mean(got == want) > 0.97 and got.max() > 8 and at.max() == got.max() - 1


def test_small_lists_still_give_k_answers(spark, monkeypatch):
    monkeypatch.setattr(postings, "LIST_SIZE", 3)
    x = np.random.default_rng(5).normal(size=(600, 6))
    table = spark.createDataFrame([(i, v.tolist(), 0, 1, "x") for i, v in enumerate(x)], SCHEMA)
    got = nearest_vectors(table, F.col("vec_id") % 20 == 0, k=10, recall=0.01).groupBy("query_id").count().collect()
    assert len(got) == 30 and all(r["count"] == 10 for r in got)


def test_recall_and_ties(spark):
    rng = np.random.default_rng(2)
    middles = rng.normal(size=(30, 12))
    x = middles[rng.integers(0, 30, 6000)] + 0.4 * rng.normal(size=(6000, 12))
    x *= rng.uniform(0.5, 2, size=(6000, 1))
    x[1000:3000] = x[7]
    rows = [(i, v.tolist(), 0, 1, "x") for i, v in enumerate(x)]
    got: dict = {}
    for r in nearest_vectors(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 50 == 0, k=10).orderBy("rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    want = brute_force(rows, 10, 50)
    assert got.keys() == want.keys() and all(len(v) == 10 for v in got.values())
    hits = [len({i for i, _ in got[q]} & {i for _, i in want[q]}) for q in want]
    assert np.mean(hits) >= 9
    assert [i for i, _ in got[1000]] == [i for _, i in want[1000]]
    assert all(abs(score - x[q].astype(np.float32).astype(float) @ x[i].astype(np.float32)) < 1e-9 for q in got for i, score in got[q][:2])


def test_odd_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (20, [0.5, 1.0]), (20, [0.5, 1.0]), (3, [0.0, 0.0]), (40, None), (5, [nan, 1.0]), (60, [inf, 1.0]),
            (7, [None, 1.0]), (8, []), (9, [1.0]), (None, [1.0, 1.0]), (11, [-1.0, 0.0])]
    table = spark.createDataFrame([(*r, 1, 2, "x") for r in rows], SCHEMA)
    got = sorted((r.query_id, r.rank, r.vec_id, r.score) for r in nearest_vectors(table, F.col("vec_id") % 20 == 0, k=5).collect())
    assert got == [(0, 1, 20, 0.5), (0, 2, 11, -1.0), (20, 1, 0, 0.5), (20, 2, 11, -0.5)]
    assert nearest_vectors(table.limit(0), F.col("vec_id") % 20 == 0, k=5).count() == 0
