"""Exact top-k on bit slices against brute force."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from telcolake.llm.bitslices import BitSlices, add_bitmaps, document_top_products, top_inner_products


def test_bitmap_addition():
    rng = np.random.default_rng(1)
    inputs = {p: rng.integers(0, 1 << 63, (n, 3)).astype(np.uint64) for p, n in ((0, 7), (1, 1), (4, 5))}
    bits = {p: np.unpackbits(s.view(np.uint8), bitorder="little").reshape(len(s), -1) for p, s in inputs.items()}
    want = sum(b.sum(axis=0, dtype=np.int64) << p for p, b in bits.items())
    got = np.zeros(192, dtype=np.int64)
    for p, digit in enumerate(add_bitmaps(inputs)):
        if digit is not None:
            got += np.unpackbits(digit.view(np.uint8), bitorder="little").astype(np.int64) << p
    assert (got == want).all()


def test_highest_scores_with_ties():
    rng = np.random.default_rng(2)
    for n, high in ((1, 3), (63, 2), (64, 5), (700, 300)):
        rows = rng.integers(-high, high, (n, 6))
        for query in (*rng.integers(-high, high, (20, 6)), np.zeros(6, dtype=np.int64)):
            scores = rows @ query
            want = np.lexsort((np.arange(n), -scores))[:9]
            at, score = BitSlices(rows).highest(query, 9)
            assert set(at) == set(want) and (score == scores[at]).all()


def test_matches_brute_force_on_a_table(spark, sf0001):
    table = {r.vec_id: [math.floor(256 * x) for x in r.embedding] for r in spark.read.parquet(f"{sf0001}/embeddings.parquet").collect()}
    ids, rows = np.array(sorted(table)), np.array([table[i] for i in sorted(table)])
    want = set()
    for q in ids[ids % 50 == 0]:
        scores = rows @ np.array(table[q])
        best = [i for i in np.lexsort((ids, -scores)) if ids[i] != q][:5]
        want |= {(int(q), rank, int(ids[i]), int(scores[i])) for rank, i in enumerate(best, 1)}
    assert {tuple(r) for r in document_top_products(spark, sf0001).collect()} == want


def test_odd_vectors(spark):
    nan = float("nan")
    rows = [(0, [0.0, 0.0]), (50, [0.5, -0.1]), (50, [0.5, -0.1]), (3, [0.5, 0.0]), (1, [0.5, 0.0]), (4, None), (5, [nan, 1.0]),
            (6, [None, 1.0]), (None, [1.0, 1.0]), (7, [])]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], "vec_id long, embedding array<float>, block int, rank string")
    got = sorted(tuple(r) for r in top_inner_products(table, F.col("vec_id") % 50 == 0, k=2).collect())
    assert got == [(0, 1, 1, 0), (0, 2, 3, 0), (50, 1, 1, 128 * 128), (50, 2, 3, 128 * 128)]
    assert top_inner_products(table.limit(0), F.col("vec_id") % 50 == 0, k=2).count() == 0
