"""Repeated word passages against a brute-force version."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np

from telcolake.llm.passages import document_passages, drop_repeated_passages
from telcolake.llm.superkmers import window_runs


def plain(rows, k):
    """Words kept per row, by counting every window in memory."""
    texts = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t in rows]
    seen = Counter(tuple(w[i : i + k]) for w in texts for i in range(len(w) - k + 1))
    result = []
    for w in texts:
        gone = {j for i in range(len(w) - k + 1) if seen[tuple(w[i : i + k])] > 1 for j in range(i, i + k)}
        result.append((len(w), [x for j, x in enumerate(w) if j not in gone]))
    return result


def odd_rows(seed: int):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(60)] + ["é", "—", " ", " x"]
    passage = rng.choices(vocabulary, k=60)
    rows = [(1, None), (2, ""), (None, " \n\t "), (None, "x " * 200), (4, "y z " * 60), (5, " ".join(passage)), (5, " ".join(passage))]
    for i in range(60):
        text = rng.choices(vocabulary, k=rng.choice([3, 34, 35, 36, 120, 400]))
        if i % 3 == 0:
            cut = rng.randrange(40)
            text[10:10] = passage[cut // 2 : cut // 2 + rng.choice([20, 34, 35, 36, 50])]
        if i % 5 == 0 and i:
            other = rows[-1][1].split()
            other[len(other) // 2 :: 50] = ["edited"] * len(other[len(other) // 2 :: 50])
            text = other
        rows.append((100 + i, rng.choice([" ", "\n", " \t"]).join(text)))
    return rows


def test_matches_brute_force(spark, documents):
    for k, seed in ((35, 1), (5, 2)):
        rows = odd_rows(seed)
        got = drop_repeated_passages(documents(rows), k).collect()
        key = lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or "")
        got.sort(key=lambda r: key((r.row.doc_id, r.row.text)))
        rows.sort(key=key)
        for r, source, (n, kept) in zip(got, rows, plain(rows, k), strict=True):
            assert (r.row.text, r.n_words, r.n_removed) == (source[1], n, n - len(kept))
            assert re.findall(r"[^\x20\x09-\x0D]+", r.kept or "") == kept
            assert r.n_removed or r.kept == source[1]


def test_runs_cover_all_windows_once():
    rng = np.random.default_rng(3)
    for n in (34, 35, 36, 500):
        runs = window_runs(rng.integers(0, 9, n).astype(np.uint64), 35, 8)
        assert (runs is None) == (n < 35)
        if runs:
            assert runs.windows.sum() == n - 34 and runs.start[0] == 0
            assert (runs.start[1:] == np.cumsum(runs.windows)[:-1]).all()


def test_empty_table_and_clashing_columns(spark, documents):
    docs = documents([(1, "a " * 80)]).selectExpr("*", "1 as marks", "2 as bucket", "3 as kept", "4 as row")
    got = drop_repeated_passages(docs).collect()
    assert got[0].row.asDict().keys() == set(docs.columns) and got[0].n_removed == 80
    assert drop_repeated_passages(docs.limit(0)).count() == 0


def test_digest_of_whole_table(spark, sf0001):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    want = {i: (n, n - len(kept), hashlib.sha256(" ".join(kept).encode()).hexdigest())
            for (i, _), (n, kept) in zip(rows, plain(rows, 35))}
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in document_passages(spark, sf0001).collect()}
    assert got == want
