"""Suffix arrays against sorting, and removal of earlier strings against brute force."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pyarrow as pa

from telcolake.llm import bytestrings
from telcolake.llm.bytestrings import document_strings, drop_earlier_strings, earlier_offsets
from telcolake.llm.suffixes import suffix_array


def plain(rows, k):
    """(kept bytes, removed, spans) per row, by holding every string in memory."""
    texts = [(float("inf") if i is None else i, (t or "").encode()) for i, t, *_ in rows]
    first: dict = {}
    for i, t in texts:
        for a in range(len(t) - k + 1):
            first[t[a : a + k]] = min(first.get(t[a : a + k], i), i)
    result = []
    for i, t in texts:
        gone = [False] * len(t)
        for a in range(len(t) - k + 1):
            if first[t[a : a + k]] < i:
                gone[a : a + k] = [True] * k
        spans = sum(g and not (j and gone[j - 1]) for j, g in enumerate(gone))
        result.append((bytes(c for c, g in zip(t, gone) if not g), sum(gone), spans))
    return result


def test_suffix_array_matches_sorting():
    rng = random.Random(1)
    for n in [*range(9)] * 30 + [60, 300, 1500] * 10:
        text = [rng.randint(1, rng.choice([1, 2, 3, 9])) for _ in range(n)]
        assert suffix_array(text).tolist() == sorted(range(n), key=lambda i: text[i:])


def test_matches_brute_force(spark, documents):
    rng = random.Random(2)
    passages = ["".join(rng.choices("abcdé \n\0", k=rng.choice([30, 49, 50, 51, 90, 300]))) for _ in range(12)]
    rows = [(9, None), (8, ""), (None, passages[5]), (None, passages[5]), (7, "a" * 500), (6, "a" * 80), (5, "ab" * 90), (5, "ab" * 90)]
    for i in range(120):
        parts = [rng.choice(passages) if rng.random() < 0.5 else "".join(rng.choices("abcdefgh ", k=rng.randint(1, 150))) for _ in range(4)]
        rows.append((rng.choice([1000 - i, 2000 + i]), "".join(parts)))
    docs = documents(rows).selectExpr("*", "1 as rank", "2 as row", "3 as part")
    want = sorted(((*row, *made) for row, made in zip(rows, plain(rows, 50))), key=str)
    for crowd in (1 << 14, 2):
        kept = drop_earlier_strings(docs, crowd=crowd).collect()
        got = sorted(((r.row.doc_id, r.row.text, r.kept, r.n_removed, r.n_spans) for r in kept), key=str)
        assert [(a[0], a[1], bytes(a[2]), *a[3:]) for a in got] == want
    assert drop_earlier_strings(docs.limit(0)).count() == 0


def test_texts_are_shuffled_once_at_the_end(spark, documents, capsys):
    cut = drop_earlier_strings(documents([(i, "abc" * 30 + str(i % 3)) for i in range(9)]))
    capsys.readouterr()
    cut.explain("formatted")
    sent = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    assert len(re.findall(r"\b(?:row|text)#", " ".join(sent))) == 1


def test_digest_of_whole_table(spark, sf0001):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    want = {i: (len((t or "").encode()), removed, spans, hashlib.sha256(kept).hexdigest())
            for (i, t), (kept, removed, spans) in zip(rows, plain(rows, 50))}
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in document_strings(spark, sf0001).collect()}
    assert got == want


def test_only_shared_stretches_are_sorted(monkeypatch):
    rng = random.Random(3)
    same = "".join(rng.choices("abcdef", k=60))
    texts = [("".join(rng.choices("uvwxyz", k=n)) + same[a:b] + "".join(rng.choices("uvwxyz", k=400))).encode()
             for n, a, b in ((20, 0, 60), (30, 2, 60), (9, 0, 57), (200, 0, 9))]
    sorted_bytes, plain_windows = [], bytestrings.equal_windows
    monkeypatch.setattr(bytestrings, "equal_windows", lambda t, k: sorted_bytes.append(sum(map(len, t))) or plain_windows(t, k))
    found = earlier_offsets(pa.table({"bucket": [1] * 4, "digest": [0, 1, 2, 3], "low": [5, 7, 6, 1], "text": pa.array(texts, pa.binary())}), 50)
    whole = np.array([5, 7, 6, 1])
    want = {i: [o for o in range(len(t) - 49) if any(t[o : o + 50] in u for u, low in zip(texts, whole) if low < whole[i])] for i, t in enumerate(texts)}
    assert {r["digest"]: r["offsets"] for r in found.to_pylist()} == {i: o for i, o in want.items() if o}
    assert 0 < sum(sorted_bytes) <= 3 * 60
