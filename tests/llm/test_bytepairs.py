"""Byte-pair encoding against the tokenizer library, and exact round trips."""

from __future__ import annotations

import base64
import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from telcolake.llm.bytepairs import document_tokens, encode_texts, round_trip, vocabulary

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def library():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(t): int(i) for t, i in map(bytes.split, file)}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def texts() -> list[str]:
    rng = random.Random(1)
    alphabet = ["'", "s", "t", "re", "ve", "ll", "d", "m", " ", " ", "\n", "\t", "\xa0", "1", "٣", "é", "é", "漢", "🙂", "!", "\0", " ", "'S", "S", "\x1c"]
    odd = ["", " ", "  ", "\n", " \n x", "'", "'s", "don't've 'tis ''s !'s \n's", "<|endoftext|>", "a" * 5000, " " * 3000 + "x", "=-" * 700]
    odd += ["".join(rng.choices("ABCDEFabcdef0123456789+/", k=3000)), "x" * 512 + " " + "xy" * 256 + "\x00"]
    return odd + ["".join(rng.choices(alphabet, k=rng.randint(1, 60))) for _ in range(4000)]


def test_ids_match_the_library_and_decode(library):
    codec = vocabulary()()
    made = list(codec.encode(texts()))
    for text, (ids, ends) in zip(texts(), made, strict=True):
        assert ids.tolist() == library.encode_ordinary(text), repr(text[:80])
        assert codec.decode(ids, ends) == text.encode()


def test_every_code_point_falls_in_the_library_class(library):
    codec = vocabulary()()
    text = "".join(f"a{chr(c)}1{chr(c)} " for c in range(0x20000) if not 0xD800 <= c < 0xE000)
    ids, _ = next(codec.encode([text]))
    assert np.array_equal(ids, np.array(library.encode_ordinary(text), dtype=np.uint32))


def test_whole_table(spark, sf0001, library):
    got = {r.doc_id: (r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in document_tokens(spark, sf0001).collect()}
    for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect():
        ids = np.array(library.encode_ordinary(r.text or ""), dtype="<u4")
        assert got[r.doc_id] == (len(ids), *(hashlib.sha256(x).hexdigest() for x in (ids.tobytes(), (r.text or "").encode())))


def test_odd_rows(spark, documents):
    docs = documents([(1, None), (None, ""), (2, "a b"), (2, "a b")]).selectExpr("*", "1 as ids", "2 as row")
    got = encode_texts(docs, vocabulary()).collect()
    assert [len(r.ids) for r in got] == [0, 0, 2, 2] and got[2].offsets == [1, 3]
    assert got[0].row.asDict().keys() == set(docs.columns)
    assert round_trip(docs.limit(0), vocabulary()).count() == 0
