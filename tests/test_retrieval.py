"""Reranked chunks equal a plain BM25 ranking, and encoders passed by the caller load once per task."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from telcolake.plans import corpus


def made_up(spark):
    """Chunks of random made-up words, some frequent and some rare, with labels for some documents."""
    draw = random.Random(3)
    words = [f"w{i}" for i in range(60)]
    shares = [1 / (i + 1) for i in range(60)]
    texts = [" ".join(draw.choices(words, shares, k=draw.randint(5, 40))) for _ in range(400)]
    chunks = [(f"{i}_chunk_0", i, len(t.split()), t) for i, t in enumerate(texts)]
    queries = [(q, " ".join(draw.sample(words, 5))) for q in range(12)] + [(12, "w0"), (13, "unknown"), (14, None)]
    labels = [(i, i % 3 == 0 and 1 or 0, i % 7 == 0 and 1 or 0) for i in range(0, 400, 2)]
    return (spark.createDataFrame(queries, "item_id long, text string"),
            spark.createDataFrame(chunks, "chunk_id string, doc_id long, token_count long, chunk_text string"),
            spark.createDataFrame(labels, "doc_id long, quality int, toxic int"), queries, chunks, labels)


def plainly(queries, chunks, labels, budget):
    bags = {c: Counter(re.findall(r"\w+", t)) for c, _, _, t in chunks}
    mean = sum(n for _, _, n, _ in chunks) / len(chunks)
    df = Counter(w for bag in bags.values() for w in bag)
    boost = {d: 0.5 if toxic else 1.2 if quality else 0.8 for d, quality, toxic in labels}
    taken = {}
    for q, text in queries:
        scored = []
        for c, d, n, _ in chunks:
            shared = [w for w in set((text or "").split()) if bags[c][w]]
            bm25 = sum(math.log(1 + (len(chunks) - df[w] + 0.5) / (df[w] + 0.5)) * bags[c][w] * 2.2 / (
                bags[c][w] + 1.2 * (0.25 + 0.75 * n / mean)) for w in shared)
            if shared:
                scored.append((-round(bm25 * (1 + 0.1 * len(shared)) * boost.get(d, 1.0), 9), c, n))
        total = 0
        for rank, (score, c, n) in enumerate(sorted(scored), 1):
            total += n
            if rank == 1 or total <= budget:
                taken[q, rank] = c, -score
    return taken


def test_reranking_equals_plain_bm25(spark):
    queries, chunks, labels, *rows = made_up(spark)
    got = {(r.query_id, r["rank"]): (r.chunk_id, round(r.score, 9)) for r in corpus.rerank_context_frame(queries, chunks, labels, budget=60).collect()}
    want = plainly(*rows, budget=60)
    assert set(got) == set(want)
    for place, (chunk, score) in want.items():
        assert got[place][0] == chunk and math.isclose(got[place][1], score, abs_tol=1e-7)


def test_hopeless_chunks_are_not_scored(spark):
    queries, chunks, labels, *_ = made_up(spark)
    qterms = queries.selectExpr("item_id AS query_id", "explode(split(text, ' ')) AS term")
    weights = corpus.term_weights(qterms, chunks, 1.2, 0.75).cache()
    quality = labels.selectExpr("doc_id", "1.0D AS quality_boost")
    every = qterms.join(weights, "term").select("query_id", "chunk_id").distinct().count()
    some = corpus.hopeful_chunks(qterms, weights, quality, 60).count()
    assert 0 < some < every / 2


def test_chunk_texts_are_split_once(spark, tmp_path):
    queries, chunks, *_ = made_up(spark)
    reads = spark.sparkContext.accumulator(0)

    def counted(text):
        reads.add(1)
        return text

    queries.write.parquet(f"{tmp_path}/queries")  # so that Spark knows that they are few
    qterms = spark.read.parquet(f"{tmp_path}/queries").selectExpr("item_id AS query_id", "explode(split(text, ' ')) AS term")
    corpus.term_weights(qterms, chunks.withColumn("chunk_text", F.udf(counted)("chunk_text")), 1.2, 0.75).collect()
    assert reads.value == 400


def test_an_encoder_loads_once_per_task(spark):
    _, chunks, *_ = made_up(spark)
    loads = spark.sparkContext.accumulator(0)

    def load():
        loads.add(1)
        return lambda texts: np.array([[len(t), t.count("w1")] for t in texts])

    rows = corpus.encode_chunks(chunks.selectExpr("*", "0 AS chunk_index").repartition(3), load, 2, "lengths").collect()
    assert loads.value == 3 and len(rows) == 400
    texts = {r.chunk_id: r.chunk_text for r in chunks.collect()}
    assert all(r.vector == [len(texts[r.vector_id]), texts[r.vector_id].count("w1")] and r.model == "lengths" for r in rows)
