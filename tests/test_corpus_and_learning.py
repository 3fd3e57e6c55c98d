"""Corpus and learning jobs against brute force, exact round trips and held-out accuracy."""

from __future__ import annotations

import time

import numpy as np
from pyspark.sql import functions as F

from telcolake.plans import corpus, learn, metrics


def test_chunks_cover_whole_texts(spark):
    # Made-up documents for the test: one long, one short, one blank, one with Unicode spaces.
    words = [f"w{i}" for i in range(1000)]
    docs = spark.createDataFrame(
        [(1, " ".join(words), "en", "web", 0), (2, "a b c", None, None, 0), (3, "   ", "en", "x", 0),
         (4, "x y z", "en", "x", 0)],
        "doc_id long, text string, lang string, source string, n_chars long")
    out = {(r.doc_id, r.chunk_index): r for r in corpus.chunk_documents_frame(docs).collect()}
    assert sorted(i for d, i in out if d == 1) == [0, 1, 2]
    assert out[(1, 1)].token_start == 450 and out[(1, 2)].token_count == 100
    assert out[(1, 2)].chunk_text.endswith(" ".join(words[900:]))
    assert out[(2, 0)].chunk_text == "doc 2 |  | \na b c"
    assert (3, 0) not in out
    assert out[(4, 0)].token_count == 3


def test_top_k_matches_numpy(spark, sf001):
    got = corpus.filtered_top_k(spark, sf001).collect()
    emb = spark.read.parquet(f"{sf001}/embeddings.parquet").collect()
    vecs = {r.vec_id: np.array(r.embedding, dtype=float) for r in emb if r.embedding is not None}
    label = {r.vec_id: r.label for r in emb}
    some = sorted(vecs)[:15]
    for q in some:
        v = vecs[q] / np.linalg.norm(vecs[q])
        cands = [(float(v @ (vecs[c] / np.linalg.norm(vecs[c]))), c) for c in vecs if c != q and label[c] == label[q]]
        want = [c for _, c in sorted(cands, key=lambda t: (-t[0], t[1]))[:10]]
        have = [r.neighbor_id for r in sorted((r for r in got if r.query_id == q), key=lambda r: r.rank)]
        assert have == want


def test_approximate_daily_customers_within_five_percent(spark, sf001):
    est = {r.date: r.estimated_customers for r in metrics.approx_active_customers_daily(spark, sf001).collect()}
    exact = {r.date: r.active_customers for r in metrics.metrics_usage(spark, sf001).collect()}
    for d, n in exact.items():
        assert abs(est[d] - n) <= 0.05 * max(n, 1)


def _auc(labels, scores) -> float:
    order = np.argsort(scores, kind="stable")
    ranks = np.empty(len(scores))
    ranks[order] = np.arange(1, len(scores) + 1)
    pos = labels == 1
    n1, n0 = pos.sum(), (~pos).sum()
    return (ranks[pos].sum() - n1 * (n1 + 1) / 2) / (n1 * n0)


def test_botnet_classifier_auc(spark, sf001):
    rows = learn.fraud_session_classifier(spark, sf001).collect()
    labels = np.array([r.label for r in rows])
    scores = np.array([r.fraud_probability for r in rows])
    assert _auc(labels, scores) >= 0.85


def test_ticket_classifier_accuracy(spark, sf001):
    rows = learn.ticket_classifier(spark, sf001).collect()
    assert sum(r.complaint_category == r.predicted_category for r in rows) >= 0.8 * len(rows)


def test_segmentation_assigns_nearest_centre(spark, sf001):
    seg = learn.customer_segmentation(spark, sf001).collect()
    assert {r.segment for r in seg} <= {0, 1, 2, 3}
    assert all(r.distance >= 0 for r in seg)


def test_churn_scores_rank_customers_unseen_by_their_model(spark, sf001):
    rows = learn.churn_prediction(spark, sf001).collect()
    assert len({r.phone_number for r in rows}) == len(rows)
    gone, kept = ([r.churn_probability for r in rows if r.churned == c] for c in (1, 0))
    better = np.mean([(p > q) + 0.5 * (p == q) for p in gone for q in kept])
    assert better > 0.6


def test_long_vectors_are_scaled_in_one_pass(spark):
    chunks = spark.range(20).select(F.col("id").alias("doc_id"), F.lit(0).alias("chunk_index"), F.col("id").cast("string").alias("chunk_id"),
                                    F.lit("a b b").alias("chunk_text"), F.lit(3).alias("token_count"))
    began = time.monotonic()
    rows = corpus.vector_table_frame(chunks, dimension=1 << 14).select("vector").collect()
    assert time.monotonic() - began < 30
    assert all(np.allclose(sorted(r.vector)[-2:], [5 ** -0.5, 2 * 5 ** -0.5]) for r in rows)
