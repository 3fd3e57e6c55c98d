"""Quality classifier: trees on known rules, odd texts, held-out accuracy."""

from __future__ import annotations

import os

import numpy as np

from telcolake.llm.boosting import fit_trees
from telcolake.llm.quality import HELD_OUT, document_quality, fit_quality, score_quality, statistics


def test_trees_learn_an_interaction():
    rng = np.random.default_rng(1)
    x = rng.random((4000, 3))
    y = ((x[:, 0] > 0.3) ^ (x[:, 2] > 0.6)).astype(float)
    trees = fit_trees(x[:3000], y[:3000])
    assert np.mean((trees.predict(x[3000:]) > 0.5) == y[3000:]) > 0.97


def test_one_class_or_no_rows_gives_a_constant():
    assert fit_trees(np.zeros((0, 2)), np.zeros(0)).predict(np.ones((3, 2))).tolist() == [0.5] * 3
    assert len(set(fit_trees(np.eye(4), np.ones(4)).predict(np.eye(4)))) == 1


def test_odd_texts_have_defined_statistics():
    texts = [b"", b" \n\n", "é".encode(), b"| | |", b"A" * 100_000, b"word " * 50_000]
    made = np.array([statistics(t) for t in texts])
    assert np.isfinite(made).all() and not made[0].any() and not made[1].any()


def test_rows_are_kept_whole(spark, documents):
    docs = documents([(1, None), (2, ""), (2, ""), (None, "a b")]).withColumn("quality_score", docs_lit())
    labels = spark.createDataFrame([(None, 1), (5, None)], "doc_id long, quality int")
    scored = score_quality(docs, fit_quality(docs, labels))
    assert scored.select("row.*").columns == docs.columns
    assert sorted(r.quality_score for r in scored.collect()) == [0.5] * 4
    assert score_quality(docs.limit(0), fit_quality(docs.limit(0), labels)).count() == 0


def docs_lit():
    """A text column whose name clashes with the score."""
    from pyspark.sql import functions as F

    return F.lit("a column of this name may exist already")


def test_held_out_accuracy(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{base}/labels.parquet")
    rows = document_quality(spark, base).where("held_out").join(labels, "doc_id").select("predicted", "quality").collect()
    assert len(rows) > 500 and HELD_OUT == (4, 2)
    good = [r.predicted for r in rows if r.quality == 1]
    bad = [r.predicted for r in rows if r.quality == 0]
    assert sum(good) / len(good) > 0.97 and sum(bad) / len(bad) < 0.05
