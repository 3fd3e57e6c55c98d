"""Language identification: machines, families, odd texts, held-out accuracy."""

from __future__ import annotations

import numpy as np

from telcolake.llm.language import document_languages, fit_languages, fit_svm, group_languages, predict_languages, sample_by_language


def test_machine_separates_classes_of_unequal_size():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(2000, 20)).astype(np.float32)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    positive = x[:, 0] > 0.4
    w = fit_svm(x, positive)
    assert np.mean((x @ w[:-1] + w[-1] > 0) == positive) > 0.9


def test_close_languages_form_families():
    centres = np.array([[1, 0.1, 0], [0.1, 1, 0], [1, 0.2, 0.1], [0.2, 1, 0.1]])
    assert sorted(sorted(f) for f in group_languages(centres)) == [[0, 2], [1, 3]]


def test_odd_texts(spark, documents):
    docs = documents([(None, None, "en"), (1, "", None), (2, "123 !", "en"), (3, "É", "fr"), (4, "the cat", "en"), (4, "the cat", "en"),
                      (7, "½ ²", "en"), (8, "①②", "en"), (9, "the cat " * 100_000, "en")])
    docs = docs.selectExpr("*", "1 as predicted", "2 as row")
    model = fit_languages(docs)
    got = {(r.row.doc_id, r.predicted) for r in predict_languages(docs, model).collect()}
    assert {(None, "und"), (1, "und"), (2, "und"), (3, "fr"), (4, "en"), (7, "und"), (8, "und"), (9, "en")} == got
    assert {r.predicted for r in predict_languages(docs, fit_languages(docs.limit(0))).collect()} == {"und"}


def test_samples_are_bounded(spark):
    known = spark.range(20_000).selectExpr("id as doc_id", "case when id % 10 < 8 then 'en' else concat('x', id % 40) end as lang")
    got = {r.lang: r["count"] for r in sample_by_language(known, 300, 100_000).groupBy("lang").count().collect()}
    assert len(got) == 9 and set(got.values()) == {300}
    assert sample_by_language(known, 300, 900).count() == 900


def test_held_out_accuracy(spark, sf001):
    got = document_languages(spark, sf001).where("held_out").join(spark.read.parquet(f"{sf001}/documents.parquet"), "doc_id")
    rows = got.where("lang is not null and lang_pred <> 'und'").select("lang", "lang_pred", "score").collect()
    assert len(rows) > 100 and all(0 <= r.score <= 1 for r in rows)
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97
