"""Toxicity: the word automaton against edit distances, context scores, held-out accuracy."""

from __future__ import annotations

import os
import random

import numpy as np

from telcolake.llm.lexicon import build_matcher
from telcolake.llm.toxicity import ToxicityModel, document_toxicity, fit_toxicity, learn_terms, score_toxicity, text_features


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_automaton_matches_edit_distance():
    rng = random.Random(1)
    terms = ["stupid", "stupor", "scum", "élanx", "aaaaa"]
    matcher = build_matcher(terms)
    words = ["stupid", "stuupid", "stpid", "stu*id", "scum", "scam", "aaaa", "aaaaaa", "aaa", "x"]
    for _ in range(3000):
        word = list(rng.choice(terms))
        for _ in range(rng.randint(0, 3)):
            at = rng.randrange(len(word) + 1)
            word[at : at + rng.randint(0, 1)] = rng.choice(["", "s", "u", "é", "z", "7"])
        words.append("".join(word) or "q")
    text = " ".join(words).upper().replace("É", "é")
    _, word, term, misspelt = matcher.find(np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32))
    got = dict(zip(word.tolist(), zip(term.tolist(), misspelt.tolist())))
    for i, w in enumerate(words):
        near = [(edits(w, t), k) for k, t in enumerate(terms) if edits(w, t) <= (len(t) > 4)]
        want = (min(near)[1], min(near)[0] == 1) if near else None
        assert got.get(i) == want, w


def test_quotation_counts_less_than_abuse():
    # The texts are made up for the test.
    matcher, odds = build_matcher(["stupid"]), np.array([4.0])
    plain, cited, near, none = text_features(["you are stupid", 'he wrote “stupid” there', "you are stupld", ""], matcher, odds)
    assert plain[0] == 4 and cited[0] == 1 and near[0] == 0 and near[3] == 4 and not none.any()


def test_odd_rows_and_missing_labels(spark, documents):
    docs = documents([(None, None), (1, ""), (1, ""), (2, "x" * 100_000)]).selectExpr("*", "1 as toxicity", "2 as row")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    scored = score_toxicity(docs, fit_toxicity(docs, labels))
    assert scored.select("row.*").columns == docs.columns and {r.toxicity for r in scored.collect()} == {0.5}
    assert score_toxicity(docs.limit(0), ToxicityModel([], fit_toxicity(docs, labels).trees)).count() == 0


def test_terms_are_learned_when_half_the_labels_are_toxic(spark, documents):
    # The texts and the abusive word are made up for the test.
    rng = random.Random(3)
    words = [f"word{chr(97 + i)}{chr(97 + j)}" for i in range(20) for j in range(20)]
    texts = [[*rng.sample(words, 9), "grubnok" if i % 2 else "neighbour"] for i in range(200)]
    docs = documents([(i, " ".join(rng.sample(t, 10))) for i, t in enumerate(texts)])
    model = fit_toxicity(docs, spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, toxic int"))
    assert model.terms == ("grubnok",)
    assert all((r.toxicity > 0.5) == (r.row.doc_id % 2 == 1) for r in score_toxicity(docs, model).collect())


def test_every_term_with_enough_evidence_is_kept(spark):
    # The words and labels are made up for the test.
    rng = random.Random(4)
    words = [[f"{kind}{i}" for i in range(450)] for kind in ("mild", "rude")]
    sample = spark.createDataFrame([(" ".join(rng.sample(words[i % 2], 450)), i % 2) for i in range(80)], "text string, label int")
    assert {t for t, _ in learn_terms(sample)} == set(words[1])


def test_held_out_accuracy(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{base}/labels.parquet")
    rows = document_toxicity(spark, base).where("held_out").join(labels, "doc_id").select("predicted", "toxic").collect()
    toxic, clean = ([r.predicted for r in rows if r.toxic == k] for k in (1, 0))
    assert len(toxic) > 50 and sum(toxic) / len(toxic) > 0.85 and sum(clean) / len(clean) < 0.01
