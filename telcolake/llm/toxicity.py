"""Toxicity scores from a learned lexicon, misspellings of its terms, and their context."""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telcolake.llm.boosting import Trees, fit_trees
from telcolake.llm.lexicon import Matcher, build_matcher
from telcolake.llm.rows import map_batches, read_table
from telcolake.llm.samples import in_fold, labelled_sample
from telcolake.session import reliable_checkpoint

HELD_OUT = (5, 0)
WORD = re.compile(r"(?:[^\W_]|[*@$])+")
QUOTES = '"“”„«»‟'
WINDOW = 80
QUOTED = 0.25
CROWDED = 0.25


def learn_terms(sample: DataFrame, evidence: float = 11.0, ratio: float = 3.0) -> list[tuple[str, float]]:
    """All words that mark toxic documents, strongest first, with their log-odds.

    A word counts once for each pair of neighbours that it has, so the copies
    of one text add nothing.  ``evidence`` is the least gain in log-likelihood
    over the share of toxic contexts in general.  The odds of a term must also
    be over ``ratio`` times the general ones, which a term can reach at any share.
    """

    def run(batch: pa.RecordBatch) -> Iterator[pa.Table]:
        for text, label in zip(batch.column(0), batch.column(1)):
            words = WORD.findall((text.as_py() or "").lower())
            around = {w: a + "\0" + b for a, w, b in zip(["", *words], words, [*words[1:], ""]) if 2 < len(w) <= 40}
            yield pa.table({
                "word": pa.array(list(around), pa.string()), "label": pa.array([label.as_py()] * len(around), pa.int32()),
                "around": pa.array([xxhash.xxh3_64_intdigest(a) >> 1 for a in around.values()], pa.int64()),
            })

    contexts = map_batches(sample, run, "word string, label int, around long").groupBy("word", "around").agg(F.max("label").alias("label"))
    counts = reliable_checkpoint(contexts.groupBy("word").agg(F.sum("label").alias("bad"), F.count("*").alias("n")))
    total = counts.agg(F.sum("bad"), F.sum("n")).first()
    if not total[0] or total[0] == total[1]:
        return []
    share = total[0] / total[1]
    good = F.col("n") - F.col("bad")
    gain = F.col("bad") * F.log(F.col("bad") / (F.col("n") * share)) + F.when(good > 0, good * F.log(good / (F.col("n") * (1 - share)))).otherwise(0.0)
    odds = F.log((F.col("bad") + 0.5) / (good + 0.5)) + float(np.log((1 - share) / share))
    found = counts.where(F.col("bad") * (1 - share) > ratio * good * share).withColumn("gain", gain).where(F.col("gain") >= evidence)
    return [(r.word, r.odds) for r in found.orderBy(F.desc("gain"), "word").select("word", odds.alias("odds")).collect()]


def context_scores(points: np.ndarray, places: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """How much each match counts, by the ``WINDOW`` characters on either side within its text.

    A term between quotation marks is probably cited and counts a quarter;
    other terms close by make abuse more likely and add a quarter each, up to two.
    """
    quotes = np.isin(points, np.array([ord(q) for q in QUOTES], dtype=np.uint32))
    seen = np.concatenate([[0], np.cumsum(quotes)])
    low, high = np.maximum(places - WINDOW, first), np.minimum(places + WINDOW, last)
    opened = (seen[places] - seen[low]) % 2 == 1
    cited = opened & (seen[high] > seen[places])
    crowd = np.searchsorted(places, high) - np.searchsorted(places, low) - 1
    return np.where(cited, QUOTED, 1 + CROWDED * np.minimum(crowd, 2))


def text_features(texts: Sequence[str], matcher: Matcher, odds: np.ndarray) -> np.ndarray:
    """Eight numbers per text: matches, exact and misspelt, by number, weight and density."""
    ends = np.cumsum([len(t) + 1 for t in texts])
    points = np.frombuffer((" ".join(texts) + " ").encode("utf-32-le"), dtype=np.uint32)
    starts, word, term, misspelt = matcher.find(points)
    place = starts[word]
    owner = np.searchsorted(ends, place, side="right")
    weight = odds[term] * context_scores(points, place, np.append(0, ends)[owner], ends[owner] - 1)
    words = np.bincount(np.searchsorted(ends, starts, side="right"), minlength=len(texts))
    columns = []
    for chosen in (~misspelt, misspelt):
        total = np.bincount(owner[chosen], weight[chosen], len(texts))
        top = np.zeros(len(texts))
        np.maximum.at(top, owner[chosen], weight[chosen])
        columns += [total, top, 100 * total / np.maximum(words, 1)]
    return np.stack([*columns, np.bincount(owner, minlength=len(texts)), np.log1p(words)], axis=1)


class ToxicityModel:
    """Terms with their log-odds, and trees over the features of a text.

    The automaton follows from the terms and is built once per process.
    """

    def __init__(self, terms: list[tuple[str, float]], trees: Trees | None = None):
        self.terms, self.odds, self.trees = tuple(t for t, _ in terms), np.array([o for _, o in terms]), trees

    def features(self, texts: pa.Array) -> np.ndarray:
        strings, made = [t.as_py() or "" for t in texts], []
        for at in range(0, len(strings), 250):
            made.append(text_features(strings[at : at + 250], _matcher(self.terms), self.odds))
        return np.concatenate(made) if made else np.zeros((0, 8))


_matcher = functools.lru_cache(maxsize=2)(build_matcher)


def fit_toxicity(docs: DataFrame, labels: DataFrame, held_out: tuple[int, int] = HELD_OUT, limit: int = 10_000) -> ToxicityModel:
    """Learn terms and trees from ``labels.toxic`` on at most ``limit`` labelled documents outside the held-out fold."""
    sample = reliable_checkpoint(labelled_sample(docs, labels, "toxic", held_out, limit))
    model = ToxicityModel(learn_terms(sample))

    def run(batch: pa.RecordBatch) -> pa.Table:
        return pa.table({"x": pa.array(list(model.features(batch.column(0))), pa.list_(pa.float64())), "label": batch.column(1)})

    rows = map_batches(sample, run, "x array<double>, label int").toArrow()
    x = np.array(rows["x"].to_pylist()).reshape(-1, 8)
    order = np.lexsort(x.T)
    return ToxicityModel(list(zip(model.terms, model.odds)), fit_trees(x[order], rows["label"].to_numpy()[order].astype(float), rounds=40, depth=3, least=1.0))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` as struct ``row`` beside ``toxicity``, the probability that a text is toxic.

    The whole text counts; a null text is scored as an empty one.
    """

    def run(batch: pa.RecordBatch) -> pa.Table:
        return pa.table({"row": batch.column(0), "toxicity": model.trees.predict(model.features(batch.column(0).field("text")))})

    framed = docs.select(F.struct("*").alias("row"))
    return map_batches(framed, run, f"row {framed.schema['row'].dataType.simpleString()}, toxicity double")


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Score every document, flag toxic ones (0.5 or more) and mark those held out of the training."""
    docs, labels = read_table(spark, base, "documents"), read_table(spark, base, "labels")
    scored = score_toxicity(docs.select("doc_id", "text"), fit_toxicity(docs, labels))
    return scored.select(
        "row.doc_id", in_fold(F.col("row.doc_id"), *HELD_OUT).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )
