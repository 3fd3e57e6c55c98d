"""Language identification: the family first, then one-versus-one support vector machines within it."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telcolake.llm.rows import map_batches, read_table
from telcolake.llm.samples import in_fold

HELD_OUT = (5, 0)
CELLS = 4096
BLANK = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256))
UNKNOWN = "und"


def letter_profile(text: str) -> np.ndarray:
    """Hashed counts of runs of two and three letters over the whole text, as a unit vector."""
    letters = np.frombuffer(b" " + text.lower().encode().translate(BLANK) + b"  ", dtype=np.uint8).astype(np.uint32)
    two = letters[:-2] * np.uint32(2654435761) + letters[1:-1] * np.uint32(40503)
    three = (two + letters[2:] * np.uint32(97531)) * np.uint32(2246822519)
    counts = np.bincount(np.concatenate([(two * np.uint32(3266489917)) >> np.uint32(20), three >> np.uint32(20)]), minlength=CELLS)
    profile = np.sqrt(counts, dtype=np.float32)
    return profile / max(np.linalg.norm(profile), 1e-9)


def fit_svm(x: np.ndarray, positive: np.ndarray, penalty: float = 1e-4, steps: int = 150) -> np.ndarray:
    """Weights and offset of a linear support vector machine with squared hinge loss.

    Accelerated gradient steps; both classes weigh the same, whatever their size.
    """
    x = np.append(x, np.ones((len(x), 1), dtype=x.dtype), axis=1)
    sign = np.where(positive, 1.0, -1.0).astype(x.dtype)
    share = np.where(positive, 0.5 / positive.sum(), 0.5 / (~positive).sum()).astype(x.dtype)
    w = ahead = np.zeros(x.shape[1], dtype=x.dtype)
    for t in range(steps):
        short = np.maximum(1 - sign * (x @ ahead), 0)
        after = ahead - (penalty * ahead - 2 * x.T @ (share * sign * short)) / (4 + penalty)
        w, ahead = after, after + t / (t + 3) * (after - w)
    return w


def group_languages(centres: np.ndarray) -> list[list[int]]:
    """Families of languages whose mean profiles are closer than languages are in general (average linkage)."""
    close = centres @ centres.T / np.outer(*(np.linalg.norm(centres, axis=1),) * 2)
    families = [[i] for i in range(len(centres))]
    usual = np.mean([close[i, j] for i, j in combinations(range(len(centres)), 2)]) if len(centres) > 1 else 1
    while len(families) > 1:
        link, a, b = max((close[np.ix_(families[a], families[b])].mean(), a, b) for a, b in combinations(range(len(families)), 2))
        if link <= usual:
            break
        families[a] += families.pop(b)
    return families


@dataclass
class LanguageModel:
    """Languages, their families, and the weights of one machine per family and per pair within a family."""

    languages: list[str]
    families: list[list[int]]
    family_weights: np.ndarray
    pair_weights: dict[tuple[int, int], np.ndarray]

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The index of the language of each profile, and a confidence from 0 to 1."""
        x = np.append(x, np.ones((len(x), 1), dtype=x.dtype), axis=1)
        sure = 1 / (1 + np.exp(-4 * (x @ self.family_weights.T)))
        family, language, score = sure.argmax(axis=1), np.zeros(len(x), dtype=np.int64), sure.max(axis=1)
        for f, members in enumerate(self.families):
            rows = np.flatnonzero(family == f)
            votes = np.zeros((len(rows), len(members)))
            for a, b in combinations(range(len(members)), 2):
                for_a = 1 / (1 + np.exp(-4 * (x[rows] @ self.pair_weights[members[a], members[b]])))
                votes[:, a] += for_a
                votes[:, b] += 1 - for_a
            language[rows] = np.array(members)[votes.argmax(axis=1)]
            if len(members) > 1:
                score[rows] *= votes.max(axis=1) / (len(members) - 1)
        return language, score


def _profiles(texts: pa.Array) -> np.ndarray:
    return np.array([letter_profile(t.as_py() or "") for t in texts], dtype=np.float32).reshape(-1, CELLS)


def sample_by_language(known: DataFrame, limit: int, total: int) -> DataFrame:
    """``doc_id`` and ``lang`` of at most ``limit`` rows of each language, and about ``total`` in all.

    The rows with the smallest hashes are taken.  Languages are counted first,
    so that only about twice as many rows as needed are ranked.
    """
    sizes = known.groupBy("lang").agg(F.count("*").alias("rows"))
    each = max(min(limit, total // max(sizes.count(), 1)), 2)
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))
    near = known.join(sizes, "lang").where(place * F.col("rows") < F.lit((2 * each + 50) << 30)).select("doc_id", "lang", place.alias("place"))
    ranked = near.select("*", F.row_number().over(Window.partitionBy("lang").orderBy("place", "doc_id")).alias("n"))
    return ranked.where(F.col("n") <= each).select("doc_id", "lang")


def fit_languages(docs: DataFrame, held_out: tuple[int, int] = HELD_OUT, limit: int = 1000, total: int = 8000) -> LanguageModel | None:
    """Learn the values of ``lang`` from at most ``limit`` documents of each, outside the held-out fold.

    With many languages each gives fewer, so that ``total`` profiles of 8 KB
    reach the driver.  The rows are chosen by a hash of their id.  Without any
    the answer is None.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & ~in_fold(F.col("doc_id"), *held_out)).select("doc_id", "lang")
    chosen = sample_by_language(known, limit, total)

    def run(batch: pa.RecordBatch) -> Iterator[pa.Table]:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            yield pa.table({"lang": part.column(1), "x": pa.array([p.astype(np.float16).tobytes() for p in _profiles(part.column(0))], pa.binary())})

    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = map_batches(sample.where("text is not null").select("text", "lang"), run, "lang string, x binary").toArrow()
    if not rows.num_rows:
        return None
    lang = np.array(rows["lang"].to_pylist())
    x = np.frombuffer(b"".join(rows["x"].to_pylist()), dtype=np.float16).reshape(-1, CELLS).astype(np.float32)
    order = np.lexsort((x.sum(axis=1), lang))
    x, (languages, index) = x[order], np.unique(lang[order], return_inverse=True)
    families = group_languages(np.array([x[index == i].mean(axis=0) for i in range(len(languages))]))
    family_of = np.array([next(f for f, m in enumerate(families) if i in m) for i in range(len(languages))])[index]
    one_family = np.append(np.zeros(CELLS, dtype=np.float32), np.float32(1))
    return LanguageModel(
        languages.tolist(), families,
        np.array([fit_svm(x, family_of == f) if len(families) > 1 else one_family for f in range(len(families))]),
        {(a, b): fit_svm(x[pair := (index == a) | (index == b)], index[pair] == a) for m in families for a, b in combinations(m, 2)},
    )


def predict_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``row`` (the document as it came), ``predicted`` and ``confidence``, from the whole text alone.

    A text that is null or has no letter is ``und`` with confidence 0, as is
    every text if nothing could be learned.  Repeated rows are predicted each
    time, very long texts are read whole, other columns may have any name, and
    an empty table gives an empty result.
    """

    def run(batch: pa.RecordBatch) -> Iterator[pa.Table]:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            texts = part.column(0).field("text")
            known = np.array([bool(model and any(map(str.isalpha, t.as_py() or ""))) for t in texts])
            names, scores = np.full(len(texts), UNKNOWN, dtype=object), np.zeros(len(texts))
            if known.any():
                index, scores[known] = model.predict(_profiles(texts.filter(pa.array(known))))
                names[known] = np.array(model.languages, dtype=object)[index]
            yield pa.table({"row": part.column(0), "predicted": pa.array(names, pa.string()), "confidence": scores})

    framed = docs.select(F.struct("*").alias("row"))
    return map_batches(framed, run, f"row {framed.schema['row'].dataType.simpleString()}, predicted string, confidence double")


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The predicted language of every document, and which ones were held out of the training."""
    docs = read_table(spark, base, "documents")
    made = predict_languages(docs.select("doc_id", "text"), fit_languages(docs))
    return made.select(
        "row.doc_id", in_fold(F.col("row.doc_id"), *HELD_OUT).alias("held_out"), F.col("predicted").alias("lang_pred"),
        F.col("confidence").alias("score"),
    )
