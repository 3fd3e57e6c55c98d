"""Quality scores from document statistics and gradient-boosted trees."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telcolake.llm.boosting import Trees, fit_trees
from telcolake.llm.rows import byte_texts, map_batches, read_table
from telcolake.llm.samples import in_fold, labelled_sample

KINDS = [
    b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n", b".", b",", b"!?",
    b"#$%&*@^~+=", b"|<>{}[]\\/_", bytes(range(128, 256)),
]
HELD_OUT = (4, 2)


def _kind_table() -> np.ndarray:
    table = np.zeros((256, len(KINDS)))
    for k, members in enumerate(KINDS):
        table[list(members), k] = 1
    return table


KIND_OF_BYTE = _kind_table()


def statistics(text: bytes) -> list[float]:
    """Shares of byte kinds, and how long, varied and repetitive words and lines are; all 0 for an empty text."""
    words, lines = text.split(), [line for line in text.split(b"\n") if line]
    if not words:
        return [0.0] * (len(KINDS) + 12)
    n, size = len(words), np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    counts, line_counts = Counter(words), Counter(lines)
    kinds = np.bincount(np.frombuffer(text, dtype=np.uint8), minlength=256) @ KIND_OF_BYTE / len(text)
    return [
        *kinds,
        np.log1p(n),
        float(size.mean()),
        float(size.std()),
        float(size.max()),
        len(counts) / n,
        max(counts.values()) / n,
        sum(a == b for a, b in zip(words, words[1:])) / n,
        sum(map(words.count, (b"|", b"-", b"*"))) / n,
        len(line_counts) / len(lines),
        n / len(lines),
        sum(line.rstrip().endswith((b".", b"!", b"?", b":", b'"')) for line in lines) / len(lines),
        sum(w.isupper() for w in counts) / len(counts),
    ]


def _statistics_table(texts: pa.Array) -> np.ndarray:
    return np.array([statistics(t) for t in byte_texts(texts)]).reshape(-1, len(KINDS) + 12)


def fit_quality(docs: DataFrame, labels: DataFrame, held_out: tuple[int, int] = HELD_OUT, limit: int = 20_000) -> Trees:
    """Trees fitted to ``labels.quality`` on at most ``limit`` labelled documents outside the held-out fold."""

    def run(batch: pa.RecordBatch) -> pa.Table:
        made = _statistics_table(batch.column(0))
        return pa.table({"x": pa.array(list(made), pa.list_(pa.float64())), "label": batch.column(1)})

    sample = labelled_sample(docs, labels, "quality", held_out, limit)
    rows = map_batches(sample.select(F.col("text").cast("binary"), "label"), run, "x array<double>, label int").toArrow()
    order = np.lexsort(np.array(rows["x"].to_pylist()).reshape(rows.num_rows, -1).T) if rows.num_rows else []
    x = np.array(rows["x"].to_pylist()).reshape(-1, len(KINDS) + 12)[order]
    return fit_trees(x, rows["label"].to_numpy()[order].astype(float))


def score_quality(docs: DataFrame, trees: Trees) -> DataFrame:
    """``docs`` as struct ``row`` beside ``quality_score``, the probability that a text is of good quality.

    Scores depend on the whole text alone.  A null text counts as empty and
    gets the score that the trees give to a text without words.
    """

    def run(batch: pa.RecordBatch) -> pa.Table:
        scores = trees.predict(_statistics_table(batch.column(0).field("text").cast(pa.binary())))
        return pa.table({"row": batch.column(0), "quality_score": scores})

    framed = docs.select(F.struct("*").alias("row"))
    return map_batches(framed, run, f"row {framed.schema['row'].dataType.simpleString()}, quality_score double")


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Score every document, label good ones (0.7 or more) and mark those held out of the training."""
    docs, labels = read_table(spark, base, "documents"), read_table(spark, base, "labels")
    scored = score_quality(docs.select("doc_id", "text"), fit_quality(docs, labels))
    return scored.select(
        "row.doc_id", in_fold(F.col("row.doc_id"), *HELD_OUT).alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.7).cast("int").alias("predicted"),
    )
