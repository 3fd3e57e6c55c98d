"""Bounded labelled samples for fitting classifiers, and reproducible hold-out folds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a row belongs to ``fold``, by the CRC-32 of its id as text; false for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, held_out: tuple[int, int], limit: int) -> DataFrame:
    """``text`` and ``label`` (0 or 1) of at most ``limit`` labelled documents outside the held-out fold.

    The rows are chosen by a hash of their id, so a rerun takes the same ones.
    Contradicting labels of one id count by their majority.  The chosen ids
    number ``limit`` at most, which bounds what is broadcast.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~in_fold(F.col("doc_id"), *held_out))
        .groupBy("doc_id").agg(F.round(F.avg(label)).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
