"""Helpers for tables of vectors: which take part, and the best few rows of a score matrix."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(rows: DataFrame, allow_zero: bool) -> DataFrame:
    """``vec_id`` and ``v`` (array of double) of the vectors that can be compared, repeated rows once.

    Left out are rows without id, vectors that are null or empty or hold a
    null or non-finite component, zero vectors unless allowed, and vectors
    whose length is not the most common one.
    """
    v = F.col("embedding").cast("array<double>")
    kept = rows.select("vec_id", v.alias("v")).where(F.col("vec_id").isNotNull() & F.col("v").isNotNull() & (F.size("v") > 0))
    kept = kept.where(F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    if not allow_zero:
        kept = kept.where(F.exists("v", lambda x: x != 0))
    usual = kept.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return kept.where(F.size("v") == (usual.n if usual else 0)).dropDuplicates(["vec_id", "v"])


def matrix(column: pa.Array) -> np.ndarray:
    """A list column without nulls and of one length as a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.zeros((0, 0))


def best_of_rows(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of the ``k`` highest scores of each row; ties go to the earlier column."""
    k = min(k, scores.shape[1])
    if not k or not len(scores):
        return np.zeros(0, int), np.zeros(0, int)
    bar = np.partition(scores, scores.shape[1] - k, axis=1)[:, -k]
    row, column = np.nonzero(scores >= bar[:, None])
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    first = np.searchsorted(row, np.arange(len(scores)))
    kept = np.arange(len(row)) - first[row] < k
    return row[kept], column[kept]


def slices(n: int, size: int) -> Iterator[slice]:
    """Consecutive slices of at most ``size`` of ``n`` places."""
    return (slice(at, at + size) for at in range(0, n, size))
