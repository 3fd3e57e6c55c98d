"""Whitening of vectors: rotate them onto their principal components and give each unit variance.

The covariance is gathered from all distinct vectors; only matrices of its size
reach the driver.  There it is factored by a Cholesky decomposition with
pivoting, and one-sided Jacobi rotations of the triangular factor make its
columns orthogonal: their norms give the eigenvalues, their directions the
components.  Working on the factor keeps small eigenvalues exact, which the
covariance itself would lose.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telcolake.llm.rows import read_table, scratch_table
from telcolake.llm.vectors import matrix

#: Whole numbers that a unit of a component is divided into.
LEVELS = 256
#: Vectors multiplied at a time.
BLOCK = 4096


@dataclass
class Whitening:
    """``n`` distinct vectors with ``sums`` per dimension; ``components`` as rows, with their ``variances``.

    ``explained`` is each component's share of the whole variance, and
    ``identity_error`` how far the covariance of the whitened vectors was
    measured to lie from the identity.
    """

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float | None = None

    def project(self, x: np.ndarray) -> np.ndarray:
        """Whitened coordinates; NaN for a component without variance."""
        scale = np.sqrt(self.variances)
        return (x - self.sums / self.n) @ self.components.T / np.where(scale > 0, scale, np.nan)


def pivoted_cholesky(a: np.ndarray) -> np.ndarray:
    """``l`` with ``l @ l.T == a`` for a covariance ``a``, one column for each rank, largest pivots first.

    Rows are in the order of ``a``, so that ``l`` is triangular up to that order.
    """
    rest, l = np.array(a, dtype=float), np.zeros((len(a), 0))
    least = len(a) * np.finfo(float).eps * max(np.diag(rest).max(initial=0.0), 0.0)
    for _ in range(len(a)):
        p = int(np.argmax(np.diag(rest)))
        if rest[p, p] <= least:
            break
        column = rest[:, p] / np.sqrt(rest[p, p])
        l = np.column_stack([l, column])
        rest = rest - np.outer(column, column)
        rest[p, :] = rest[:, p] = 0
    return l


def jacobi_columns(l: np.ndarray, sweeps: int = 60) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of ``l @ l.T``, falling, and their unit vectors as rows, by rotating pairs of columns.

    Each step rotates disjoint pairs at once; a sweep meets every pair.
    """
    u = np.column_stack([l, np.zeros((len(l), l.shape[1] % 2))])
    order = np.arange(u.shape[1])
    half = len(order) // 2
    for _ in range(sweeps):
        turned = False
        for _ in range(max(len(order) - 1, 0)):
            i, j = order[:half], order[half:][::-1]
            a, b = u[:, i], u[:, j]
            aa, bb, ab = (a * a).sum(axis=0), (b * b).sum(axis=0), (a * b).sum(axis=0)
            live = np.abs(ab) > 1e-15 * np.sqrt(aa * bb)
            turned |= bool(live.any())
            zeta = np.where(live, bb - aa, 0.0) / np.where(live, 2 * ab, 1.0)
            t = np.where(live, np.where(zeta < 0, -1.0, 1.0) / (np.abs(zeta) + np.hypot(1, zeta)), 0.0)
            c = 1 / np.hypot(1, t)
            u[:, i], u[:, j] = c * a - c * t * b, c * t * a + c * b
            order = np.concatenate([order[:1], np.roll(order[1:], 1)])
        if not turned:
            break
    norms = np.linalg.norm(u, axis=0)
    first = np.argsort(-norms, kind="stable")[: l.shape[1]]
    return norms[first] ** 2, (u[:, first] / norms[first]).T


def _added_up(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``measure(block)`` over all blocks of the column ``x``; tasks send one partial sum each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            x = matrix(batch.column(0))
            for at in range(0, len(x), BLOCK):
                made = measure(x[at:at + BLOCK].astype(float)).ravel()
                total = made if total is None else total + made
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["at", "value"])

    summed = vectors.select("x").mapInArrow(run, "at long, value double").groupBy("at").agg(F.sum("value").alias("value"))
    rows = summed.toArrow().sort_by("at")
    return rows["value"].to_numpy()


def levels(vector: Column) -> Column:
    """Each component as the whole number of levels below it; null if the vector or one of its components is not usable."""
    v = vector.cast("array<double>")
    usable = v.isNotNull() & (F.size(v) > 0) & F.forall(v, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(usable, F.transform(v, lambda c: F.floor(c * LEVELS)))


def fit_whitening(vectors: DataFrame, components: int = 4) -> Whitening | None:
    """Fit ``components`` principal components to the distinct ``x`` (array of long, all of one length).

    Vectors are centred on their mean, rounded to whole numbers, before they
    are multiplied, and the small rest is taken off the covariance; products
    and sums are whole numbers, so reruns agree to the last bit as long as they
    stay below 2^53.  None without vectors.
    """
    with scratch_table(vectors.select("x").distinct()) as distinct:
        counted = _added_up(distinct, lambda x: np.append(x.sum(axis=0), len(x)))
        if not len(counted):
            return None
        sums, n, d = counted[:-1], int(counted[-1]), len(counted) - 1
        centre = np.round(sums / n)
        rest = (sums - n * centre) / n
        scatter = _added_up(distinct, lambda x: (x - centre).T @ (x - centre)).reshape(d, d)
        covariance = scatter / n - np.outer(rest, rest)
        variances, rows = jacobi_columns(pivoted_cholesky(covariance))
        missing = max(min(components, d) - len(variances), 0)
        whole = np.trace(covariance)
        variances = np.append(variances, np.zeros(missing))[:components]
        rows = np.vstack([rows, np.zeros((missing, d))])[:components]
        made = Whitening(n, sums, rows, variances, variances / whole if whole > 0 else np.full(len(variances), np.nan))
        live = variances > 0
        if live.any():
            k = int(live.sum())
            mean = _added_up(distinct, lambda x: made.project(x)[:, live].sum(axis=0)) / n

            def spread(x: np.ndarray) -> np.ndarray:
                z = made.project(x)[:, live] - mean
                return z.T @ z

            made.identity_error = float(np.abs(_added_up(distinct, spread).reshape(k, k) / n - np.eye(k)).max())
        return made


def _deviations(x: np.ndarray, n: int, sums: np.ndarray) -> list[int]:
    """Sum over dimensions of ``(n * x - sums) ** 2``, exact for numbers of any size."""
    far = np.abs(x).max(initial=0) * float(n) + np.abs(sums).max(initial=0)
    whole = sums.astype(np.int64)
    if x.shape[1] * far**2 < 2.0**62:
        return ((n * x - whole) ** 2).sum(axis=1).tolist()
    return ((x.astype(object) * n - whole.astype(object)) ** 2).sum(axis=1).tolist()


def whiten(rows: DataFrame, vector: str = "embedding", components: int = 4) -> DataFrame:
    """The usable ``rows`` as struct ``row`` beside ``whitened`` (one number for each component) and the fit.

    Further columns: ``deviation`` (the squared distance from the mean in
    levels, times ``n`` squared, as text, since it may exceed any number type), ``n`` distinct
    vectors, ``explained`` per component and ``identity_error``.

    Left out are rows whose vector is null or empty, holds a null or non-finite
    component, or is not of the most common length.  Repeated rows stay, but
    count once in the fit.  A component without variance gives null, and an
    empty table an empty result.
    """
    held = rows.select(F.struct("*").alias("row"), levels(F.col(vector)).alias("x")).where("x is not null")
    usual = held.groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), "d").first()
    held = held.where(F.size("x") == (usual.d if usual else 0))
    fit = fit_whitening(held, components)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if fit is None or not batch.num_rows:
                continue
            x = matrix(batch.column(1))
            z = fit.project(x.astype(float))
            whitened = pa.ListArray.from_arrays(np.arange(len(z) + 1, dtype=np.int32) * z.shape[1], pa.array(z.ravel(), from_pandas=True))
            explained = pa.array([fit.explained.tolist()] * len(x), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([
                batch.column(0), whitened, pa.array(map(str, _deviations(x, fit.n, fit.sums)), pa.string()),
                pa.array([fit.n] * len(x), pa.int64()), explained, pa.array([fit.identity_error] * len(x), pa.float64()),
            ], names=["row", "whitened", "deviation", "n", "explained", "identity_error"])

    made = "whitened array<double>, deviation string, n long, explained array<double>, identity_error double"
    return held.mapInArrow(run, f"row {held.schema['row'].dataType.simpleString()}, {made}")


def document_whitening(spark: SparkSession, base: str) -> DataFrame:
    """The four leading whitened coordinates of every usable embedding, one row each."""
    table = whiten(read_table(spark, base, "embeddings").select("vec_id", "embedding"))
    long = table.select("row.vec_id", "n", F.expr("try_cast(deviation AS long)").alias("deviation"), "explained", "identity_error", F.posexplode("whitened"))
    return long.select(
        "vec_id", (F.col("pos") + 1).alias("component"), "n", "deviation", F.col("col").alias("whitened"),
        F.get("explained", F.col("pos")).alias("explained"), "identity_error",
    )
