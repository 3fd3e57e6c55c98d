"""Exact top-k inner products on a bit-sliced index.

Each component of the vectors in a block is kept as bitmaps over the rows, one
per binary digit.  A query adds the bitmaps that its own digits select, which
gives the digits of all scores at once, and then picks the highest scores from
the most significant digit downwards.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telcolake.llm.rows import read_table
from telcolake.llm.vectors import matrix, usable_vectors
from telcolake.session import reliable_checkpoint

BLOCK_ROWS = 1 << 16
QUERIES_TOGETHER = 512


def add_bitmaps(inputs: dict[int, np.ndarray]) -> list[np.ndarray]:
    """The digits of a sum, from bitmaps stacked by the power of two that they stand for.

    Three bitmaps of one power become one of that power and one of the next, until each has one.
    """
    digits, power = [], 0
    while inputs:
        stack = inputs.pop(power, None)
        if stack is None:
            digits.append(None)
            power += 1
            continue
        carried = [inputs.pop(power + 1)] if power + 1 in inputs else []
        while len(stack) > 1:
            third = len(stack) // 3
            if third:
                x, y, z = stack[:third], stack[third : 2 * third], stack[2 * third : 3 * third]
                either = x ^ y
                carried.append((x & y) | (z & either))
                stack = np.concatenate([either ^ z, stack[3 * third :]])
            else:
                carried.append(stack[:1] & stack[1:])
                stack = stack[:1] ^ stack[1:]
        digits.append(stack[0])
        if carried:
            inputs[power + 1] = np.concatenate(carried)
        power += 1
    return digits


def _count(bitmap: np.ndarray) -> int:
    return int(np.bitwise_count(bitmap).sum())


def _places(bitmap: np.ndarray) -> np.ndarray:
    """The rows whose bit is set, in order."""
    words = np.flatnonzero(bitmap)
    bits = np.unpackbits(bitmap[words].view(np.uint8), bitorder="little").reshape(-1, 64)
    word, bit = np.nonzero(bits)
    return words[word] * 64 + bit


class BitSlices:
    """The index of one block of integer vectors; rows keep their order."""

    def __init__(self, rows: np.ndarray):
        self.low = rows.min(axis=0)
        above = rows - self.low
        self.width = max(1, int(above.max()).bit_length())
        self.top = (1 << self.width) - 1
        padded = np.zeros((-(-len(rows) // 64) * 64, rows.shape[1]), dtype=np.int64)
        padded[: len(rows)] = above
        self.slices = np.stack([
            np.packbits(np.ascontiguousarray((padded >> b & 1).astype(np.uint8).T), axis=1, bitorder="little").view(np.uint64)
            for b in range(self.width)
        ], axis=1)
        filled = np.zeros(len(padded), dtype=np.uint8)
        filled[: len(rows)] = 1
        self.filled = np.packbits(filled, bitorder="little").view(np.uint64)

    def scores(self, query: np.ndarray) -> tuple[list[np.ndarray], int]:
        """The digits of all inner products less a constant, and that constant.

        A negative weight counts the complement of a component, so that only
        sums of non-negative terms remain.
        """
        size = np.abs(query)
        constant = int(query @ self.low) - int(size[query < 0].sum()) * self.top
        inputs: dict[int, list[np.ndarray]] = {}
        for a in range(int(size.max()).bit_length()):
            chosen = np.flatnonzero(size >> a & 1)
            turned = np.where(query[chosen] < 0, ~np.uint64(0), np.uint64(0))[:, None]
            for b in range(self.width) if len(chosen) else ():
                inputs.setdefault(a + b, []).append(self.slices[chosen, b] ^ turned)
        return add_bitmaps({p: np.concatenate(stack) for p, stack in inputs.items()}), constant

    def highest(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and exact scores of the ``k`` highest inner products; among equal ones earlier rows win."""
        digits, constant = self.scores(query)
        sure, open_ = np.zeros_like(self.filled), self.filled
        for digit in reversed(digits):
            if digit is None:
                continue
            tried = sure | (open_ & digit)
            if _count(tried) > k:
                open_ = open_ & digit
            else:
                sure, open_ = tried, open_ & ~digit
        rows = _places(sure)
        rows = np.concatenate([rows, _places(open_)[: k - len(rows)]])
        score = np.full(len(rows), constant, dtype=np.int64)
        for p, digit in enumerate(digits):
            if digit is not None:
                score += (digit[rows // 64] >> (rows % 64).astype(np.uint64) & np.uint64(1)).astype(np.int64) << p
        return rows, score


def top_inner_products(vectors: DataFrame, is_query, k: int, scale: int = 256) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score``: exactly the ``k`` highest integer inner products per query.

    Components x count as floor(scale * x); their inner products must fit in 64
    bits.  ``is_query`` is a condition on ``vec_id``; a query's own id is no
    candidate; ties go to the smaller id.  Rows are dealt to blocks of about
    ``BLOCK_ROWS``, queries to groups, and every group meets every block.  See
    ``usable_vectors`` for rows that take no part; zero vectors do take part.
    """
    whole = F.transform("v", lambda x: F.floor(x * scale))
    rows = reliable_checkpoint(usable_vectors(vectors, allow_zero=True).select("vec_id", whole.alias("v")))
    queries = rows.where(is_query).select(F.col("vec_id").alias("query_id"), "v")
    blocks = max(1, -(-rows.count() // BLOCK_ROWS))
    groups = max(1, -(-queries.count() // QUERIES_TOGETHER))

    def dealt(frame: DataFrame, key: str, own: str, count: int, other: str, others: int) -> DataFrame:
        return frame.withColumn(own, F.pmod(F.xxhash64(key), F.lit(count))).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    def search(held: pa.Table, asked: pa.Table) -> pa.Table:
        held, found = held.sort_by("vec_id"), []
        if held.num_rows and asked.num_rows:
            index, ids = BitSlices(matrix(held["v"])), held["vec_id"].to_numpy()
            for query_id, query in zip(asked["query_id"].to_numpy(), matrix(asked["v"])):
                at, score = index.highest(query, k + 1)
                found.append((np.full(len(at), query_id), ids[at], score))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, dtype=np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    left = dealt(rows, "vec_id", "block", blocks, "group", groups).withColumn("group", F.col("group").cast("long"))
    right = dealt(queries, "query_id", "group", groups, "block", blocks).withColumn("block", F.col("block").cast("long"))
    found = left.groupBy("block", "group").cogroup(right.groupBy("block", "group")).applyInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.where("query_id <> vec_id").distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def document_top_products(spark: SparkSession, base: str) -> DataFrame:
    """The 5 highest integer inner products of every vector whose id is divisible by 50."""
    return top_inner_products(read_table(spark, base, "embeddings"), F.col("vec_id") % 50 == 0, k=5)
