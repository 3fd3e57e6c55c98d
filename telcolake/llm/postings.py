"""Approximate nearest neighbours with balanced posting lists.

Vectors lie in lists around centres.  Those near a border are copied to
several lists; a query opens the lists whose centres are not much farther than
the nearest one.  How much farther is measured: exact answers for a few queries
tell which lists held them.  Centres are found through a small graph in memory.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telcolake.llm.rows import map_batches, read_table
from telcolake.llm.vectors import best_of_rows, matrix, slices, usable_vectors
from telcolake.session import reliable_checkpoint

SAMPLE = 20_000
LIST_SIZE = 400
MOST_LISTS = 4096
PART_SIZE = 10_000
TRIALS = 200
SAME = ["_same", "_same2"]


def lift(x: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with one more component that makes them equally long.

    Among such vectors the largest inner product with a query is the smallest distance.
    """
    return np.append(x, np.sqrt(np.maximum(longest**2 - (x**2).sum(axis=1, keepdims=True), 0)), axis=1)


def facing(q: np.ndarray, longest: float) -> np.ndarray:
    """Queries among lifted vectors, equally long too: their length does not change which products are largest."""
    return np.append(q * (longest / np.sqrt((q**2).sum(axis=1, keepdims=True))), np.zeros((len(q), 1)), axis=1)


def distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((x**2).sum(axis=1)[:, None] + (y**2).sum(axis=1) - 2 * x @ y.T, 0))


@dataclass
class Centres:
    """Centres of the lists, their neighbours in the graph, and the length that vectors are lifted to."""

    points: np.ndarray
    links: np.ndarray
    longest: float

    def nearest(self, x: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """About the ``beam`` nearest centres of each row, nearest first, with distances.

        All rows walk the graph together: each step adds the neighbours of the
        best centre not yet left, until no row has one among its ``beam`` best.
        """
        count, rows = len(self.points), np.arange(len(x))[:, None]
        beam = min(beam, count)
        entries = np.unique(np.linspace(0, count - 1, max(beam, 16)).astype(int))
        seen = np.full((len(x), count), np.inf, dtype=np.float32)
        left = np.zeros((len(x), count), dtype=bool)
        seen[:, entries] = distances(x, self.points[entries])
        while True:
            best = np.argpartition(seen, beam - 1, axis=1)[:, :beam]
            gap = np.where(left[rows, best], np.inf, seen[rows, best])
            nearest = gap.argmin(axis=1)
            going = np.flatnonzero(np.isfinite(gap[rows[:, 0], nearest]))
            if not len(going):
                break
            at = best[going, nearest[going]]
            left[going, at] = True
            near = self.links[at]
            step = self.points[near] - x[going][:, None]
            seen[going[:, None], near] = np.sqrt(np.einsum("ijk,ijk->ij", step, step))
        order = np.argsort(seen[rows, best], axis=1)
        best = best[rows, order]
        return best, seen[rows, best].astype(float)


def lists_to_open(centres: Centres, x: np.ndarray, reach: float, held: np.ndarray, need: int, beam: int) -> tuple[np.ndarray, ...]:
    """Rows of ``x``, the lists that each opens, and their places from the nearest on.

    A row opens all lists up to ``reach`` times as far as its nearest one, and
    further ones until they hold ``need`` entries; ``held`` has the entries of
    each list.  Rows that need more than ``beam`` lists look again with twice as many.
    """
    best, far = centres.nearest(x, beam)
    before = np.cumsum(held[best], axis=1) - held[best]
    wanted = (far <= reach * far[:, :1] + 1e-12) | (before < need)
    again = np.flatnonzero(wanted[:, -1]) if beam < len(centres.points) else np.zeros(0, dtype=int)
    wanted[again] = False
    row, at = np.nonzero(wanted)
    opened = row, best[row, at], at
    if len(again):
        row, *rest = lists_to_open(centres, x[again], reach, held, need, 2 * beam)
        opened = tuple(np.concatenate(c) for c in zip(opened, (again[row], *rest)))
    return opened


def fit_centres(sample: np.ndarray, longest: float, lists: int, rounds: int = 12) -> Centres:
    """Balanced k-means on a sample: a list that is too full looks farther away in the next round."""
    x, rng = lift(sample, longest), np.random.default_rng(0)
    lists = max(1, min(lists, len(x)))
    points, burden = x[rng.choice(len(x), lists, replace=False)], np.ones(lists)
    for _ in range(rounds):
        nearest = np.concatenate([(distances(x[s], points) * burden).argmin(axis=1) for s in slices(len(x), 4096)])
        size = np.bincount(nearest, minlength=lists)
        total = np.zeros_like(points)
        np.add.at(total, nearest, x)
        points = np.where(size[:, None] > 0, total / np.maximum(size, 1)[:, None], x[rng.choice(len(x), lists)])
        burden *= (np.maximum(size, 1) * lists / len(x)) ** 0.05
    ring = np.roll(np.arange(lists), 1)
    near = np.concatenate([np.argsort(distances(points[s], points), axis=1)[:, 1:17] for s in slices(lists, 1024)])
    return Centres(points, np.concatenate([near, ring[:, None], rng.integers(0, lists, (lists, 4))], axis=1), longest)


def measure_reach(asking: DataFrame, distinct: DataFrame, index: DataFrame, centres: Centres, k: int, recall: float) -> tuple[float, int]:
    """How much farther than its nearest centre a query must look to find ``recall`` of its neighbours, and how many lists that opens at most in the trials.

    At most ``TRIALS`` queries are answered exactly over all vectors, in one scan.
    """
    trials = asking.orderBy(F.xxhash64("query"), "query").limit(TRIALS).toArrow()
    own, q = trials["query"].to_numpy(), matrix(trials["v"])

    def run(batch: pa.RecordBatch) -> pa.Table:
        scores = q @ matrix(batch.column(1)).T
        row, column = best_of_rows(scores, k + 1)
        return pa.table({"trial": row.astype(np.int32), "first": batch.column(0).take(pa.array(column)), "score": scores[row, column]})

    best = Window.partitionBy("trial").orderBy(F.desc("score"), "first")
    exact = map_batches(distinct.select("first", "v"), run, "trial int, first long, score double")
    exact = exact.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
    found = exact.join(index.select("first", "list"), "first").groupBy("trial", "first").agg(F.collect_list("list").alias("lists")).collect()
    far = distances(facing(q, centres.longest), centres.points)
    far /= np.maximum(far.min(axis=1, keepdims=True), 1e-12)
    needed = [far[r.trial, r.lists].min() for r in found if r.first != own[r.trial]]
    ratio = float(np.quantile(needed, recall, method="higher")) if needed else 1.0
    return ratio, int((far <= ratio).sum(axis=1).max())


def nearest_vectors(vectors: DataFrame, is_query, k: int, copies: int = 4, spread: float = 1.08, recall: float = 0.97) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of about the ``k`` largest inner products per query.

    ``is_query`` is a condition on ``vec_id``; a query's own id is no
    candidate.  A vector goes to at most ``copies`` lists whose centres are at
    most ``spread`` times as far as its nearest one; a query opens the lists up
    to the distance ratio at which trial queries found ``recall`` of their
    neighbours, and more if those hold too few vectors for ``k`` answers.  Centres are fitted on at most ``SAMPLE`` vectors, all vectors
    are indexed.

    Equal vectors are searched as one, with their ``k + 1`` smallest ids, so
    any number of copies costs no more than one vector.  Lists are split in
    parts of about ``PART_SIZE``, which bounds what a task holds.  Ties go to
    the smaller id.  See ``usable_vectors`` for rows that take no part; a table
    without any gives an empty result.
    """
    rows = reliable_checkpoint(
        usable_vectors(vectors, allow_zero=False).withColumns({"_same": F.xxhash64("v"), "_same2": F.xxhash64(F.lit(1), "v")})
    )
    place = F.row_number().over(Window.partitionBy(*SAME).orderBy("vec_id"))
    lowest = rows.withColumn("place", place).where(F.col("place") <= k + 1)
    distinct = reliable_checkpoint(
        lowest.groupBy(*SAME).agg(F.min("vec_id").alias("first"), F.sort_array(F.collect_list("vec_id")).alias("ids"), F.first("v").alias("v"))
    )
    queries = rows.where(is_query).select(F.col("vec_id").alias("query_id"), *SAME)
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda t, x: t + x * x))
    count, longest = distinct.agg(F.count("*"), F.max(length)).first()
    if not count:
        return queries.selectExpr("query_id", "1 as rank", "query_id as vec_id", "0.0d as score").limit(0)
    sample = matrix(distinct.orderBy("_same", "_same2").limit(SAMPLE).select("v").toArrow()["v"])
    centres = fit_centres(sample, longest, min(MOST_LISTS, count // LIST_SIZE))

    def place_in_lists(frame: DataFrame, choose, name: str) -> DataFrame:
        def run(batch: pa.RecordBatch):
            for s in slices(batch.num_rows, 1000):
                x = matrix(batch.column(1)[s])
                row, chosen, at = choose(x)
                part = batch.slice(s.start, len(x)).take(pa.array(row))
                yield pa.table({name: part.column(0), "v": part.column(1), "list": chosen.astype(np.int32), "place": at.astype(np.int32)})

        return map_batches(frame, run, f"{name} long, v array<double>, list int, place int")

    def keep_in(x: np.ndarray) -> tuple[np.ndarray, ...]:
        best, far = centres.nearest(lift(x, longest), max(32, copies))
        row, at = np.nonzero((far <= spread * far[:, :1] + 1e-12)[:, :copies])
        return row, best[row, at], at

    index = reliable_checkpoint(place_in_lists(distinct.select("first", "v"), keep_in, "first"))
    asking = distinct.join(queries.select(*SAME).distinct(), SAME).select(F.col("first").alias("query"), "v")
    ratio, most = measure_reach(asking, distinct, index, centres, k, recall)
    sizes, held_in = index.groupBy("list").count().toArrow(), np.zeros(len(centres.points), dtype=np.int64)
    held_in[sizes["list"].to_numpy()] = sizes["count"].to_numpy()

    def look_in(x: np.ndarray) -> tuple[np.ndarray, ...]:
        # A vector has at most ``copies`` entries, so these hold k + 1 different ones.
        return lists_to_open(centres, facing(x, longest), ratio, held_in, copies * (k + 1), max(32, most + 1))

    asked = reliable_checkpoint(place_in_lists(asking, look_in, "query"))
    parts = index.groupBy("list").agg(F.ceil(F.count("*") / PART_SIZE).cast("int").alias("parts"))
    asked_parts = asked.groupBy("list").agg(F.ceil(F.count("*") / PART_SIZE).cast("int").alias("asked_parts"))
    plan = F.broadcast(parts.join(asked_parts, "list"))  # one row per list, so MOST_LISTS at most

    def every(n: str):
        return F.explode(F.sequence(F.lit(0), F.col(n) - 1))

    held = index.join(plan, "list").withColumn("part", F.pmod(F.xxhash64("first"), F.col("parts")).cast("int")).withColumn("asked_part", every("asked_parts"))
    held, key = held.select("list", "part", "asked_part", "first", "v"), ["list", "part", "asked_part"]

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        left = left.sort_by("first")
        x, q, bar, found = matrix(left["v"]), matrix(right["v"]), right["bar"].to_numpy(), []
        for s in slices(len(q) if len(x) else 0, 500):
            scores = q[s] @ x.T
            row, column = best_of_rows(scores, k + 1)
            enough = scores[row, column] >= bar[s][row]
            row, column = row[enough], column[enough]
            found.append((row + s.start, column, scores[row, column]))
        row, column, score = (np.concatenate(c) for c in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))
        return pa.table({"query": right["query"].take(pa.array(row)), "first": left["first"].take(pa.array(column)), "score": score})

    def search_lists(opened: DataFrame) -> DataFrame:
        """The ``k + 1`` best of each opened list part that reach the query's ``bar``."""
        dealt = opened.join(plan, "list").withColumn("asked_part", F.pmod(F.xxhash64("query"), F.col("asked_parts")).cast("int"))
        dealt = dealt.withColumn("part", every("parts")).select(*key, "query", "v", "bar")
        return held.groupBy(*key).cogroup(dealt.groupBy(*key)).applyInArrow(search, "query long, first long, score double")

    # The nearest lists give each query a score that any further answer must reach.
    none = F.lit(float("-inf"))
    near_lists = reliable_checkpoint(search_lists(asked.where("place < 3").withColumn("bar", none)))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "first")
    bars = near_lists.distinct().withColumn("at", F.row_number().over(order)).where(F.col("at") == k + 1).select("query", F.col("score").alias("bar"))
    others = asked.where("place >= 3").join(bars, "query", "left").withColumn("bar", F.coalesce("bar", none))
    found = near_lists.union(search_lists(others))
    groups = Window.partitionBy("query").orderBy(F.desc("score"), "first")
    near = found.groupBy("query", "first").agg(F.max("score").alias("score")).withColumn("place", F.row_number().over(groups)).where(F.col("place") <= k + 1)
    ids = near.join(distinct.select("first", "ids"), "first").select("query", "score", F.explode("ids").alias("vec_id"))
    ranked = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    answers = ids.withColumn("place", F.row_number().over(ranked)).where(F.col("place") <= k + 1).join(
        distinct.select(F.col("first").alias("query"), *SAME), "query"
    )
    final = Window.partitionBy("query_id").orderBy("place")
    return (
        queries.join(answers, SAME).where("query_id <> vec_id").withColumn("rank", F.row_number().over(final))
        .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
    )


def document_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, of every vector whose id is divisible by 20."""
    return nearest_vectors(read_table(spark, base, "embeddings"), F.col("vec_id") % 20 == 0, k=20)
