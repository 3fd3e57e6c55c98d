"""Mixing of sources to target weights by weighted fair queueing, in DataFrame operations alone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telcolake.llm.rows import read_table
from telcolake.session import reliable_checkpoint

WORD = r"[^\x20\x09-\x0D]+"
MOST_BROADCAST_SOURCES = 100_000


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, repeats: float) -> DataFrame:
    """``_source``, ``source_size`` and ``target`` for each source of ``sizes`` (``_source``, ``source``, ``size``).

    Sources are put in code-point order, null last, and take ``weights`` in
    turn.  They divide ``share`` times all words by weight; a target stops at
    ``repeats`` times its source's size and the rest is divided anew.  That
    ends at one common level per unit of weight: with sources in the order in
    which they fill up, it is the highest of the levels that follow when the
    first ones are taken as full.
    """
    each = sizes.groupBy("_source").agg(F.first("source").alias("source"), F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    filling = Window.orderBy(F.col("most") / F.col("weight"), "_source")
    before, onwards = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    full, open_weight = F.coalesce(F.sum("most").over(before), F.lit(0.0)), F.sum("weight").over(onwards)
    everything = Window.partitionBy()
    return (
        each.withColumn("weight", F.array(*(F.lit(float(w)) for w in weights))[turn])
        .withColumn("most", repeats * F.col("source_size"))
        .withColumn("level", (share * F.sum("source_size").over(everything) - full) / open_weight)
        .withColumn("level", F.max("level").over(everything))
        .select("_source", "source_size", F.least("most", F.col("weight") * F.col("level")).alias("target"))
    )


def fair_queue(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, repeats: int = 2,
               slices: int = 4096) -> DataFrame:
    """Every document as struct ``row`` with ``size``, ``source_size``, ``target`` and ``finish``.

    ``finish`` lists the virtual finish time of each of its ``repeats``
    passes: the words its source has served by then, in shuffled order,
    divided by the source's target.  All sources reach time 1 together, when
    the total budget is spent; a document in progress counts by its middle, so
    a source misses its target by half a document at most.

    The shuffle is a hash of id and text, so reruns agree.  Running totals are
    taken per slice of the hash range and then shifted by the slices before,
    which splits a source of any size over ``slices`` groups.
    """
    order = F.xxhash64("doc_id", "text")
    sized = docs.select(
        F.struct("*").alias("row"), F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("_source"),
        "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"), order.alias("_order"),
    ).withColumn("_slice", F.pmod("_order", F.lit(slices)))
    totals = reliable_checkpoint(
        sized.groupBy("_source", "_slice").agg(F.first("source").alias("source"), F.sum("size").alias("size"))
    )
    targets = reliable_checkpoint(source_targets(totals, weights, share, repeats))
    if targets.count() <= MOST_BROADCAST_SOURCES:
        targets = F.broadcast(targets)
    ahead = Window.partitionBy("_source").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    shifts = totals.select("_source", "_slice", F.coalesce(F.sum("size").over(ahead), F.lit(0)).alias("ahead")).join(targets, "_source")
    within = Window.partitionBy("_source", "_slice").orderBy("_order").rowsBetween(Window.unboundedPreceding, 0)
    served = F.col("ahead") + F.col("running") - F.col("size") / 2
    times = [
        F.when(F.col("target") > 0, (served + F.lit(i) * F.col("source_size")) / F.col("target")).otherwise(F.lit(2.0 * i))
        for i in range(repeats)
    ]
    return (
        sized.drop("source").withColumn("running", F.sum("size").over(within))
        .join(shifts, ["_source", "_slice"])
        .select("row", "size", "source_size", "target", F.array(*times).alias("finish"), "_order")
    )


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, repeats: int = 2) -> DataFrame:
    """The mix itself: rows of ``docs`` in order of virtual finish time, up to the total budget.

    A document appears once for each pass that ends within the budget, so up
    to ``repeats`` times.  Null sources form a source of their own; null and
    empty texts have size 0 and stay in their place; an empty table stays
    empty.
    """
    queued = fair_queue(docs, weights, share, repeats)
    passes = queued.select("row", "_order", F.explode("finish").alias("finish")).where("finish <= 1")
    return passes.orderBy("finish", "_order").select("row.*")


def document_mix(spark: SparkSession, base: str) -> DataFrame:
    """Words that the mix takes from each document, with its source's size and target."""
    queued = fair_queue(read_table(spark, base, "documents").select("doc_id", "text", "source"))
    passes = F.size(F.filter("finish", lambda t: t <= 1))
    return queued.select("row.doc_id", "size", "source_size", "target", (F.col("size") * passes).alias("taken"))
