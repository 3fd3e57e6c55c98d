"""Prepare a corpus for training: filter, de-duplicate, mix and encode its documents.

``run`` applies the stages in order.  Each one works on all documents that the
stage before kept, and its result is written and read again, so a lost executor
costs part of one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telcolake.llm.bytepairs import encode_texts, vocabulary
from telcolake.llm.mixing import mix_sources
from telcolake.llm.passages import drop_repeated_passages
from telcolake.llm.quality import fit_quality, score_quality
from telcolake.llm.rows import read_table
from telcolake.llm.simhash import one_of_each_group
from telcolake.session import checkpoint_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that the quality classifier accepts (a score of 0.7 or more)."""
    trees = fit_quality(docs, read_table(spark, base, "labels"))
    return score_quality(docs, trees).where("quality_score >= 0.7").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each SimHash group."""
    return one_of_each_group(docs, shingle=3, max_bits=2)


def drop_passages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Every document without the passages of 35 words that also occur elsewhere."""
    cut = drop_repeated_passages(docs, k=35)
    changed = {"text": F.col("kept"), "n_chars": F.when(F.col("n_removed") > 0, F.length("kept")).otherwise(F.col("row.n_chars"))}
    return cut.select(*(changed[c].alias(c) if c in changed else F.col("row")[c].alias(c) for c in docs.columns))


def mix(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents in the order and number that the source weights ask for."""
    return mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents with their token ids and the byte offset at which each token ends."""
    made = encode_texts(docs, vocabulary())
    return made.select("row.*", "ids", "offsets")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicate removal", drop_near_duplicates),
    ("passage removal", drop_passages),
    ("source mixing", mix),
    ("token encoding", encode),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the documents table.

    Results between stages lie in a new folder under ``spark.checkpoint.dir``;
    the last of them stays there, as the returned frame reads it.
    """
    docs, folder = read_table(spark, base, "documents"), f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    for i, (_, stage) in enumerate(STAGES[:-1]):
        stage(spark, docs, base).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return STAGES[-1][1](spark, docs, base)
