"""Read landing feeds and reference tables with their fixed schemas.

A landing folder holds one Parquet dataset per feed (``<base>/<feed>.parquet``).
Reading through the fixed schema keeps column types stable across batches,
and lets Catalyst prune the scan down to the columns a job really uses.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telcolake.sources.schemas import FEED_FOLDER, FEEDS, LANDING


def feed_path(base: str, name: str) -> str:
    """Path of one feed under a landing folder."""
    return os.path.join(base, f"{name}.parquet")


def read_feed(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one feed of a landing folder with its fixed schema, no inference.

    The folder is listed on every call, so files that landed since are seen.
    """
    return spark.read.schema(FEEDS[name]).parquet(feed_path(base, name))


def bronze_scan(spark: SparkSession, path: str, schema: str, lines: bool = False) -> DataFrame:
    """Read JSON landing files recursively under an entity folder, each with its path.

    A file lies under ``<entity>/<yyyy-MM-dd>/<HH>/``, or in folders that name
    these two ``event_date=`` and ``event_hour=``, and holds one document or
    array, or one document on each of its ``lines``.  The schema is always
    explicit, so a field that no file has is NULL.
    """
    named = F.regexp_replace(F.col("_metadata.file_path"), "/event_date=([^/]*)/event_hour=([^/]*)/", "/$1/$2/")
    reader = spark.read.schema(schema).option("multiLine", not lines).option("recursiveFileLookup", True)
    return reader.json(path).withColumn("source_file", named)


def read_json_feed(spark: SparkSession, base: str, name: str, lines: bool = False) -> DataFrame:
    """One feed from its raw JSON files, with the columns of its landing table; a file's own time is its arrival."""
    schema = FEEDS[name].removesuffix(f", {LANDING}")
    rows = bronze_scan(spark, os.path.join(base, FEED_FOLDER[name]), schema, lines)
    return rows.withColumn("landed_at", F.col("_metadata.file_modification_time").cast("timestamp_ntz"))
