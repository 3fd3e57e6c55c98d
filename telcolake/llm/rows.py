"""Helpers shared by the corpus operations: readers, Arrow mapping, row identity, scratch tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telcolake.session import checkpoint_dir

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One Parquet table of a corpus folder; the path may lie in any store that Spark reads."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def map_batches(df: DataFrame, fn: Callable[[pa.RecordBatch], Iterable[pa.Table] | pa.Table], schema: str) -> DataFrame:
    """Apply ``fn`` to every Arrow batch of ``df``; it returns one table or yields several."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = fn(batch)
            for table in [made] if isinstance(made, pa.Table) else made:
                yield from table.to_batches()

    return df.mapInArrow(run, schema)


def byte_texts(column: pa.Array) -> Iterator[bytes]:
    """The values of a binary column one at a time, null as empty."""
    for value in column:
        yield value.as_py() or b""


def whole_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Tables that never split a group, from batches that are sorted by ``keys`` (not null)."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy() for k in keys]
        other = np.flatnonzero(np.any([c != c[-1] for c in columns], axis=0))
        cut = int(other[-1]) + 1 if len(other) else 0
        if cut:
            held.append(batch.slice(0, cut))
        if held and (cut or any(held[-1].column(k)[-1].as_py() != c[0] for k, c in zip(keys, columns))):
            yield pa.Table.from_batches(held)
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def row_identity(id_column: Column, text: Column) -> list[Column]:
    """Two hashes that name a document by id and text.

    Repeated rows share them on purpose: whatever holds for one holds for the
    other.  A null id or text has a defined hash as well.
    """
    return [F.xxhash64(id_column).alias("_id_hash"), F.xxhash64(text, F.lit(1)).alias("_text_hash")]


@contextmanager
def brief_shuffles(spark: SparkSession):
    """Have Spark delete a query's shuffle files when the query ends, not when the driver next collects its garbage."""
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


@contextmanager
def scratch_table(df: DataFrame):
    """Write ``df`` to a new folder under the shared checkpoint folder, and remove that folder at the end.

    Later steps read the folder, so the shuffle files that it was made from go at once.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/scratch-{uuid.uuid4().hex}"
    with brief_shuffles(spark):
        df.write.parquet(path)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        made = spark._jvm.org.apache.hadoop.fs.Path(path)
        made.getFileSystem(spark._jsc.hadoopConfiguration()).delete(made, True)
