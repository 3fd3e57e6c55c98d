"""Removal of word passages that occur more than once in a corpus."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telcolake.llm.rows import map_batches, read_table, row_identity, scratch_table
from telcolake.llm.superkmers import RUN_COLUMNS, Runs, shared_runs, window_runs
from telcolake.session import reliable_checkpoint

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
GRAM = 8
DOC = ["_id_hash", "_text_hash"]


def word_runs(docs: DataFrame, k: int) -> DataFrame:
    """The runs of ``k``-word windows of every document, beside the two hashes that name it."""

    def run(batch: pa.RecordBatch) -> pa.Table:
        made, rows = [], []
        for i, text in enumerate(batch.column(2)):
            words = (text.as_py() or b"").split()
            found = window_runs(np.array([xxhash.xxh3_64_intdigest(w) for w in words], dtype=np.uint64), k, min(GRAM, k))
            if found:
                made.append(found)
                rows.append(np.full(len(found.start), i))
        flat = Runs(*(np.concatenate(c) for c in zip(*made))) if made else Runs(*(np.zeros(0, int),) * 4, np.zeros(0, bool))
        owner = pa.array(np.concatenate(rows) if rows else np.zeros(0, int))
        return pa.table({
            "_id_hash": batch.column(0).take(owner), "_text_hash": batch.column(1).take(owner),
            "start": flat.start.astype(np.int32), "windows": flat.windows.astype(np.int32), "bucket": flat.bucket,
            "digest": flat.digest, "again": flat.again,
        })

    return map_batches(docs.select(*DOC, F.col("text").cast("binary")), run, f"_id_hash long, _text_hash long, {RUN_COLUMNS}")


def _windows_of_runs(docs: DataFrame, wanted: DataFrame, k: int) -> DataFrame:
    """Cut each wanted run, a packed string of words, into its windows; each is named by 128 bits of its text."""

    def run(batch: pa.RecordBatch) -> pa.Table:
        bucket, digest, times, offset, window = [], [], [], [], []
        for text, asked in zip(batch.column(0), batch.column(1)):
            words = text.as_py().split()
            for r in asked.as_py():
                packed = words[r["start"] : r["start"] + r["windows"] + k - 1]
                made = [xxhash.xxh3_128_digest(b" ".join(packed[i : i + k])) for i in range(r["windows"])]
                window += made
                offset += range(len(made))
                for column, name in ((bucket, "bucket"), (digest, "digest"), (times, "times")):
                    column += [r[name]] * len(made)
        return pa.table({
            "bucket": pa.array(bucket, pa.int64()), "digest": pa.array(digest, pa.int64()),
            "times": pa.array(times, pa.int64()), "offset": pa.array(offset, pa.int32()),
            "window": pa.array(window, pa.binary()),
        })

    asked = wanted.groupBy(*DOC).agg(F.collect_list(F.struct("start", "windows", "bucket", "digest", "times")).alias("asked"))
    texts = docs.select(*DOC, F.col("text").cast("binary").alias("text")).join(asked, DOC).select("text", "asked")
    return map_batches(texts, run, "bucket long, digest long, times long, offset int, window binary")


def repeated_windows(docs: DataFrame, k: int) -> DataFrame:
    """For each document with repeated windows: ``marks``, a list of (start, windows, offsets).

    ``offsets`` are those of the repeated windows, counted from ``start``; null
    means all of them.  Runs equal in bucket and digest hold the same words,
    so a bucket with a single text needs no more than its count.  Where texts
    differ within a bucket, one copy of each is cut into windows, which are
    then sorted and counted; keyed by window, a hot bucket spreads over tasks.
    """
    with scratch_table(word_runs(docs, k)) as runs, scratch_table(shared_runs(runs)) as shared:
        texts = shared.groupBy("bucket", "digest").agg(
            F.count("*").alias("times"), F.max("again").alias("again"), *(F.first(c).alias(c) for c in (*DOC, "start", "windows"))
        )
        kinds = shared.groupBy("bucket").agg(F.min("digest").alias("low"), F.max("digest").alias("high"))
        judged = texts.join(kinds, "bucket").withColumn("single", F.expr("low = high and not again"))
        windows = reliable_checkpoint(_windows_of_runs(docs, judged.where("not single"), k))
        counts = windows.groupBy("bucket", "window").agg(F.sum("times").alias("total")).where("total > 1")
        partly = windows.join(counts, ["bucket", "window"]).groupBy("bucket", "digest").agg(F.collect_list("offset").alias("offsets"))
        wholly = judged.where("single").select("bucket", "digest", F.lit(None).cast("array<int>").alias("offsets"))
        marks = shared.join(wholly.union(partly), ["bucket", "digest"])
        return reliable_checkpoint(
            marks.groupBy(*DOC).agg(F.collect_list(F.struct("start", "windows", "offsets")).alias("marks"))
        )


def covered(n: int, marks: list[dict], k: int) -> np.ndarray:
    """Which of ``n`` words lie in a marked window."""
    edge = np.zeros(n + 1, dtype=np.int64)
    for mark in marks:
        if mark["offsets"] is None:
            edge[mark["start"]] += 1
            edge[mark["start"] + mark["windows"] + k - 1] -= 1
        else:
            starts = mark["start"] + np.array(mark["offsets"])
            np.add.at(edge, starts, 1)
            np.add.at(edge, starts + k, -1)
    return np.cumsum(edge[:-1]) > 0


def cut_words(text: bytes, marks: list[dict], k: int) -> tuple[bytes, int, int]:
    """The text without its marked words, and the numbers of words before and removed."""
    spans = np.array([m.span() for m in WORD.finditer(text)])
    gone = covered(len(spans), marks, k)
    turns = np.flatnonzero(np.diff(np.concatenate([[True], gone, [True]])))
    begins = np.append(spans[:, 0], len(text))
    kept = b"".join(text[begins[a] : begins[b]] for a, b in zip(turns[::2], turns[1::2]))
    return kept, len(spans), int(gone.sum())


def drop_repeated_passages(docs: DataFrame, k: int = 35) -> DataFrame:
    """``row`` (the document as it came), ``kept`` (its text without repeated words), ``n_words``, ``n_removed``.

    A word goes if it lies in a window of ``k`` words whose sequence also
    starts anywhere else in the table, the same document included; all copies
    go.  Words are runs without ASCII white space, compared as they are.
    White space between kept words stays.  Null texts count as empty and are
    returned as null; repeated rows are copies of each other.
    """
    named = docs.select(F.struct("*").alias("row"), F.col("text"), *row_identity(F.col("doc_id"), F.col("text")))
    marks = repeated_windows(named, k)

    def run(batch: pa.RecordBatch) -> pa.Table:
        kept, total, removed = [], [], []
        for text, found in zip(batch.column(0).field("text").cast(pa.binary()), batch.column(1)):
            value = text.as_py()
            if found.is_valid:
                made = cut_words(value, found.as_py(), k)
            else:
                made = value, len((value or b"").split()), 0
            for column, x in zip((kept, total, removed), made):
                column.append(x)
        return pa.table({
            "row": batch.column(0), "kept": pa.array(kept, pa.binary()).cast(pa.string()),
            "n_words": pa.array(total, pa.int64()), "n_removed": pa.array(removed, pa.int64()),
        })

    joined = named.join(marks, DOC, "left").select("row", "marks")
    kind = joined.schema["row"].dataType.simpleString()
    return map_batches(joined, run, f"row {kind}, kept string, n_words long, n_removed long")


def document_passages(spark: SparkSession, base: str) -> DataFrame:
    """Words before and removed per document for 35-word windows, and a digest of the kept words."""
    cut = drop_repeated_passages(read_table(spark, base, "documents").select("doc_id", "text"), k=35)
    words = F.btrim(F.regexp_replace(F.coalesce("kept", F.lit("")), r"[\x20\x09-\x0D]+", " "), F.lit(" "))
    return cut.select("row.doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
