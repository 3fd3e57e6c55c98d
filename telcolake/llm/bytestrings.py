"""Removal of byte strings that an earlier document already holds, with suffix arrays where texts differ.

Three steps narrow the text down.  Minimisers of all windows are counted, and
only runs of windows whose minimiser a second document has go on.  Equal runs
are collapsed.  Where different runs meet in one bucket, their text travels
there, and suffix arrays over it find the windows that they share.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telcolake.llm.passages import covered
from telcolake.llm.rows import map_batches, read_table, row_identity, scratch_table, whole_groups
from telcolake.llm.suffixes import suffix_array
from telcolake.llm.superkmers import RangeHashes, Runs, mix, window_runs
from telcolake.session import reliable_checkpoint

GRAM = 24
SYMBOLS = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
CHUNK = 1 << 16
#: Texts read at a time, and bytes of text per range of minimisers.
AT_ONCE, RANGE_BYTES = 256, 1 << 23
CROWD = 1 << 14
DOC = ["_id_hash", "_text_hash"]
LAST = (1 << 63) - 1


def few_at_once(fn: Callable[[pa.RecordBatch], pa.Table]) -> Callable[[pa.RecordBatch], Iterator[pa.Table]]:
    """Apply ``fn`` to some rows of a batch at a time, so that few texts are held at once."""
    return lambda batch: (fn(batch.slice(at, AT_ONCE)) for at in range(0, batch.num_rows, AT_ONCE))


def byte_runs(text: bytes, k: int) -> Runs | None:
    return window_runs(SYMBOLS[np.frombuffer(text, dtype=np.uint8)], k, min(GRAM, k), inner=False)


def upper_half(value: np.ndarray) -> np.ndarray:
    """Enough of a 64-bit minimiser to find it again among those of one text."""
    return (value >> 32).astype(np.int32)


def shared_minimisers(docs: DataFrame, k: int) -> DataFrame:
    """``_text_hash`` and ``minimisers`` (the upper 32 bits of each): those of each text that another text has too.

    Minimisers travel packed, by ranges of their value, which grow in number
    with the text and so stay small.  Within a batch equal
    ones are recognised on the spot and only one of them is sent on, so that a
    string in very many documents stays a small group.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = max(1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // RANGE_BYTES))

    def packed(part: np.ndarray, known: bool, owner: np.ndarray, value: np.ndarray) -> Iterator[pa.Table]:
        order = np.lexsort((owner, part))
        part, owner, value = part[order], owner[order], value[order]
        cuts = np.flatnonzero(np.append(True, part[1:] != part[:-1])) if len(part) else np.zeros(0, int)
        ends = np.append(cuts[1:], len(part))
        yield pa.table({
            "part": part[cuts].astype(np.int32), "known": np.full(len(cuts), known),
            "owners": pa.array([owner[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary()),
            "values": pa.array([value[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary()),
        })

    def send(batch: pa.RecordBatch) -> Iterator[pa.Table]:
        for at in range(0, batch.num_rows, AT_ONCE):
            yield from send_some(batch.slice(at, AT_ONCE))

    def send_some(batch: pa.RecordBatch) -> Iterator[pa.Table]:
        values, owners = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for text, name in zip(batch.column(0), batch.column(1).to_numpy()):
            runs = byte_runs(text.as_py() or b"", k)
            if runs:
                values.append(np.unique(runs.bucket))
                owners.append(np.full(len(values[-1]), name))
        value, owner = np.concatenate(values), np.concatenate(owners)
        order = np.argsort(value, kind="stable")
        value, owner = value[order], owner[order]
        first = np.append(True, value[1:] != value[:-1])[: len(value)]
        alone = first & np.append(first[1:], True)[: len(value)]
        yield from packed(value[first] % ranges, False, owner[first], value[first])
        yield from packed(owner[~alone] % ranges, True, owner[~alone], value[~alone])

    def meet(table: pa.Table) -> pa.Table:
        def joined(known: bool) -> tuple[np.ndarray, np.ndarray]:
            rows = table.filter(pc.equal(table["known"], known))
            return tuple(np.frombuffer(b"".join(rows[c].to_pylist()), dtype=np.int64) for c in ("owners", "values"))

        owner, value = joined(False)
        order = np.argsort(value, kind="stable")
        owner, value = owner[order], value[order]
        same = value[1:] == value[:-1]
        twice = np.append(same, False)[: len(value)] | np.append(False, same)[: len(value)]
        known = joined(True)
        owner, value = np.append(owner[twice], known[0]), np.append(value[twice], known[1])
        return pa.table({"_text_hash": owner, "minimiser": upper_half(value)})

    sent = map_batches(docs.select(F.col("text").cast("binary"), "_text_hash"), send, "part int, known boolean, owners binary, values binary")
    found = sent.groupBy("part").applyInArrow(meet, "_text_hash long, minimiser int")
    return found.groupBy("_text_hash").agg(F.collect_list("minimiser").alias("minimisers"))


def _shared_runs(docs: DataFrame, k: int) -> DataFrame:
    """The runs of windows whose minimiser is shared."""

    def run(batch: pa.RecordBatch) -> pa.Table:
        made, rows = [Runs(*(np.zeros(0, int),) * 4, np.zeros(0, bool))], [np.zeros(0, int)]
        for i, (text, minimisers) in enumerate(zip(batch.column(3), batch.column(4))):
            runs = byte_runs(text.as_py(), k)
            wanted, own = np.sort(minimisers.values.to_numpy()), upper_half(runs.bucket)
            at = np.minimum(np.searchsorted(wanted, own), len(wanted) - 1)
            kept = wanted[at] == own
            made.append(Runs(*(c[kept] for c in runs)))
            rows.append(np.full(len(made[-1].start), i))
        flat, owner = Runs(*(np.concatenate(c) for c in zip(*made))), pa.array(np.concatenate(rows))
        return pa.table({
            **{c: batch.column(j).take(owner) for j, c in enumerate((*DOC, "rank"))}, "start": flat.start.astype(np.int32),
            "windows": flat.windows.astype(np.int32), "bucket": flat.bucket, "digest": flat.digest,
        })

    texts = docs.select(*DOC, F.coalesce("doc_id", F.lit(LAST)).alias("rank"), F.col("text").cast("binary").alias("text")).join(
        shared_minimisers(docs, k), "_text_hash"
    )
    return map_batches(
        texts.where(F.length("text") >= k).select(*DOC, "rank", "text", "minimisers"), few_at_once(run),
        "_id_hash long, _text_hash long, rank long, start int, windows int, bucket long, digest long",
    )


def equal_windows(texts: list[bytes], k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For all windows of ``k`` bytes: the text, the offset, and a number that equal windows share.

    In a suffix array of the joined texts, windows with the same bytes stand side by side.
    """
    joined = np.frombuffer(b"".join(t + b"\0" for t in texts), dtype=np.uint8)
    sizes = np.array([len(t) + 1 for t in texts])
    ends = np.cumsum(sizes)
    symbols = joined.astype(np.int64) + 2
    symbols[ends - 1] = 1
    order = suffix_array(symbols)
    text = np.searchsorted(ends, order, side="right")
    whole = order + k < ends[text]
    order, text = order[whole], text[whole]
    rows = np.lib.stride_tricks.sliding_window_view(joined, k)[order]
    number = np.cumsum(np.append(True, (rows[1:] != rows[:-1]).any(axis=1))[: len(order)])
    return text, order - (ends - sizes)[text], number


def repeated_windows(texts: list[bytes], low: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, offset and hash of the windows that texts with different ``low`` may share, in order.

    Windows are compared by their hash, so a few more may be among them but none is missing.
    """
    windows = np.array([len(t) - k + 1 for t in texts])
    text = np.repeat(np.arange(len(texts)), windows)
    place = np.arange(len(text)) + text * (k - 1)
    name = RangeHashes(SYMBOLS[np.frombuffer(b"".join(texts), dtype=np.uint8)]).every(k)[place]
    order = np.argsort(name)
    sorted_names, owner = name[order], low[text[order]]
    begins = np.flatnonzero(np.append(True, sorted_names[1:] != sorted_names[:-1]))
    mixed = np.minimum.reduceat(owner, begins) < np.maximum.reduceat(owner, begins)
    kept = np.sort(order[np.repeat(mixed, np.diff(np.append(begins, len(name))))])
    return text[kept], kept - (np.cumsum(windows) - windows)[text[kept]], name[kept]


def window_numbers(stretches: list[bytes], name: np.ndarray, k: int) -> np.ndarray:
    """A number for every window of different stretches, one after the other, that equal windows share.

    ``name`` holds their hashes.  Only stretches that may share a window with another are sorted.
    """
    windows = np.array([len(s) - k + 1 for s in stretches])
    begins, number = np.cumsum(windows) - windows, np.arange(len(name))
    _, which, times = np.unique(name, return_inverse=True, return_counts=True)
    asked = np.flatnonzero(np.maximum.reduceat(times[which], begins) > 1)
    if len(asked):
        one, at, same = equal_windows([stretches[i] for i in asked.tolist()], k)
        number[begins[asked[one]] + at] = same + len(name)
    return number


def earlier_offsets(runs: pa.Table, k: int) -> pa.Table:
    """Offsets of windows in each run's ``text`` that a run with a smaller ``low`` has as well.

    Only stretches of windows that may be shared are compared, and each different stretch once.
    """
    low, texts = runs["low"].to_numpy(), runs["text"].to_pylist()
    text, offset, name = repeated_windows(texts, low, k)
    if not len(text):
        return runs.select(["bucket", "digest"]).slice(0, 0).append_column("offsets", pa.array([], pa.list_(pa.int32())))
    begins = np.flatnonzero((np.diff(text, prepend=-1) != 0) | (np.diff(offset, prepend=-1) != 1))
    sizes = np.diff(np.append(begins, len(text)))
    known: dict[bytes, int] = {}
    stretch = np.array([known.setdefault(texts[t][o : o + n + k - 1], len(known)) for t, o, n in
                        zip(text[begins].tolist(), offset[begins].tolist(), sizes.tolist())])
    _, first = np.unique(stretch, return_index=True)
    inside = np.arange(len(text)) - np.repeat(begins, sizes)
    starts = np.cumsum(sizes[first]) - sizes[first]
    places = np.arange(sizes[first].sum()) + np.repeat(begins[first] - starts, sizes[first])
    number = window_numbers(list(known), name[places], k)[np.repeat(starts[stretch], sizes) + inside]
    least = np.full(number.max() + 1, LAST)
    np.minimum.at(least, number, low[text])
    gone = least[number] < low[text]
    text, offset = text[gone], offset[gone]
    cuts = np.flatnonzero(np.append(True, text[1:] != text[:-1]))[: len(text)]
    lists = pa.ListArray.from_arrays(pa.array(np.append(cuts, len(text)), pa.int32()), pa.array(offset, pa.int32()))
    found = runs.select(["bucket", "digest"]).take(pa.array(text[cuts]))
    return found.append_column("offsets", lists)


def _texts_of_runs(docs: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """The bytes of each of the ``asked`` runs, a packed string of windows."""

    def run(batch: pa.RecordBatch) -> pa.Table:
        rows = [(r, text.as_py()) for text, wanted in zip(batch.column(0), batch.column(1)) for r in wanted.as_py()]
        return pa.table({
            **{c: pa.array([r[c] for r, _ in rows], pa.int64()) for c in ("bucket", "digest", "low", "texts")},
            "text": pa.array([t[r["start"] : r["start"] + r["windows"] + k - 1] for r, t in rows], pa.binary()),
        })

    lists = asked.groupBy(*DOC).agg(F.collect_list(F.struct("start", "windows", "bucket", "digest", "low", "texts")).alias("asked"))
    # Repeated rows hold the same text, so one of them is enough.
    texts = docs.select(*DOC, F.col("text").cast("binary").alias("text")).join(lists, DOC).dropDuplicates(DOC).select("text", "asked")
    return map_batches(texts, few_at_once(run), "bucket long, digest long, low long, texts long, text binary")


def _earlier_within_buckets(packed: DataFrame, k: int) -> DataFrame:
    """``offsets`` of earlier windows per run, by suffix arrays over whole buckets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for table in whole_groups(batches, ["bucket"]):
            held.append(table)
            size += pc.sum(pc.binary_length(table["text"])).as_py()
            if size >= CHUNK:
                yield from earlier_offsets(pa.concat_tables(held), k).to_batches()
                held, size = [], 0
        if held:
            yield from earlier_offsets(pa.concat_tables(held), k).to_batches()

    sent = packed.select("bucket", "digest", "low", "text").repartition("bucket").sortWithinPartitions("bucket")
    return sent.mapInArrow(run, "bucket long, digest long, offsets array<int>")


def _earlier_by_name(packed: DataFrame, k: int) -> DataFrame:
    """The same for buckets of very many texts: each window is compared by 128 bits that name it."""

    def run(batch: pa.RecordBatch) -> pa.Table:
        texts = batch.column(3).to_pylist()
        sizes = np.array([len(t) - k + 1 for t in texts], dtype=np.int64)
        owner = pa.array(np.repeat(np.arange(len(texts)), sizes))
        return pa.table({
            **{c: batch.column(i).take(owner) for i, c in enumerate(("bucket", "digest", "low"))},
            "offset": pa.array([o for n in sizes.tolist() for o in range(n)], pa.int32()),
            "window": pa.array([xxhash.xxh3_128_digest(t[o : o + k]) for t in texts for o in range(len(t) - k + 1)], pa.binary()),
        })

    windows = map_batches(packed.select("bucket", "digest", "low", "text"), run,
                          "bucket long, digest long, low long, offset int, window binary")
    firsts = windows.groupBy("window").agg(F.min("low").alias("first"))
    return windows.join(firsts, "window").where("first < low").groupBy("bucket", "digest").agg(F.collect_list("offset").alias("offsets"))


def earlier_windows(docs: DataFrame, k: int, crowd: int = CROWD) -> DataFrame:
    """For each document: ``marks``, a list of (start, windows, offsets) of windows that a smaller id has as well.

    Equal runs are judged once, for the smallest id that has them: all others
    lose the whole run (``offsets`` is null), and that one loses the windows
    that another run of its bucket has from a smaller id still.
    """
    with ExitStack() as stack:
        def kept(table: DataFrame) -> DataFrame:
            return stack.enter_context(scratch_table(table))

        runs = kept(_shared_runs(docs, k))
        judged = kept(runs.groupBy("bucket", "digest").agg(F.min("rank").alias("low"), *(F.first(c).alias(c) for c in (*DOC, "start", "windows"))))
        crowds = judged.groupBy("bucket").agg(F.count("*").alias("texts")).where("texts > 1")
        packed = kept(_texts_of_runs(docs, judged.join(crowds, "bucket"), k))
        partly = _earlier_within_buckets(packed.where(F.col("texts") <= crowd), k).union(
            _earlier_by_name(packed.where(F.col("texts") > crowd), k))
        known = judged.select("bucket", "digest", "low").join(partly, ["bucket", "digest"], "left")
        found = runs.join(known, ["bucket", "digest"]).where("rank > low or offsets is not null")
        marks = found.withColumn("offsets", F.expr("if(rank > low, null, offsets)"))
        return reliable_checkpoint(marks.groupBy(*DOC).agg(F.collect_list(F.struct("start", "windows", "offsets")).alias("marks")))


def first_of_each_text(named: DataFrame, k: int) -> DataFrame:
    """The row with the smallest id of every text of ``k`` bytes or more, as ``doc_id``, ``text`` and its hashes.

    Rows are compared by 128 bits of their text, so whole copies are settled
    before anything else is made of them.
    """
    long = named.where(F.octet_length("text") >= k)
    return long.groupBy("_text_hash", "_more").agg(
        F.min(F.struct(F.coalesce("doc_id", F.lit(LAST)).alias("rank"), "_id_hash")).alias("first")).select("_text_hash", "_more", "first.*")


def drop_earlier_strings(docs: DataFrame, k: int = 50, crowd: int = CROWD) -> DataFrame:
    """``row`` (the document as it came), ``kept`` (its remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans``.

    A byte goes if a string of ``k`` bytes over it also starts in a document
    with a smaller id; ``n_spans`` counts the runs of removed bytes.  Null texts
    count as empty, very long texts are read whole, other columns may have any
    name, and an empty table gives an empty result.  A null id is larger than
    any other; rows with equal ids take nothing from each other.  Buckets of
    more than ``crowd`` different texts are spread over tasks window by window.
    """
    named = docs.select(F.struct("*").alias("row"), "doc_id", "text", *row_identity(F.col("doc_id"), F.col("text")), F.xxhash64("text", F.lit(2)).alias("_more"))
    firsts = reliable_checkpoint(first_of_each_text(named, k))
    alone = named.select("doc_id", "text", *DOC).join(firsts, DOC, "left_semi").dropDuplicates(DOC)
    with scratch_table(alone) as texts:
        marks = earlier_windows(texts, k, crowd)
    # A later copy loses every window of its text.  Copies are found by hashes, so that texts are shuffled once below.
    whole = F.array(F.struct(F.lit(0).alias("start"), (F.col("size") - (k - 1)).alias("windows"), F.lit(None).cast("array<int>").alias("offsets")))
    sizes = named.select("doc_id", *DOC, "_more", F.octet_length("text").alias("size"))
    copies = sizes.join(firsts.select("_text_hash", "_more", "rank"), ["_text_hash", "_more"]).where(F.coalesce("doc_id", F.lit(LAST)) > F.col("rank"))
    marks = marks.union(copies.select(*DOC, whole.alias("marks")).dropDuplicates(DOC))

    def run(batch: pa.RecordBatch) -> pa.Table:
        made = []
        for text, found in zip(batch.column(0).field("text").cast(pa.binary()), batch.column(1)):
            value = np.frombuffer(text.as_py() or b"", dtype=np.uint8)
            gone = covered(len(value), found.as_py() or [], k)
            made.append((value[~gone].tobytes(), len(value), int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum())))
        columns = list(zip(*made)) or [()] * 4
        kinds = {"kept": pa.binary(), "n_bytes": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64()}
        return pa.table({"row": batch.column(0), **{n: pa.array(c, t) for c, (n, t) in zip(columns, kinds.items())}})

    joined = named.select("row", *DOC).join(marks, DOC, "left").select("row", "marks")
    kind = joined.schema["row"].dataType.simpleString()
    return map_batches(joined, few_at_once(run), f"row {kind}, kept binary, n_bytes long, n_removed long, n_spans long")


def document_strings(spark: SparkSession, base: str) -> DataFrame:
    """Bytes before and removed per document for strings of 50 bytes, and a digest of the remaining bytes."""
    cut = drop_earlier_strings(read_table(spark, base, "documents").select("doc_id", "text"), k=50)
    return cut.select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
