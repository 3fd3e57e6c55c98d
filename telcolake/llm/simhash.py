"""Near-duplicate documents by 64-bit SimHash and a binary-trie self-join.

Every document becomes a fingerprint of its word shingles; fingerprints that
differ in few bits are linked, and linked documents form one component.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telcolake.llm.components import connected_components, local_components
from telcolake.llm.rows import byte_texts, map_batches, read_table, row_identity, whole_groups
from telcolake.session import reliable_checkpoint

SEED = 42
FRONTIER = 1 << 20
NAMED = ["_id_hash", "_text_hash"]


def shingle_hashes(text: bytes, size: int) -> np.ndarray:
    """XXH64 of every run of ``size`` lower-cased words; of the whole sequence if it is shorter."""
    words = text.lower().split()
    runs = zip(*(words[i:] for i in range(size))) if len(words) > size else [words] if words else []
    return np.array([xxhash.xxh64_intdigest(b" ".join(run), SEED) for run in runs], dtype=np.uint64)


def fingerprint(text: bytes, size: int = 3) -> int:
    """Bit i is set if it is set in more than half of the shingle hashes; 0 for a text without words."""
    hashes = shingle_hashes(text, size)
    counts = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 255 * 256):
        part = hashes[start : start + 255 * 256]
        padded = np.zeros(-(-len(part) // 255) * 255, dtype=np.uint64)
        padded[: len(part)] = part
        bits = np.unpackbits(padded.view(np.uint8), bitorder="little").reshape(-1, 255, 64)
        counts += np.add.reduce(bits, axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """Columns ``doc_id``, two hashes that name the row, and ``print`` (the fingerprint as a signed long)."""

    def run(batch: pa.RecordBatch) -> pa.Table:
        made = np.array([fingerprint(t, shingle) for t in byte_texts(batch.column(3))], dtype=np.uint64)
        return pa.table({**{n: batch.column(i) for i, n in enumerate(("doc_id", *NAMED))}, "print": made.view(np.int64)})

    rows = docs.select("doc_id", *row_identity(F.col("doc_id"), F.col("text")), F.col("text").cast("binary"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(rows, run, f"doc_id {id_type}, _id_hash long, _text_hash long, print long")


def block_masks(max_bits: int) -> list[int]:
    """Masks of four out of ``max_bits + 4`` bit blocks.

    Two values that differ in ``max_bits`` bits at most agree on all bits of
    at least one mask, since the differing bits touch ``max_bits`` blocks.
    """
    edges = np.linspace(0, 64, max_bits + 5).astype(int)
    blocks = [((1 << int(hi - lo)) - 1) << int(lo) for lo, hi in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(blocks, 4)]


def trie_self_join(values: np.ndarray, starts: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of positions whose values differ in 1 to ``max_bits`` bits, within each group.

    ``values`` are distinct unsigned integers, sorted within each group that
    begins at one of ``starts``; a trie node is then a range of positions that
    share their leading bits.  Pairs of nodes walk down together, one bit a
    step; a pair that takes different branches has one more differing bit, and
    is dropped once these exceed the budget.  A frontier beyond ``FRONTIER``
    pairs is halved and its halves finish one after the other.
    """
    ends = np.append(starts[1:], len(values))
    kept = ends - starts > 1
    first = np.stack([starts[kept], ends[kept], starts[kept], ends[kept], np.zeros(kept.sum(), dtype=np.int64)])
    stack = [(63, first)]
    while stack:
        bit, pairs = stack.pop()
        while bit >= 0 and pairs.shape[1]:
            if pairs.shape[1] > FRONTIER:
                middle = pairs.shape[1] // 2
                stack.append((bit, pairs[:, middle:]))
                pairs = pairs[:, :middle]
            ones = np.concatenate([[0], np.cumsum((values >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)])
            a0, a2, b0, b2, spent = pairs
            a1, b1 = a2 - (ones[a2] - ones[a0]), b2 - (ones[b2] - ones[b0])
            same, apart = a0 == b0, spent < max_bits
            below = [(a0, a1, b0, b1, spent, None), (a1, a2, b1, b2, spent, None),
                     (a0, a1, b1, b2, spent + 1, apart), (a1, a2, b0, b1, spent + 1, apart & ~same)]
            grown = []
            for l0, l1, r0, r1, cost, allowed in below:
                full = (l1 > l0) & (r1 > r0) & ((l0 != r0) | (l1 - l0 > 1))
                grown.append(np.stack([l0, l1, r0, r1, cost])[:, full if allowed is None else full & allowed])
            pairs, bit = np.concatenate(grown, axis=1), bit - 1
        if pairs.shape[1]:
            yield pairs[0], pairs[2]


def close_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints within ``max_bits`` differing bits.

    Each fingerprint goes to one bucket per mask, named by its masked bits.
    Four blocks are fixed in a bucket, so the trie below them holds at most
    2^(64 - four blocks) values, about four million for two bits, whatever the
    number of documents; and no value has more partners than the bit budget
    allows.  A bucket returns a spanning set of links rather than all pairs.
    """
    masks = F.array(*(F.lit(m - (1 << 64) if m >> 63 else m) for m in block_masks(max_bits)))
    dealt = prints.select("print", F.posexplode(masks).alias("mask", "bits")).select(
        "mask", F.col("print").bitwiseAND(F.col("bits")).alias("bucket"), "print"
    )

    def links(table: pa.Table) -> pa.Table:
        mask, bucket = (table.column(i).to_numpy() for i in (0, 1))
        values = table.column(2).to_numpy().view(np.uint64)
        order = np.lexsort((values, bucket, mask))
        mask, bucket, values = mask[order], bucket[order], values[order]
        starts = np.flatnonzero(np.append(True, (mask[1:] != mask[:-1]) | (bucket[1:] != bucket[:-1])))
        root = np.arange(len(values))
        for left, right in trie_self_join(values, starts, max_bits):
            step = local_components(len(values), root[left], root[right])
            root = step[root]
        far = np.flatnonzero(root != np.arange(len(values)))
        return pa.table({"a": values[far].view(np.int64), "b": values[root[far]].view(np.int64)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["mask", "bucket"]):
            yield from links(table).to_batches()

    sorted_buckets = dealt.repartition("mask", "bucket").sortWithinPartitions("mask", "bucket")
    return sorted_buckets.mapInArrow(run, "a long, b long")


def grouped_prints(docs: DataFrame, shingle: int, max_bits: int) -> tuple[DataFrame, DataFrame]:
    """The fingerprint of every row, and the ``root`` fingerprint of each distinct one's component."""
    prints = reliable_checkpoint(fingerprints(docs, shingle))
    distinct = prints.groupBy("print").agg(F.min("doc_id").alias("first"))
    stars = connected_components(close_links(distinct.select("print"), max_bits))
    return prints, distinct.join(stars, distinct["print"] == stars["node"], "left").select(
        "print", "first", F.coalesce("root", "print").alias("root")
    )


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for every row of ``docs``.

    ``component_id`` is the smallest id reachable over links of at most
    ``max_bits`` differing bits.  Only ASCII letters are lower-cased; words are
    runs without ASCII white space.  Texts that are null or hold no word have
    fingerprint zero and are linked like any other.  A null id never names a
    component that has another id; repeated rows all appear; other columns are
    ignored; an empty table gives an empty result.
    """
    prints, rooted = grouped_prints(docs, shingle, max_bits)
    named = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return (
        prints.join(rooted.join(named, "root").select("print", "component_id"), "print")
        .select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
    )


def one_of_each_group(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """One row of ``docs`` for each component of near duplicates: that of the smallest id.

    A null id is taken only if the component has no other; of repeated rows one stays.
    """
    prints, rooted = grouped_prints(docs, shingle, max_bits)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", *NAMED)).alias("kept")
    per_print = prints.groupBy("print").agg(first)
    kept = per_print.join(rooted, "print").groupBy("root").agg(F.min("kept").alias("kept")).select("kept._id_hash", "kept._text_hash")
    rows = docs.select(F.struct("*").alias("row"), *row_identity(F.col("doc_id"), F.col("text")))
    return rows.join(kept, NAMED, "left_semi").dropDuplicates(NAMED).select("row.*")


def document_components(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate components of the documents table: three-word shingles, two bits."""
    return near_duplicates(read_table(spark, base, "documents"), shingle=3, max_bits=2)
