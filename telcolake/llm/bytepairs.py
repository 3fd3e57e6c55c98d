"""Byte-level byte-pair encoding of whole texts, and decoding."""

from __future__ import annotations

import base64
import functools
import heapq
import os
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telcolake.llm.pretokens import boundaries, class_runs
from telcolake.llm.rows import map_batches, read_table

NEVER = np.uint32(0xFFFFFFFF)
CACHED_PIECES = 400_000
CHUNK = 1 << 20
LONG_PIECE = 512


class Codec:
    """A vocabulary of byte strings by rank, with the merges that it implies.

    ``encode`` and ``decode`` are inverse for every valid text.  Pieces met
    before are answered from a cache, which is emptied when it is full.
    """

    def __init__(self, rank_lines: bytes, runs: tuple[np.ndarray, np.ndarray]):
        ranks = {base64.b64decode(t): int(i) for t, i in map(bytes.split, rank_lines.splitlines())}
        self.classes = np.repeat(runs[1], np.diff(np.append(runs[0], 0x110000)))
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        keys = np.array(sorted(pairs), dtype=np.uint64)
        self.keys, self.merged = np.append(keys, ~np.uint64(0)), np.array([*(pairs[int(k)] for k in keys), NEVER], dtype=np.uint32)
        self.of_byte = np.array([ranks[bytes([i])] for i in range(256)], dtype=np.uint32)
        self.sizes = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        for token, rank in ranks.items():
            self.sizes[rank] = len(token)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.letters = np.frombuffer(b"".join(t for t, _ in sorted(ranks.items(), key=lambda x: x[1])), dtype=np.uint8)
        self.cache: dict[str, bytes] = {}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each joined pair, or ``NEVER``."""
        wanted = left.astype(np.uint64) << np.uint64(32) | right
        at = np.searchsorted(self.keys, wanted)
        return np.where(self.keys[at] == wanted, self.merged[at], NEVER)

    def _merge_long(self, ids: list[int]) -> np.ndarray:
        """Merge one long piece: lowest rank first, leftmost among equals."""
        after, before = [*range(1, len(ids)), -1], [-1, *range(len(ids) - 1)]
        first = self._rank(np.array(ids[:-1], dtype=np.uint32), np.array(ids[1:], dtype=np.uint32)).tolist()
        heap = [(r, i, ids[i], ids[i + 1]) for i, r in enumerate(first) if r != NEVER]
        heapq.heapify(heap)
        ranks = functools.lru_cache(maxsize=1 << 16)(lambda a, b: int(self._rank(np.uint32([a]), np.uint32([b]))[0]))
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if ids[i] != left or j < 0 or ids[j] != right:
                continue
            ids[i], ids[j], after[i] = rank, -1, after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for a in (before[i], i):
                b = after[a] if a >= 0 else -1
                if b >= 0 and (r := ranks(ids[a], ids[b])) != NEVER:
                    heapq.heappush(heap, (r, a, ids[a], ids[b]))
        return np.array([x for x in ids if x >= 0], dtype=np.uint32)

    def merge(self, pieces: Sequence[bytes]) -> list[bytes]:
        """The ids of each piece, packed as little-endian 32-bit integers.

        Pieces merge side by side: in each step every piece joins all places
        where its lowest-ranked pair stands, leftmost first where they overlap.
        """
        done: list[bytes] = [b""] * len(pieces)
        short = [i for i, p in enumerate(pieces) if 0 < len(p) <= LONG_PIECE]
        for i, p in enumerate(pieces):
            if len(p) > LONG_PIECE:
                done[i] = self._merge_long(self.of_byte[np.frombuffer(p, dtype=np.uint8)].tolist()).tobytes()
        if not short:
            return done
        ids = self.of_byte[np.frombuffer(b"".join(pieces[i] for i in short), dtype=np.uint8)]
        owner = np.repeat(np.array(short), [len(pieces[i]) for i in short])
        rank = np.append(np.where(owner[1:] == owner[:-1], self._rank(ids[:-1], ids[1:]), NEVER), NEVER)
        while len(ids):
            first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            size = np.diff(np.append(first, len(ids)))
            least = np.minimum.reduceat(rank, first)
            if (ended := least == NEVER).any():
                packed = ids.tobytes()
                for i, a, n in zip(owner[first[ended]].tolist(), first[ended].tolist(), size[ended].tolist()):
                    done[i] = packed[4 * a : 4 * (a + n)]
                going = np.repeat(~ended, size)
                ids, owner, rank = ids[going], owner[going], rank[going]
                least, size = least[~ended], size[~ended]
                if not len(ids):
                    break
            hit = rank == np.repeat(least, size)
            at = np.flatnonzero(hit)
            fresh = np.append(True, np.diff(at) > 1)
            at = at[(at - at[fresh][np.cumsum(fresh) - 1]) % 2 == 0]
            ids[at] = rank[at]
            keep = np.ones(len(ids), dtype=bool)
            keep[at + 1] = False
            place = np.cumsum(keep) - 1
            ids, owner, rank = ids[keep], owner[keep], rank[keep]
            stale = np.unique(np.concatenate([place[at], np.maximum(place[at] - 1, 0)]))
            stale = stale[stale < len(ids) - 1]
            rank[-1] = NEVER
            joined = owner[stale] == owner[stale + 1]
            rank[stale] = NEVER
            rank[stale[joined]] = self._rank(ids[stale[joined]], ids[stale[joined] + 1])
        return done

    def _encode_chunk(self, texts: list[str]) -> Iterator[np.ndarray]:
        joined = "\0".join(texts) + "\0"
        points = np.frombuffer(joined.encode("utf-32-le"), dtype=np.uint32)
        ends = np.cumsum([len(t) + 1 for t in texts]) - 1
        begins = boundaries(points, ends, self.classes)
        cuts = begins.tolist()
        pieces = [joined[a:b] for a, b in zip(cuts, [*cuts[1:], len(joined)])]
        for e in np.searchsorted(begins, ends).tolist():
            pieces[e] = ""
        if len(self.cache) > CACHED_PIECES:
            self.cache.clear()
        new = list({p for p in pieces if p not in self.cache})
        self.cache.update(zip(new, self.merge([p.encode() for p in new])))
        found, last = list(map(self.cache.__getitem__, pieces)), 0
        for e in np.searchsorted(begins, ends).tolist():
            yield np.frombuffer(b"".join(found[last:e]), dtype="<u4")
            last = e + 1

    def encode(self, texts: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each text its ids, and the byte offset at which each token ends."""
        held, size = [], 0
        for i, text in enumerate(texts):
            held.append(text)
            size += len(text) + 1
            if size >= CHUNK or i == len(texts) - 1:
                for ids in self._encode_chunk(held):
                    yield ids, np.cumsum(self.sizes[ids])
                held, size = [], 0

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> bytes:
        """The bytes of ``ids``, each token written up to its end offset."""
        sizes = self.sizes[ids]
        source = np.repeat(self.starts[ids] - (ends - sizes), sizes)
        return self.letters[source + np.arange(len(source))].tobytes()


@functools.lru_cache(maxsize=2)
def _codec(rank_lines: bytes, starts: bytes, kinds: bytes) -> Codec:
    return Codec(rank_lines, (np.frombuffer(starts, dtype=np.int64), np.frombuffer(kinds, dtype=np.uint8)))


def vocabulary(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken"):
    """A function that builds the codec of a rank file once per process.

    The file (a few hundred kilobytes) is read here and travels with the
    tasks, so executors need no copy.  ``folder`` defaults to ``TOKENIZER_DIR``.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        lines = file.read()
    starts, kinds = class_runs()
    return functools.partial(_codec, lines, starts.astype(np.int64).tobytes(), kinds.tobytes())


def _strings(column: pa.Array) -> list[str]:
    return [x.as_py() or "" for x in column]


def encode_texts(docs: DataFrame, codec) -> DataFrame:
    """``row`` (the document as it came), ``ids`` and ``offsets`` (where each token ends, in bytes of the text).

    Special tokens are ordinary text; null and empty texts have no tokens.
    """

    def run(batch: pa.RecordBatch) -> Iterator[pa.Table]:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            made = list(codec().encode(_strings(part.column(0).field("text"))))
            cuts = np.cumsum([0, *(len(ids) for ids, _ in made)]).astype(np.int32)
            flat = [np.concatenate([m[k] for m in made]).astype(np.int32) for k in (0, 1)]
            yield pa.table({"row": part.column(0), **{n: pa.ListArray.from_arrays(cuts, f) for n, f in zip(("ids", "offsets"), flat)}})

    rows = docs.select(F.struct("*").alias("row"))
    return map_batches(rows, run, f"row {rows.schema['row'].dataType.simpleString()}, ids array<int>, offsets array<int>")


def round_trip(docs: DataFrame, codec) -> DataFrame:
    """``doc_id``, ``packed`` (ids as little-endian unsigned 32-bit integers) and ``decoded`` (their bytes)."""

    def run(batch: pa.RecordBatch) -> Iterator[pa.Table]:
        for at in range(0, batch.num_rows, 500):
            part, code = batch.slice(at, 500), codec()
            made = [(ids.tobytes(), code.decode(ids, ends)) for ids, ends in code.encode(_strings(part.column(1)))]
            yield pa.table({"doc_id": part.column(0), **{n: pa.array([m[k] for m in made], pa.binary()) for k, n in enumerate(("packed", "decoded"))}})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", "text"), run, f"doc_id {kind}, packed binary, decoded binary")


def document_tokens(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Number of tokens per document, and digests of its ids and of the text decoded from them."""
    made = round_trip(read_table(spark, base, "documents"), vocabulary(folder))
    return made.select(
        "doc_id", F.expr("cast(octet_length(packed) / 4 as long)").alias("n_tokens"),
        F.sha2("packed", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )
