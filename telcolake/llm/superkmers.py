"""Runs of windows that share a minimiser, the unit in which repeated windows are sought.

A window is ``k`` consecutive symbols (words or bytes).  Its minimiser is the
smallest hash among its ``m``-symbol grams.  Equal windows have equal
minimisers, so they meet in one bucket; and as neighbours mostly share a
minimiser, a whole run of windows is stated once, by its place and a digest.
"""

from __future__ import annotations

import functools
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASE = 0x9E3779B97F4A7C15
RUN_COLUMNS = "start int, windows int, bucket long, digest long, again boolean"


class Runs(NamedTuple):
    """One entry per run: first window, number of windows, minimiser, digest of its symbols, inner repeat."""

    start: np.ndarray
    windows: np.ndarray
    bucket: np.ndarray
    digest: np.ndarray
    again: np.ndarray


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(29)
    return h


@functools.lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64."""
    up, down = np.full(n, BASE, dtype=np.uint64), np.full(n, pow(BASE, -1, 1 << 64), dtype=np.uint64)
    up[:1] = down[:1] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


class RangeHashes:
    """Hashes of ranges of 64-bit symbols by their content, from running totals modulo 2^64."""

    def __init__(self, symbols: np.ndarray):
        up, self.down = _powers(max(1 << 12, 1 << len(symbols).bit_length()))
        self.total = np.zeros(len(symbols) + 1, dtype=np.uint64)
        np.cumsum(symbols * up[: len(symbols)], out=self.total[1:])

    def between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.total[end] - self.total[start]) * self.down[start])

    def every(self, size: int) -> np.ndarray:
        """The hash of each range of ``size`` symbols."""
        return mix((self.total[size:] - self.total[:-size]) * self.down[: len(self.total) - size])


def window_runs(symbols: np.ndarray, k: int, m: int, inner: bool = True) -> Runs | None:
    """The runs of a sequence of 64-bit symbol hashes; None if it is shorter than a window.

    Windows repeated within the sequence are looked for only if ``inner`` is set.
    """
    n = len(symbols) - k + 1
    if n <= 0:
        return None
    hashes = RangeHashes(symbols)
    least, reach, width = hashes.every(m), 1, k - m + 1
    while reach < width:
        step = min(reach, width - reach)
        least, reach = np.minimum(least[:-step], least[step:]), reach + step
    start = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
    end = np.append(start[1:], n)
    again = np.zeros(len(start), dtype=bool)
    windows = hashes.every(k) if inner else np.zeros(0, np.uint64)
    order = np.argsort(windows)
    twin = windows[order[1:]] == windows[order[:-1]]
    if twin.any():
        again[np.searchsorted(start, np.concatenate([order[1:][twin], order[:-1][twin]]), side="right") - 1] = True
    return Runs(start, end - start, least[start].view(np.int64), hashes.between(start, end + k - 1).view(np.int64), again)


def shared_runs(runs: DataFrame) -> DataFrame:
    """The runs whose bucket holds another run, or that repeat a window themselves.

    No other window can occur twice.  Counts are aggregated before the
    shuffle, so a passage that very many documents share is no hot key there.
    """
    shared = runs.groupBy("bucket").agg(F.count("*").alias("runs"), F.max("again").alias("any"))
    return runs.join(shared.where("runs > 1 or any").select("bucket"), "bucket", "left_semi")
