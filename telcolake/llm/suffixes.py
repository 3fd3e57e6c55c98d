"""Suffix arrays by grouping suffixes with equal Lyndon prefixes, in linear time without recursion."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence

import numpy as np


def lyndon_groups(text: np.ndarray) -> tuple[list[int], list[int], list[int], list[int]]:
    """Suffixes grouped by their longest Lyndon prefix, smallest group first.

    Returns the suffixes in group order, the group of each suffix (the place
    where it starts), group sizes, and for each suffix the nearest one before
    it that lies in a smaller group.

    Groups start as the suffixes with equal first symbols and are taken in
    descending order, when their prefixes are complete.  Each member prolongs
    the prefix of its previous smaller suffix; so those leave their group for
    a new one behind it, the farther the more members they were followed by.
    """
    n = len(text)
    order = np.argsort(text, kind="stable")
    begins = np.flatnonzero(np.append(True, np.diff(text[order]) != 0))
    spans = np.diff(np.append(begins, n))
    group_of = np.empty(n, dtype=np.int64)
    group_of[order] = np.repeat(begins, spans)
    places = np.empty(n, dtype=np.int64)
    places[order] = np.arange(n)
    order, group, place, size, before = order.tolist(), group_of.tolist(), places.tolist(), [0] * n, [-1] * n
    for b, s in zip(begins.tolist(), spans.tolist()):
        size[b] = s
    end = n
    while end > 0:
        here = group[order[end - 1]]
        parents = []
        for s in sorted(order[here:end]) if end - here > 1 else (order[here],):
            p = s - 1
            while p >= 0 and group[p] >= here:
                p = before[p]
            before[s] = p
            if p >= 0:
                parents.append(p)
        levels = defaultdict(list)
        for p, times in Counter(parents).items() if len(parents) > 1 else ((p, 1) for p in parents):
            levels[times].append(p)
        for times in sorted(levels, reverse=True):
            moved = levels[times]
            for p in moved:
                g = group[p]
                size[g] -= 1
                last, at = g + size[g], place[p]
                other = order[last]
                order[at], order[last], place[other], place[p] = other, p, at, last
            for p, new in [(p, group[p] + size[group[p]]) for p in moved]:
                group[p] = new
                size[new] += 1
        end = here
    return order, group, size, before


def suffix_array(text: Sequence[int]) -> np.ndarray:
    """The suffixes of a sequence of positive integers in lexicographic order.

    Suffixes of one group differ only in what follows their common prefix, and
    that is a smaller suffix; so a single pass over the array in ascending
    order puts each suffix at the next free place of its group.
    """
    if not len(text):
        return np.zeros(0, dtype=np.int64)
    _, group, _, before = lyndon_groups(np.append(np.asarray(text, dtype=np.int64), 0))
    n = len(group)
    result, free, placed = [0] * n, list(range(n)), [False] * n
    result[0], placed[n - 1] = n - 1, True
    for i in range(n):
        s = result[i] - 1
        while s >= 0 and not placed[s]:
            at = free[group[s]]
            free[group[s]] = at + 1
            result[at], placed[s] = s, True
            s = before[s]
    return np.array(result[1:])
