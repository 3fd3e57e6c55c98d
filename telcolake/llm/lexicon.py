"""A lexicon trie intersected with Levenshtein automata, run over many words at once."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

SHORTEST_MISSPELT = 5
BREAK, STRANGE = 0, 1
INNER_SYMBOLS = "*@$"


@dataclass
class Matcher:
    """A deterministic automaton over character classes.

    State 0 is dead and state 1 the start.  ``exact`` and ``near`` give, per
    state, the term that a word ending there equals or misses by one edit, or
    -1.  Classes 0 and 1 stand for characters between words and for those that
    no term has.
    """

    classes: np.ndarray
    moves: np.ndarray
    exact: np.ndarray
    near: np.ndarray

    def find(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Where words start, and the (word, term, whether misspelt) of each match in an array of code points."""
        kinds = self.classes[points]
        inside = np.concatenate([[False], kinds != BREAK, [False]])
        starts, ends = np.flatnonzero(inside[1:-1] & ~inside[:-2]), np.flatnonzero(inside[1:-1] & ~inside[2:]) + 1
        word, state, at = np.arange(len(starts)), np.ones(len(starts), dtype=np.int64), starts
        matched = []
        while len(word):
            state = self.moves[state, kinds[at]]
            at = at + 1
            over, alive = at == ends[word], state > 0
            hit = over & alive & ((self.exact[state] >= 0) | (self.near[state] >= 0))
            if hit.any():
                equal = self.exact[state[hit]]
                matched.append(np.stack([word[hit], np.where(equal >= 0, equal, self.near[state[hit]]), equal < 0]))
            going = alive & ~over
            word, state, at = word[going], state[going], at[going]
        found = np.concatenate(matched, axis=1) if matched else np.zeros((3, 0), dtype=np.int64)
        found = found[:, np.argsort(found[0], kind="stable")]
        return starts, found[0], found[1], found[2].astype(bool)


def lower_points() -> np.ndarray:
    """The lower-case form of every code point, where that is one code point."""
    table = np.arange(0x110000, dtype=np.uint32)
    for c in range(0x20000):
        if len(low := chr(c).lower()) == 1:
            table[c] = ord(low)
    return table


def build_matcher(terms: Sequence[str]) -> Matcher:
    """The automaton of all words within one edit of a term; terms under five letters match exactly.

    A state is a set of places in the trie of terms, each with the edits spent
    to reach it.  Earlier terms win where a word is near several.
    """
    children: list[dict[str, int]] = [{}]
    term_at: dict[int, int] = {}
    for i, term in enumerate(terms):
        node = 0
        for c in term:
            if c not in children[node]:
                children[node][c] = len(children)
                children.append({})
            node = children[node][c]
        term_at.setdefault(node, i)

    def closed(places: set[tuple[int, int]]) -> frozenset:
        skipped = {(child, 1) for node, spent in places if not spent for child in children[node].values()}
        return frozenset((n, e) for n, e in places | skipped if not e or (n, 0) not in places)

    def step(places: frozenset, c: str | None) -> frozenset:
        after = {(children[n][c], e) for n, e in places if c in children[n]}
        for node, spent in places:
            if not spent:
                after |= {(node, 1), *((child, 1) for child in children[node].values())}
        return closed(after)

    letters = sorted({c for term in terms for c in term})
    column = {c: i + 2 for i, c in enumerate(letters)}
    states = {frozenset(): 0, closed({(0, 0)}): 1}
    order, moves = list(states), []
    for places in order:  # grows while new states turn up
        row = np.zeros(len(letters) + 2, dtype=np.int32)
        for c in {None, *(c for n, _ in places for c in children[n])}:
            after = step(places, c)
            if after not in states:
                states[after] = len(order)
                order.append(after)
            if c is None:
                default = states[after]
            else:
                row[column[c]] = states[after]
        listed = {column[c] for n, _ in places for c in children[n]}
        row[[i for i in range(1, len(row)) if i not in listed]] = default
        moves.append(row)

    def best(places: frozenset, spent: int) -> int:
        there = [term_at[n] for n, e in places if e == spent and n in term_at]
        return min((i for i in there if not spent or len(terms[i]) >= SHORTEST_MISSPELT), default=-1)

    lower = lower_points()
    classes = np.zeros(0x110000, dtype=np.uint8 if len(letters) < 250 else np.uint16)
    classes[[c for c in range(0x110000) if chr(c).isalnum() or chr(c) in INNER_SYMBOLS]] = STRANGE
    for c, i in column.items():
        classes[ord(c)] = i
    classes = classes[lower]
    exact, near = (np.array([best(p, spent) for p in order]) for spent in (0, 1))
    return Matcher(classes, np.array(moves), exact, near)
