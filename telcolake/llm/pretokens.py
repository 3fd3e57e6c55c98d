"""Boundaries of pre-tokens in text, found by scanning transition functions over code-point classes.

The split pattern (contractions, words, numbers, other symbols with an optional
leading space, and white space whose last character stays apart) is a small
automaton.  A character is the function that it applies to the automaton's
state; composition of functions is associative, so all states follow from a
blocked prefix scan over a whole array of characters instead of a regex.
"""

from __future__ import annotations

import functools

import numpy as np
import tiktoken

LETTER, NUMBER, OTHER, SPACE, WHITE, SHORT, LONG, END = range(8)
# States: at a fresh start, in a run of one class, after white space, and with
# two, one or no letters of a contraction still to come.
FRESH, IN_LETTERS, IN_NUMBERS, IN_OTHERS, AFTER_SPACE, AFTER_WHITE, TWO_LEFT, ONE_LEFT, NONE_LEFT = range(9)
BLOCK = 64


def class_runs() -> tuple[np.ndarray, np.ndarray]:
    """Where the class changes over all code points, and to which class.

    The classes are asked of the tokenizer library once, so that letters and
    numbers of its own Unicode version count.
    """
    points = [c for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    text = "".join(map(chr, points))
    table = np.full(0x110000, OTHER, dtype=np.uint8)
    single = {bytes([i]): i for i in range(256)}
    for pattern, kind in ((r"\p{L}", LETTER), (r"\p{N}", NUMBER), (r"\s", WHITE)):
        found = tiktoken.Encoding("class", pat_str=pattern, mergeable_ranks=single, special_tokens={}).encode_ordinary(text)
        table[np.frombuffer(bytes(found).decode().encode("utf-32-le"), dtype=np.uint32)] = kind
    table[ord(" ")] = SPACE
    starts = np.flatnonzero(np.append(True, table[1:] != table[:-1]))
    return starts, table[starts]


def _step(state: int, kind: int) -> int:
    if kind in (SHORT, LONG):
        return IN_OTHERS if state in (IN_OTHERS, AFTER_SPACE) else ONE_LEFT if kind == SHORT else TWO_LEFT
    if kind == LETTER and state in (TWO_LEFT, ONE_LEFT):
        return state + 1
    return (IN_LETTERS, IN_NUMBERS, IN_OTHERS, AFTER_SPACE, AFTER_WHITE, None, None, FRESH)[kind]


@functools.cache
def _functions() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All functions that characters can compose: their states, their compositions, and where pre-tokens begin.

    The first eight functions are those of the character classes.
    """
    made = [tuple(_step(s, kind) for s in range(9)) for kind in range(8)]
    known = {f: i for i, f in reversed(list(enumerate(made)))}
    for f in made:  # grows while new compositions turn up
        for g in made[:8]:
            both = tuple(g[s] for s in f)
            if both not in known:
                known[both] = len(made)
                made.append(both)
    compose = np.array([[known[tuple(g[s] for s in f)] for g in made] for f in made], dtype=np.uint8)
    joins = {LETTER: (IN_LETTERS, AFTER_SPACE, TWO_LEFT, ONE_LEFT), NUMBER: (IN_NUMBERS, AFTER_SPACE),
             SPACE: (AFTER_SPACE, AFTER_WHITE), WHITE: (AFTER_SPACE, AFTER_WHITE)}
    begins = np.array([[s not in joins.get(kind, (IN_OTHERS, AFTER_SPACE)) for kind in range(8)] for s in range(9)])
    return np.array(made, dtype=np.uint8), compose, begins


def _scan(codes: np.ndarray) -> np.ndarray:
    """The composition of each prefix of ``codes``."""
    _, compose, _ = _functions()
    if len(codes) <= BLOCK:
        out = codes.copy()
        for i in range(1, len(out)):
            out[i] = compose[out[i - 1], out[i]]
        return out
    rows = np.zeros((-(-len(codes) // BLOCK), BLOCK), dtype=np.uint8)
    rows.reshape(-1)[: len(codes)] = codes
    columns = np.ascontiguousarray(rows.T)
    for i in range(1, BLOCK):
        columns[i] = compose[columns[i - 1], columns[i]]
    before = _scan(columns[-1])[:-1]
    columns[:, 1:] = compose[before, columns[:, 1:]]
    return np.ascontiguousarray(columns.T).reshape(-1)[: len(codes)]


def boundaries(points: np.ndarray, ends: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Positions at which a pre-token, or the end mark of a text, begins.

    ``points`` holds the code points of several texts, each followed by one
    filler at the positions ``ends``; ``classes`` has the class per code point.
    """
    states, _, begins = _functions()
    kinds = classes[points]
    kinds[ends] = END
    quotes = np.flatnonzero((points[:-2] == ord("'")) & (kinds[1:-1] == LETTER)) if len(points) > 2 else np.zeros(0, int)
    first, second = points[quotes + 1], points[quotes + 2]
    second = np.where(kinds[quotes + 2] == END, 0, second)
    pairs = np.array([int.from_bytes(p) for p in (b"re", b"ve", b"ll")], dtype=np.uint32)
    kinds[quotes[np.isin(first, np.frombuffer(b"stmd", dtype=np.uint8))]] = SHORT
    kinds[quotes[np.isin(first * np.uint32(256) + second, pairs) & (first < 128) & (second < 128)]] = LONG
    state = np.empty(len(points), dtype=np.uint8)
    state[:1], state[1:] = FRESH, states[_scan(kinds)[:-1], FRESH]
    new = begins[state, kinds]
    white = (kinds == SPACE) | (kinds == WHITE)
    apart = white[:-1] & ~white[1:] & (kinds[1:] != END)
    new[:-1] |= apart
    new[ends] = True
    return np.flatnonzero(new)
