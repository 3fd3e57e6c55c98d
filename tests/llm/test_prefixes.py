"""Prefix trie of conversations against a plain one, with every round of the tour's contraction in use."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from telcolake.llm import prefixes
from telcolake.llm.prefixes import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, x int"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> dict:
    """Each node by (smallest member, depth), from all prefixes of all conversations."""
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = defaultdict(list)
    for p in members:
        if p:
            children[p[:-1]].append(p)
    below: dict = {}
    for p in sorted(members, key=len, reverse=True):
        own = (len(members[p]) - 1) * (len(p[-1][1]) if p else 0)
        below[p] = (sum(below[k][0] for k in children[p]) or 1, own + sum(below[k][1] for k in children[p]))
    made = {}
    for p, who in members.items():
        ends = ",".join(map(str, sorted(c for c in who if len(conversations[c]) == len(p))))
        up = min(members[p[:-1]]) if p else None
        made[min(who), len(p)] = (up, len(who), len(children[p]), *below[p], hashlib.sha256(ends.encode()).hexdigest())
    return made


def as_dict(nodes) -> dict:
    rows = nodes.collect()
    assert len({r.enter_at for r in rows} | {r.leave_at for r in rows}) == 2 * len(rows)
    return {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256) for r in rows}


@pytest.mark.parametrize("short", [6, 50_000])
def test_equals_a_plain_trie(spark, monkeypatch, short):
    monkeypatch.setattr(prefixes, "SHORT_TOUR", short)
    monkeypatch.setattr(prefixes, "TURNS", 4)
    monkeypatch.setattr(prefixes, "SLICES", 3)
    monkeypatch.setattr(prefixes, "ID_RANGE", 5)
    rng = random.Random(3)
    talks = {c: [("user", rng.choice("ab") * 2) for _ in range(rng.randrange(9))] for c in range(60)}
    talks |= {c: [("user", "same é")] * 3 for c in range(100, 130)} | {200: [("", "w" * 100_000)] * 2}
    rows = [(c, t, r, x, "clash", 1) for c, turns in talks.items() for t, (r, x) in enumerate(turns)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in [*talks, 7, None]], "conv_id long")
    assert as_dict(prefix_trie(spark.createDataFrame(rows, SCHEMA), ids)) == plain_trie(talks)


def test_odd_rows_have_a_defined_place(spark):
    rows = [(1, None, None, None), (1, 0, "user", "b"), (1, 0, "user", "b"), (None, 0, "user", "x"), (2, 5, "", ""), (3, -4, "", "")]
    turns = spark.createDataFrame([(*r, None, None) for r in rows], SCHEMA)
    talks = {1: [("", ""), ("user", "b"), ("user", "b")], 2: [("", "")], 3: [("", "")]}
    assert as_dict(prefix_trie(turns)) == plain_trie(talks)
    assert prefix_trie(turns.limit(0)).count() == 0
