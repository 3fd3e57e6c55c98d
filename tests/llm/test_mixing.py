"""Mixing sources: targets against iterated resharing, words taken against targets."""

from __future__ import annotations

import random
from collections import Counter

from telcolake.llm.mixing import document_mix, fair_queue, mix_sources


def reshared(sizes: dict, weights=(3, 1, 2), share=1.5, repeats=2) -> dict:
    """Targets by dividing the budget again and again among sources that are not full."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: [ord(c) for c in s]) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, left, open_ = dict.fromkeys(names, 0.0), share * sum(sizes.values()), set(names)
    while open_ and left > 1e-9:
        total, part = sum(weight[s] for s in open_), left
        for s in sorted(open_, key=str):
            give = min(part * weight[s] / total, repeats * sizes[s] - target[s])
            target[s] += give
            left -= give
            if target[s] >= repeats * sizes[s] - 1e-9:
                open_ = open_ - {s}
    return target


def made_up(seed: int):
    rng = random.Random(seed)
    rows = [(None, None, None, None), (None, "a b", None, "\U0001f600"), (1, "", None, "empty"), (2, None, None, "￮")]
    rows += [(3, "x y", None, "twice")] * 2
    for i in range(900):
        source = rng.choice(["hot"] * 6 + ["a", "B", "é", None, "s1", "s2"])
        rows.append((10 + i, "word " * rng.choice([0, 1, 5, 30, 200]), None, source))
    return rows


def test_targets_and_words_taken(spark, documents):
    for seed in (1, 2):
        rows = made_up(seed)
        got = fair_queue(documents(rows)).collect()
        sizes, largest, taken = Counter(), Counter(), Counter()
        for _, text, _, source in rows:
            sizes[source] += len((text or "").split())
            largest[source] = max(largest[source], len((text or "").split()))
        want = reshared(sizes)
        assert len(got) == len(rows)
        for r in got:
            assert r.size == len((r.row.text or "").split()) and r.source_size == sizes[r.row.source]
            assert abs(r.target - want[r.row.source]) < 1e-6 * (1 + want[r.row.source])
            taken[r.row.source] += r.size * sum(t <= 1 for t in r.finish)
        for source, target in want.items():
            assert abs(taken[source] - target) <= largest[source] / 2 + 1e-6


def test_mix_repeats_rows_in_order_and_agrees_on_reruns(spark, documents):
    docs = documents(made_up(3)).selectExpr("*", "1 as size", "'x' as finish", "2 as target")
    first, second = (mix_sources(d).collect() for d in (docs, docs.repartition(7)))
    assert first == second and first[0].asDict().keys() == set(docs.columns)
    assert max(Counter(r.doc_id for r in first if (r.doc_id or 0) > 9).values()) == 2
    assert mix_sources(docs.limit(0)).count() == 0


def test_plan_runs_no_python(spark, sf0001):
    plan = document_mix(spark, sf0001)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Pandas" not in plan
