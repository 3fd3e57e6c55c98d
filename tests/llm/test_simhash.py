"""SimHash near-duplicates against a brute-force version."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from telcolake.llm.simhash import block_masks, close_links, fingerprint, near_duplicates, one_of_each_group, trie_self_join


def plain_fingerprint(text: str) -> int:
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\v\f\r":
        lowered = lowered.replace(c, " ")
    words = [w for w in lowered.split(" ") if w]
    runs = [words[i : i + 3] for i in range(len(words) - 2)] or ([words] if words else [])
    hashes = [xxhash.xxh64_intdigest(" ".join(r).encode(), 42) for r in runs]
    return sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes))


def plain_components(prints: dict[int, int], bits: int) -> dict[int, int]:
    root = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if (prints[i] ^ prints[j]).bit_count() <= bits and root[i] != root[j]:
                    root[i] = root[j] = min(root[i], root[j])
                    changed = True
    return root


def test_fingerprint_matches_plain_version():
    rng = random.Random(1)
    texts = ["", " \n", "One", "one Two", "É A b", "a b c\td", " ".join(rng.choices("abcdefgh", k=700))]
    assert [fingerprint(t.encode()) for t in texts] == [plain_fingerprint(t) for t in texts]
    long = " ".join(str(rng.random()) for _ in range(70_000))
    assert fingerprint(long.encode()) == plain_fingerprint(long)


def test_trie_join_finds_every_close_pair():
    rng = random.Random(2)
    base = [rng.getrandbits(64) for _ in range(20)]
    values = {b ^ sum(1 << i for i in rng.sample(range(64), rng.randint(0, 4))) for b in base for _ in range(25)}
    ordered = np.array(sorted(values), dtype=np.uint64)
    found = {tuple(sorted(p)) for left, right in trie_self_join(ordered, np.array([0]), 2) for p in zip(left, right)}
    plain = {(i, j) for i in range(len(ordered)) for j in range(i + 1, len(ordered))
             if (int(ordered[i]) ^ int(ordered[j])).bit_count() <= 2}
    assert found == plain and plain


def test_masks_cover_every_small_difference():
    rng = random.Random(3)
    for bits in (1, 2, 3):
        masks = block_masks(bits)
        for _ in range(300):
            change = sum(1 << i for i in rng.sample(range(64), bits))
            assert any(not change & m for m in masks)


def test_links_connect_chains_and_clusters(spark):
    rng = random.Random(4)
    start = rng.getrandbits(64)
    chain = [start]
    for i in range(0, 40, 2):
        chain.append(chain[-1] ^ (3 << i))
    cluster = [rng.getrandbits(64)]
    cluster += [cluster[0] ^ (1 << i) ^ (1 << j) for i in range(64) for j in range(i)]
    signed = [(v - (1 << 64) if v >> 63 else v,) for v in {*chain, *cluster, *(rng.getrandbits(64) for _ in range(500))}]
    links = [(r.a, r.b) for r in close_links(spark.createDataFrame(signed, "print long"), 2).collect()]
    root = {v: v for (v,) in signed}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        root[find(a)] = find(b)
    sizes = sorted([sum(find(v) == r for (v,) in signed) for r in {find(v) for (v,) in signed}])
    assert sizes[-2:] == sorted([len(set(chain)), len(set(cluster))]) and sizes[-3] == 1


def test_components_match_brute_force(spark, documents):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    rows = [(7, None), (3, ""), (9, " \n "), (None, "null id"), (None, None), (12, "solo")]
    for k in range(12):
        text = rng.choices(words, k=rng.choice([1, 2, 3, 40, 400]))
        for copy in range(4):
            changed = list(text)
            if copy > 1 and len(changed) > 30:
                changed[rng.randrange(len(changed))] = "Changed"
            rows.append((100 + 10 * k + copy, " ".join(changed)))
    rows.append(rows[-1])
    table = documents(rows)
    got = near_duplicates(table).collect()
    assert len(got) == len(rows)
    prints = {i: plain_fingerprint(t) for i, t in rows if i is not None}
    want = plain_components(prints, 2)
    for r in got:
        if r.doc_id is not None:
            assert (r.fingerprint, r.component_id) == (f"{prints[r.doc_id]:016x}", want[r.doc_id])
    assert near_duplicates(table.limit(0)).count() == 0


def test_clashing_column_names(spark):
    rows = spark.createDataFrame([(1, "a b c d", "x", 5), (2, "a b c d", "y", 6)], "doc_id long, text string, print string, bucket int")
    assert sorted((r.doc_id, r.component_id) for r in near_duplicates(rows).collect()) == [(1, 1), (2, 1)]


def test_one_row_of_each_group_stays(spark, documents):
    rows = [(None, "a b c d"), (4, "A b c d"), (3, "a  b c d"), (3, "a  b c d"), (None, "other words here now"), (8, ""), (9, None)]
    docs = documents(rows).selectExpr("*", "1 as row", "2 as root")
    got = one_of_each_group(docs)
    assert got.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in got.collect()), key=str) == [(3, "a  b c d"), (8, ""), (None, "other words here now")]
