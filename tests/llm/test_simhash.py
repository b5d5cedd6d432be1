"""Near-duplicates by SimHash, against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import xxhash

from marketframe.llm.components import connected_components
from marketframe.llm.simhash import allocate_thresholds, close_pairs, near_duplicates


def plain_fingerprint(text: str | None) -> int:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 4]) for i in range(len(words) - 3)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def least_reachable(nodes: list[int], edges: list[tuple[int, int]]) -> dict[int, int]:
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def test_components_equal_those_of_all_pairs(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)] + ["É", "ÉTÉ", "Zug", "x y", "a b"]
    texts: list[str | None] = [None, "", " \n\t", "One", "one", "one two three", "One TWO\tthree", "É é"]
    for _ in range(25):
        words = [rng.choice(vocabulary) for _ in range(rng.randrange(5, 250))]
        texts.append(" ".join(words))
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append("\n".join(words))
    texts += texts[10:14]
    ids = rng.sample(range(10_000), len(texts))
    prints = dict(zip(ids, map(plain_fingerprint, texts), strict=True))
    edges = [(a, b) for a in ids for b in ids if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    want = least_reachable(ids, edges)
    assert 20 < len(set(want.values())) < len(ids) - 20
    docs = spark.createDataFrame([(i, t, "clash") for i, t in zip(ids, texts, strict=True)], "doc_id long, text string, fingerprint string")
    got = {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in near_duplicates(docs).collect()}
    assert got == {i: (prints[i], want[i]) for i in ids}


def test_close_pairs_misses_none(spark):
    rng = random.Random(4)
    values = {0, 1, (1 << 63) - 1, -1}
    for _ in range(80):
        value = rng.getrandbits(64)
        for _ in range(4):
            values.add(value - (1 << 64) if value >> 63 else value)
            for b in rng.sample(range(64), rng.randrange(4)):
                value ^= 1 << b
    want = {(a, b) for a in values for b in values if a < b and ((a ^ b) % (1 << 64)).bit_count() <= 4}
    got = close_pairs(spark.createDataFrame([(v,) for v in values], "fingerprint long"))
    assert {tuple(r) for r in got.collect()} == want


def test_thresholds_keep_the_pigeonhole_sum():
    import numpy as np

    groups = [list(range(0, 22)), list(range(22, 43)), list(range(43, 64))]
    for share in (np.full(64, 0.5), np.linspace(0.01, 0.5, 64)):
        assert sum(allocate_thresholds(groups, share, 10**6, 4)) == 4 - 3 + 1


def test_components_of_long_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(500, i) for i in range(501, 560)]
    edges = [*chain, *star, *chain[:5], (7, 7), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "x long, y long")).collect()}
    assert got == {**{i: 100 for i in range(101, 161)}, **{i: 500 for i in range(501, 560)}}


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
