"""Prefix hashes against plain slices, and likeness of texts with a known share in common."""

from __future__ import annotations

import random

import numpy as np

from marketframe.llm.text_fingerprints import PrefixHashes, add_likeness, compare_texts, likeness


def words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnopé漢🙂", k=rng.randrange(2, 9))) for _ in range(n))


def test_parts_and_common_stretches_equal_plain_slices():
    rng = random.Random(3)
    for _ in range(60):
        a, b = ("".join(rng.choices("ab", k=rng.randrange(40))) for _ in range(2))
        one, two = PrefixHashes(a), PrefixHashes(b)
        for _ in range(20):
            i, j = rng.randint(0, len(a)), rng.randint(0, len(b))
            n = rng.randint(0, min(len(a) - i, len(b) - j))
            assert (one.parts(i, n) == two.parts(j, n)) == (a[i : i + n] == b[j : j + n])
            same = next((k for k, (x, y) in enumerate(zip(a[i:], b[j:], strict=False)) if x != y), min(len(a) - i, len(b) - j))
            assert one.common(two, i, j) == same


def test_likeness_follows_the_common_share():
    def near(a: str, b: str) -> float:
        return float(likeness(PrefixHashes(a).fingerprint(), PrefixHashes(b).fingerprint()))

    halves, tenths, others = [], [], []
    for i in range(40):
        text, other = words(i, 800), words(1000 + i, 800)
        halves.append(near(text, text[: len(text) // 2] + other[: len(text) // 2]))
        cut = len(text) // 10
        tenths.append(near(text, other[:cut] + text[cut:]))  # the start differs, so nothing keeps its place by chance
        others.append(near(text, other))
        assert near(text, text) == 1
    assert abs(np.mean(halves) - 0.5) < 0.05 and abs(np.mean(tenths) - 0.9) < 0.05 and np.mean(others) < 0.01
    assert near("", "") == near("ab", "ab") == 1 and near("", "ab") == near("ab", "abc") == 0


def test_tables(spark):
    long = words(1, 60_000)
    rows = [(1, "abc", "abd", 7), (2, None, "", 7), (3, long, long + "!", 7), (3, long, None, 7), (None, "same", "same", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, other string, likeness int")
    got = compare_texts(docs)
    found = {(r.doc_id, r.same_start): r.likeness for r in got.collect()}
    assert found == {(1, 2): 0, (2, 0): 1, (3, len(long)): found[3, len(long)], (3, 0): 0, (None, 4): 1} and found[3, len(long)] > 0.95
    pairs = got.selectExpr("doc_id", "fingerprint a", "if(doc_id = 1, null, other_fingerprint) b")
    assert sorted(r.likeness for r in add_likeness(pairs, "a", "b").where("doc_id > 1").collect()) == sorted(v for k, v in found.items() if k[0] and k[0] > 1)
    assert add_likeness(pairs, "a", "b").where("doc_id = 1").first().likeness is None
    assert compare_texts(docs.limit(0)).count() == 0
