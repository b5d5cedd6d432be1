"""Repeated passages, against a count of every window in all texts."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from marketframe.llm.repeats import longest_matches, remove_repeats, repeated_spans

LENGTH = 200


def removed(texts: list[str | None], length: int = LENGTH) -> list[tuple[int, int, int, str]]:
    """Bytes, bytes removed, runs removed and digest of the rest, from a plain count of all windows."""
    datas = [(t or "").encode() for t in texts]
    counts = Counter(d[i : i + length] for d in datas for i in range(len(d) - length + 1))
    out = []
    for d in datas:
        gone = [False] * len(d)
        for i in range(len(d) - length + 1):
            if counts[d[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        kept = bytes(b for b, g in zip(d, gone, strict=True) if not g)
        out.append((len(d), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return out


def passage(rng: random.Random, n: int, letters: str = "abcdefgh é") -> str:
    return "".join(rng.choice(letters) for _ in range(n))


def result(spark, texts: list[str | None]) -> list[tuple[int, int, int, str]]:
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    rows = remove_repeats(docs, LENGTH).selectExpr("doc_id", "n_bytes", "n_removed", "n_spans", "sha2(kept, 256) kept").orderBy("doc_id").collect()
    return [tuple(r)[1:] for r in rows]


def texts_with_repeats() -> list[str | None]:
    rng = random.Random(5)
    shared = [passage(rng, n) for n in (150, 199, 230, 400, 1500)]
    texts: list[str | None] = [None, "", "short", "a" * 199, "b" * 200, "c" * 201, "d" * 3000, "xy" * 700]
    for _ in range(60):
        parts = [passage(rng, rng.randrange(0, 300)) for _ in range(3)]
        for _ in range(rng.randrange(3)):
            whole = rng.choice(shared)
            a = rng.randrange(0, max(1, len(whole) - 150))
            parts.insert(rng.randrange(len(parts)), whole[a : a + rng.randrange(150, 900)])
        texts.append("".join(parts))
    return [*texts, texts[-1], texts[-1], texts[20]]


def test_every_repeated_window_is_removed(spark):
    texts = texts_with_repeats()
    want = removed(texts)
    assert sum(w[1] > 0 for w in want) > 20
    assert result(spark, texts) == want


def test_crowded_anchors_give_the_same_spans(spark):
    docs = spark.createDataFrame(list(enumerate(texts_with_repeats())), "doc_id long, text string")

    def covered(most: int) -> dict:
        return {r.doc_id: {b for s in r.spans for b in range(s.a, s.b)} for r in repeated_spans(docs, LENGTH, most).collect()}

    assert covered(1) == covered(4096)


@pytest.mark.parametrize("letters", ["ab", "abcdefghijklmnopqrstuvwxyz"])
def test_longest_matches(letters):
    rng = random.Random(len(letters))
    texts = [passage(rng, rng.randrange(1, 60), letters).encode() for _ in range(12)]
    texts += [texts[3], texts[4][5:]]
    starts = [(t, i) for t in texts for i in range(len(t))]

    def match(a: int, b: int) -> int:
        (s, i), (t, j) = starts[a], starts[b]
        n = 0
        while i + n < len(s) and j + n < len(t) and s[i + n] == t[j + n]:
            n += 1
        return n

    want = [max(match(a, b) for b in range(len(starts)) if b != a) for a in range(len(starts))]
    assert longest_matches(texts).tolist() == want


def test_other_columns_stay_and_clashing_ones_are_replaced(spark):
    docs = spark.createDataFrame([(1, "e" * 500, "x", "y"), (2, None, None, "z")], "doc_id long, text string, kept string, anchor string")
    rows = {r.doc_id: r for r in remove_repeats(docs).collect()}
    assert rows[1].anchor == "y" and rows[1].n_removed == 500 and rows[1].kept == b""
    assert rows[2].text is None and rows[2].n_bytes == 0 and rows[2].kept == b""


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
