"""Search jobs against a brute-force evaluation of every query and stock pair."""

from __future__ import annotations

import re

import pytest

from marketframe.operators import search
from marketframe.sources.tables import read_table

SUFFIX = re.compile(
    r"(?<!\w)(?:limited|ltd|inc|incorporated|corporation|corp|plc|llc|group|holdings|co)(?!\w)\.?",
    re.IGNORECASE,
)


def lcs_dp(a: str, b: str) -> int:
    prev = [0] * (len(b) + 1)
    for ch in a:
        cur = [0]
        for j, d in enumerate(b):
            cur.append(prev[j] + 1 if ch == d else max(prev[j + 1], cur[j]))
        prev = cur
    return prev[-1]


def ratio(x: str, y: str) -> float:
    return 0.0 if not x and not y else 200.0 * lcs_dp(x, y) / (len(x) + len(y))


def sim(s1: str, s2: str) -> float:
    t1, t2 = set(s1.split()), set(s2.split())
    if not t1 or not t2:
        return 0.0
    inter = t1 & t2
    if inter and (t1 <= t2 or t2 <= t1):
        return 100.0
    i, a, b = (" ".join(sorted(x)) for x in (inter, t1 - t2, t2 - t1))

    def join(x, y):
        return f"{x} {y}" if x and y else x + y

    return max(ratio(join(i, a), join(i, b)), ratio(i, join(i, a)), ratio(i, join(i, b)))


def universe_rows(listings):
    out = []
    for r in listings:
        t = (r["ticker"] or "").strip()
        n = (r["name"] or "").strip()
        if t and n:
            out.append(dict(seq=r["seq"], ticker=t, name=n, exchange=(r["exchange"] or "").strip(),
                            tl=t.lower(), clean=SUFFIX.sub("", n).strip().lower()))
    return out


def brute(queries, universe):
    tiered, fuzzy = {}, {}
    for q in queries:
        qn = q.strip().lower()
        if not qn:
            continue
        hits = []
        for u in universe:
            if u["tl"] == qn:
                s = 100
            elif u["tl"].startswith(qn):
                s = 85
            elif u["clean"].startswith(qn):
                s = 70
            elif qn in u["clean"]:
                s = 50
            else:
                continue
            hits.append((u["seq"], u["ticker"], s))
        tiered[q] = hits
        if len(hits) < 8:
            hit_tl = {t.lower() for _, t, _ in hits}
            cands = [(sim(qn, u["clean"]), u["seq"], u["ticker"]) for u in universe
                     if u["tl"] not in hit_tl and u["clean"]]
            cands = [c for c in cands if c[0] >= 45]
            cands.sort(key=lambda c: (-c[0], c[1]))
            fuzzy[q] = cands[: 8 - len(hits)]
    return tiered, fuzzy


@pytest.fixture(scope="module")
def expected(spark, small_dir):
    listings = [r.asDict() for r in read_table(spark, small_dir, "listings").collect()]
    qs = [r["q"] for r in read_table(spark, small_dir, "search_log").select("q").distinct().collect()
          if r["q"] is not None]
    return universe_rows(listings), brute(qs, universe_rows(listings))


def test_lcs_matches_dynamic_programming():
    words = ["", "a", "ab", "tiltnber", "tiltenber foods", "helionyx compute", "xyz", "ñandú", "日本語テキスト"]
    for a in words:
        for b in words:
            assert search.lcs_length(a, b) == lcs_dp(a, b), (a, b)


def test_similarity_examples():
    assert search.token_set_similarity("a b", "a b c") == 100.0
    assert search.token_set_similarity("", "abc") == 0.0
    assert abs(search.token_set_similarity("tiltnber", "tiltenber foods") - sim("tiltnber", "tiltenber foods")) < 1e-12


def test_a_block_of_names_gives_the_similarity_of_each():
    names = ["tiltenber foods", "foods", "ab cd ab", "日本語 テキスト", "x" * 64, "long name " + "y" * 60, " ", "helionyx compute"]
    block = search.NameBlock(range(8), [f"t{i}" for i in range(8)], names)
    for q in ["tiltnber", "foods tilt", "日本 語", "x" * 70, "yyy name", "compute", "cd ab"]:
        assert list(block.similarities(q)) == [sim(q, n) for n in names], q
    assert list(block.best("foods", ["t1"], 1, 45.0)[0]) == [0]


def test_names_that_share_tokens_are_compared_together(monkeypatch):
    ends = ["", " capital", " foods", " foods capital", " abc capital", " zeta", " capital zeta", " a"]
    names = [f"{'mnopq'[i % 5] * (1 + i % 3)}{i}{end}" for i in range(40) for end in ends] + ["capital", "foods capital", "capital foods"] * 8
    block, single = search.NameBlock(range(len(names)), names, names), []
    monkeypatch.setattr(search, "token_set_similarity", lambda q, n: single.append(n) or sim(q, n))
    for q in ["capital", "zeta", "capitol zeta", "capital fods", "nn capital foods", "a capital zzz", "mm zeta capital a"]:
        assert list(block.similarities(q)) == [sim(q, n) for n in names], q
    assert not single
