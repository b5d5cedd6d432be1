"""The news sentiment job against a plain-Python walk through the same steps."""

from __future__ import annotations

import datetime as dt
import math
import re
import unicodedata
import xml.etree.ElementTree as ET

import pytest
from marketframe.plans import research
from marketframe.sources.tables import read_table

RSS = re.compile(r"^\s*(<\?xml[^>]*\?>)?\s*<rss[\s>]")
CUTOFF = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def parse(xml):
    if not xml or not RSS.match(xml):
        return []
    try:
        root = ET.fromstring(xml.encode("utf-8"))
    except ET.ParseError:
        return []
    ch = root.find("channel")
    if ch is None:
        return []
    out = []
    for item in ch.findall("item"):
        t = item.find("title")
        out.append(((t.text or "") if t is not None else "").strip())
    return out


def caps(w):
    return sum(ch.isalpha() for ch in w) >= 2 and w == w.upper() and w != w.lower()


def score(title, lex):
    marks = "".join(c for c in set(title) if unicodedata.category(c)[0] in "PS")
    toks = [t.strip(marks) for t in title.split()]
    toks = [t for t in toks if t]
    mixed = any(not caps(t) for t in toks)
    low = [t.lower() for t in toks]
    but = low.index("but") if "but" in low else -1
    s = 0.0
    for i, t in enumerate(low):
        kind, val = lex.get(t, (None, None))
        if kind != "word":
            continue
        v = val
        if caps(toks[i]) and mixed:
            v += math.copysign(0.733, v) if v != 0 else 0.0
        sign = (v > 0) - (v < 0)
        for d, damp in zip((1, 2, 3), (1.0, 0.95, 0.9)):
            j = i - d
            if j >= 0 and lex.get(low[j], (None,))[0] == "booster":
                v += sign * lex[low[j]][1] * damp
        for d in (1, 2, 3):
            j = i - d
            if j >= 0 and lex.get(low[j], (None,))[0] == "negation":
                v *= -0.74
        if but >= 0:
            v *= 0.5 if i < but else (1.5 if i > but else 1.0)
        s += v
    if s != 0:
        s += ((s > 0) - (s < 0)) * 0.292 * min(title.count("!"), 4)
    return round(s / math.sqrt(s * s + 15), 4)


@pytest.fixture(scope="module")
def expected(spark, small_dir):
    feeds = [r.asDict() for r in read_table(spark, small_dir, "news_feeds").collect()]
    listings = [r.asDict() for r in read_table(spark, small_dir, "listings").collect()]
    lex = {r["token"]: (r["kind"], r["valence"]) for r in read_table(spark, small_dir, "lexicon").collect()}
    docs = {}
    for f in feeds:
        docs.setdefault(f["feed_id"], f)
    current = {}
    for f in docs.values():
        fetched = f["fetched_at"]
        if fetched.tzinfo is None:
            fetched = fetched.replace(tzinfo=dt.timezone.utc)
        if fetched >= CUTOFF:
            continue
        k = (f["ticker"], f["feed_no"])
        if k not in current or (fetched, f["feed_id"]) > current[k][0]:
            current[k] = ((fetched, f["feed_id"]), f)
    requested = {}
    for r in sorted(listings, key=lambda r: r["seq"]):
        t = (r["ticker"] or "").strip()
        if t:
            requested.setdefault(t, None)
            n = (r["name"] or "").strip()
            if n and requested[t] is None:
                requested[t] = n
    out = {}
    for t, name in requested.items():
        company = name or t
        clean = company
        for w in [" Limited", " Inc.", " Corporation", " Corp."]:
            clean = clean.replace(w, "")
        clean = clean.strip()
        bare = t.replace(".NS", "").replace(".BO", "")
        words = [w.lower() for w in clean.split() if len(w) > 4]
        rows = []
        for (tk, fno), (_, f) in current.items():
            if tk != t:
                continue
            for i, title in enumerate(parse(f["xml"])[:8], start=1):
                low = title.lower()
                if (bare.lower() and bare.lower() in low) or sum(w in low for w in words) >= 2:
                    rows.append((fno, i, title))
        rows.sort()
        seen, kept = set(), []
        for fno, i, title in rows:
            if title and title not in seen:
                seen.add(title)
                kept.append((fno, i, title, score(title, lex)))
        out[t] = kept
    return out


def test_headline_scores(spark, small_dir, expected):
    want = {(t, f, e): c for t, rows in expected.items() for f, e, _, c in rows}
    got = {(r["ticker"], r["feed_no"], r["entry_no"]): r["compound"]
           for r in research.headline_sentiment(spark, small_dir).collect()}
    assert set(got) == set(want)
    bad = [(k, got[k], want[k]) for k in want if abs(got[k] - want[k]) > 1e-4]
    assert not bad, bad[:5]


def test_news_sentiment(spark, small_dir, expected):
    got = {r["ticker"]: r for r in research.news_sentiment(spark, small_dir).collect()}
    assert set(got) == set(expected)
    for t, rows in expected.items():
        scores = [c for *_, c in rows]
        mean = sum(scores) / len(scores) if scores else 0.0
        r = got[t]
        assert r["total_articles"] == len(rows)
        assert abs(r["average_sentiment"] - round(mean, 3)) < 1e-9
        assert r["overall"] == ("Bullish" if mean > 0.05 else "Bearish" if mean < -0.05 else "Neutral")
        assert r["positive_count"] == sum(c > 0.05 for c in scores)
        assert [h["title"] for h in r["headlines"]] == [title for _, _, title, _ in rows[:5]]
