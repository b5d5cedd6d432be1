"""Source divergence against a plain count in Python, with long and with colliding digests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from marketframe.llm.source_divergence import source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(rows, least: int, most: int):
    uses, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = TERM.findall((text or "").translate(LOWER))
        uses[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = set()
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= least]
        sources = {s: c for (x, s), c in uses.items() if x == lang}

        def shares(count):
            n = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 5) // (n + 5 * len(kept)) for t in kept}

        usual, own = shares(sum(sources.values(), Counter())), {s: shares(c) for s, c in sources.items()}
        for s, p in own.items():
            pairs = [(-sum(abs(p[t] - q[t]) for t in kept), o.encode()) for o, q in own.items() if o != s]
            terms = [(usual[t] - p[t], t.encode()) for t in kept if sources[s][t] and p[t] > usual[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:most])):
                out |= {(lang, s, part, item.decode(), -v, rank) for rank, (v, item) in enumerate(found, 1)}
    return out


@pytest.mark.parametrize("bits", [64, 5])
def test_equals_a_plain_count(spark, bits):
    rng = random.Random(1)
    words = ["Ab", "ab", "é", "É", "naïve", "x1y", "don't", "漢字", "z" * 300, *(chr(97 + i % 26) * (1 + i // 26) for i in range(60))]
    rows = [(" ".join(rng.choices(words, k=rng.randrange(30))), rng.choice(["en", "de", None]), rng.choice(["a", "b", "c", None])) for _ in range(300)]
    rows += [(None, "en", "only null"), ("", "fr", "x"), ("12 34", "fr", "y"), rows[0], rows[0]]
    docs = spark.createDataFrame([(i, *r, 1) for i, r in enumerate(rows)], "doc_id long, text string, lang string, source string, digest int")
    got = source_divergence(docs.repartition(3), least=12, most=7, together=20, bits=bits).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == plain(rows, 12, 7)


def test_no_documents(spark):
    assert source_divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
