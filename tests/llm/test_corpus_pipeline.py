"""The whole pipeline on a small corpus with planted copies."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from tests.llm.test_quality import bad

pytestmark = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")


def test_decisions_take_effect(spark, tmp_path):
    rng = random.Random(4)
    vocabulary = ["".join(rng.choice("abcdefghiklmnoprstu") for _ in range(rng.randrange(2, 9))) for _ in range(3000)]

    def prose(n: int = 8) -> str:
        return " ".join(" ".join(rng.choice(vocabulary) for _ in range(12)).capitalize() + "." for _ in range(n))

    item, passage = prose(2), prose(6)
    texts = {i: prose() if i % 3 else bad(rng) for i in range(600)}
    texts[601] = texts[1]  # a copy
    texts[602] = f"{prose()} {item} {prose()}"  # holds a benchmark item
    texts[603], texts[604] = f"{prose()} {passage} {prose()}", f"{prose()} {passage} {prose()}"
    rows = [(i, t, "en", "web", len(t)) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(600) if i % 2], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    got = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    clean = {i for i in range(600) if i % 3}
    assert 601 not in got and 602 not in got and 1 in got
    assert len(clean - got.keys()) < 10
    assert len(got.keys() - clean - {603, 604}) < 40  # of 200, learned from 160 good texts
    for i in (603, 604):
        assert passage not in got[i].text and len(got[i].text) > 800 and got[i].n_chars == len(got[i].text)
    assert all(r.decoded == r.text for r in got.values() if "  " not in r.text)
    assert got[1].text == texts[1] and len(got[1].ids) > 50
