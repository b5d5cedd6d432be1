"""The quality classifier finds bad texts without having seen one marked as bad."""

from __future__ import annotations

import random

import numpy as np
import pytest

from marketframe.llm.quality import estimate_prior, held_out, quality_model, score_quality, text_features

WORDS = "the a river city people of and in history market water long small north school music were was has found many".split()


def good(rng: random.Random) -> str:
    sentences = [" ".join(rng.choice(WORDS) for _ in range(rng.randrange(6, 18))).capitalize() + "." for _ in range(rng.randrange(3, 12))]
    return " ".join(sentences)


def bad(rng: random.Random) -> str:
    # Made up for the test: link lists, repeated calls to buy and stray symbols.
    return "\n".join(rng.choice(["BUY NOW!!!", "click here >>", "$$$ 100% FREE $$$", "home | login | cart", "####"]) for _ in range(rng.randrange(5, 60)))


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(8)
    rows = [(i, (good if (kind := rng.random() < 0.6) else bad)(rng), int(kind)) for i in range(1500)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t, _ in rows] + [(5000, None, "x"), (5001, "", "x")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, q if i % 3 == 0 else None) for i, _, q in rows], "doc_id long, quality int")
    return docs, labels, {i: q for i, _, q in rows}


def test_held_out_accuracy(spark, corpus):
    docs, labels, truth = corpus
    scored = score_quality(docs.repartition(3), quality_model(docs, labels)).selectExpr("doc_id", "score", f"{held_out(5)} held_out").collect()
    assert len(scored) == 1502 and all(0 <= r.score <= 1 for r in scored)
    kept_out = [r for r in scored if r.held_out and r.doc_id in truth]
    assert len(kept_out) > 200
    assert np.mean([(r.score >= 0.3) == bool(truth[r.doc_id]) for r in kept_out]) > 0.95


def test_prior_is_near_the_true_share():
    rng = random.Random(9)
    trusted = np.array([text_features(good(rng)) for _ in range(600)])
    mixed = np.array([text_features((good if rng.random() < 0.4 else bad)(rng)) for _ in range(1200)])
    assert abs(estimate_prior(trusted, mixed) - 0.4) < 0.1


def test_without_good_texts_every_score_is_a_half(spark, corpus):
    docs, labels, _ = corpus
    model = quality_model(docs, labels.where("quality = 0"))
    assert model is None and {r.score for r in score_quality(docs.limit(20), model).collect()} == {0.5}


def test_features_of_odd_texts_are_finite():
    for text in (None, "", " ", "\n\n", "x" * 100_000, "é" * 50, "\x00"):
        assert np.isfinite(text_features(text)).all()


def test_empty_table(spark, corpus):
    docs, labels, _ = corpus
    assert score_quality(docs.limit(0), quality_model(docs.limit(0), labels)).count() == 0
