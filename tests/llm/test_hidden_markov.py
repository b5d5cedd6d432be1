"""The hidden Markov language model, against sums over all state sequences and plain counts."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest

from marketframe.llm.hidden_markov import HiddenMarkovModel, score_texts


@pytest.fixture
def model():
    rng = np.random.default_rng(1)
    return HiddenMarkovModel(rng.dirichlet(np.ones(3)), rng.dirichlet(np.ones(3), 3), rng.dirichlet(np.ones(5), 3).T)


def path_probabilities(model: HiddenMarkovModel, symbols: list[int]) -> dict[tuple, float]:
    out = {}
    for path in product(range(3), repeat=len(symbols)):
        p = model.start[path[0]] * model.emit[symbols[0], path[0]]
        for a, b, s in zip(path, path[1:], symbols[1:], strict=False):
            p *= model.move[a, b] * model.emit[s, b]
        out[path] = p
    return out


def test_likelihood_is_the_sum_over_all_paths(model):
    sequences = [[0, 3, 3, 1, 4], [2], [1, 1], [4, 0, 2, 2, 1, 3]]
    want = [math.log(sum(path_probabilities(model, s).values())) for s in sequences]
    assert np.allclose(model.log_likelihood([np.array(s, "u2") for s in sequences]), want)


def test_expected_counts_weigh_all_paths(model):
    sequences = [[4, 0, 2, 2, 1], [0, 3, 3], [2]]
    start, moves, symbols = np.zeros(3), np.zeros((3, 3)), np.zeros((5, 3))
    for s in sequences:
        paths = path_probabilities(model, s)
        for path, p in paths.items():
            p /= sum(paths.values())
            start[path[0]] += p
            np.add.at(moves, (path[:-1], path[1:]), p)
            np.add.at(symbols, (s, path), p)
    got = model.expected_counts([np.array(s, "u4") for s in sequences[::-1]])
    assert np.allclose(got[0], start, atol=1e-5) and np.allclose(got[1], moves, atol=1e-5)
    assert np.allclose(got[2], symbols, atol=1e-5)
    assert math.isclose(got[3], sum(math.log(sum(path_probabilities(model, s).values())) for s in sequences), rel_tol=1e-5)


def test_scores_of_texts(spark):
    rng = random.Random(3)
    topics = [[f"Topic{k}word{i}" for i in range(30)] for k in range(4)]
    texts: list[str | None] = [None, "", " \n", "unseen words only", "É é\x0bE e"]
    texts += [" ".join(rng.choices(rng.choice(topics), k=rng.randrange(10, 120))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, i % 7 == 3, "clash") for i, t in enumerate(texts)], "doc_id long, text string, held_out boolean, score string")
    got = {r.doc_id: r for r in score_texts(docs.repartition(3)).collect()}

    tokens = [[*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None] for t in texts]
    counts = Counter(w for i, ws in enumerate(tokens) if i % 7 != 3 for w in ws)
    n, v = sum(counts.values()), len(counts)
    for i, ws in enumerate(tokens):
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens, got[i].held_out) == (len(ws), sum(w in counts for w in ws), n, i % 7 == 3)
        assert math.isclose(got[i].base_score, sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in ws), rel_tol=1e-9)
        assert math.isfinite(got[i].score) and got[i].score < 0
    # A text keeps to its topic, which word frequencies alone don't tell.
    held = [r for i, r in got.items() if i % 7 == 3 and i > 4]
    assert sum(r.score for r in held) > sum(r.base_score for r in held) + 0.2 * sum(r.n_tokens for r in held)


def test_invented_words_score_below_real_text(spark):
    rng = random.Random(8)
    common, rare = [f"c{i}" for i in range(200)], [f"r{i}" for i in range(20_000)]
    texts = [" ".join(rng.choice(common if rng.random() < 0.8 else rare) for _ in range(150)) for _ in range(120)]
    texts += [" ".join(f"new{i}x{k}" for k in range(150)) for i in range(5)]  # made up: no such word is in the training texts
    docs = spark.createDataFrame([(i, t, i % 7 == 3 or i >= 120) for i, t in enumerate(texts)], "doc_id long, text string, held_out boolean")
    got = {r.doc_id: r.score for r in score_texts(docs.repartition(2), rounds=3).collect()}
    assert max(got[i] for i in range(120, 125)) < 1.3 * min(got[i] for i in range(3, 120, 7))  # scores are negative


def test_rare_words_tell_topics_apart(spark):
    rng = random.Random(5)
    topics = [[f"t{k}w{i}" for i in range(4000)] for k in range(3)]
    docs = [(i, " ".join(rng.choices(topics[i % 3], k=150)), i % 7 == 3) for i in range(900)]
    held = score_texts(spark.createDataFrame(docs, "doc_id long, text string, held_out boolean").repartition(3)).where("held_out")
    gain, n = held.selectExpr("sum(score - base_score)", "sum(n_tokens)").first()
    assert gain > 0.3 * n  # at best log10(3) a word


def test_every_round_learns_from_the_whole_table(spark, monkeypatch):
    here, count = os.getpid(), HiddenMarkovModel.expected_counts

    def in_tasks_only(*args):
        assert os.getpid() != here, "texts were gathered in one process to learn from them"
        return count(*args)

    monkeypatch.setattr(HiddenMarkovModel, "expected_counts", in_tasks_only)
    docs = spark.createDataFrame([(i, f"a{i % 5} b{i % 3} c", i % 7 == 3) for i in range(50)], "doc_id long, text string, held_out boolean")
    assert score_texts(docs).where("score < 0").count() == 50


def test_empty_table(spark):
    assert score_texts(spark.createDataFrame([], "doc_id long, text string, held_out boolean")).count() == 0
