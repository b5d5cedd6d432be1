"""A text-quality classifier learned from trusted good texts and unlabelled web text.

No bad examples are needed. The classifier minimises the non-negative
positive-unlabelled risk: the loss of unlabelled texts as bad ones, less the
part that the good texts among them explain. That part follows from the share
of good texts in unlabelled text, which is estimated first.
"""

from __future__ import annotations

import string
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketframe.llm.batches import slices

CLASSES = [string.ascii_lowercase, string.ascii_uppercase, string.digits, " ", "\n", *string.punctuation]
MASKS = np.array([[chr(b) in c for c in CLASSES] + [b >= 128] for b in range(256)], "f8")


def text_features(text: str | None) -> np.ndarray:
    """What a text looks like, whatever its language: kinds of characters, lengths and repetition."""
    data = (text or "").encode()
    words, lines = data.lower().split(), data.split(b"\n")
    lengths = np.fromiter(map(len, words), "i4", len(words)) if words else np.zeros(1)
    kinds = np.bincount(np.frombuffer(data, "u1"), minlength=256) @ MASKS / max(len(data), 1)
    ends = sum(line.rstrip()[-1:] in (b".", b"?", b"!", b":", b'"') for line in lines)
    return np.concatenate([np.sqrt(kinds), [
        np.log1p(len(data)), np.log1p(len(words)), lengths.mean(), lengths.std(), np.log1p(lengths.max()),
        np.log1p(len(set(words))) / np.log1p(len(words) or 1), len(zlib.compress(data, 1)) / (len(data) + 20),
        len(set(lines)) / len(lines), np.log1p(len(data) / len(lines)), ends / len(lines),
    ]])


class Network:
    """One hidden layer over standardised features; gives the log-odds that a text is good."""

    def __init__(self, sample: np.ndarray, hidden: int = 24, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.mean, self.scale = sample.mean(axis=0), sample.std(axis=0) + 1e-3
        d = sample.shape[1]
        self.weights = [rng.normal(0, d**-0.5, (d, hidden)), np.zeros(hidden), rng.normal(0, hidden**-0.5, hidden), np.zeros(1)]

    def inner(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.mean) / self.scale, -8, 8)

    def logit(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return np.tanh(self.inner(x) @ w1 + b1) @ w2 + b2[0]

    def fit(self, good: np.ndarray, unlabelled: np.ndarray, prior: float | None, steps: int = 1500, size: int = 512, rate: float = 3e-3, decay: float = 1e-4, seed: int = 0) -> Network:
        """Minimise the non-negative risk for this share of good texts; without a share, tell good from unlabelled."""
        rng = np.random.default_rng(seed)
        good, unlabelled = self.inner(good), self.inner(unlabelled)
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in self.weights]
        for step in range(1, steps + 1):
            x = np.concatenate([good[rng.integers(len(good), size=size)], unlabelled[rng.integers(len(unlabelled), size=size)]])
            w1, b1, w2, b2 = self.weights
            h = np.tanh(x @ w1 + b1)
            z = h @ w2 + b2[0]
            p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
            # Slopes of the logistic loss: p - 1 for a text taken as good, p for one taken as bad.
            slope = np.empty_like(z)
            if prior is None:
                slope[:size], slope[size:] = p[:size] - 1, p[size:]
            else:
                bad = np.logaddexp(0, z)
                if bad[size:].mean() - prior * bad[:size].mean() >= 0:
                    slope[:size], slope[size:] = -prior, p[size:]
                else:  # the risk of bad texts fell below zero: step back on that part alone
                    slope[:size], slope[size:] = prior * p[:size], -p[size:]
            slope /= size
            back = np.outer(slope, w2) * (1 - h * h)
            for i, g in enumerate([x.T @ back, back.sum(axis=0), h.T @ slope, slope.sum(keepdims=True)]):
                g = g + decay * self.weights[i]
                m, v = moments[i]
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                self.weights[i] = self.weights[i] - rate * (1 - step / steps) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        return self


def estimate_prior(good: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of good texts among unlabelled ones.

    A network tells good from unlabelled texts on one half of each. On the other
    half, among the texts it finds most like good ones there are hardly any bad
    ones, so the share of unlabelled texts there, relative to that of good ones,
    is the share sought. The least such ratio counts, with a margin for chance.
    """
    network = Network(np.concatenate([good, unlabelled])).fit(good[::2], unlabelled[::2], None)
    g, u = np.sort(network.logit(good[1::2])), np.sort(network.logit(unlabelled[1::2]))
    cuts = np.quantile(g, np.linspace(0.05, 0.95, 91))
    above_g, above_u = 1 - np.searchsorted(g, cuts) / len(g), 1 - np.searchsorted(u, cuts) / len(u)
    margin = np.sqrt(1 / len(g)) + np.sqrt(1 / len(u))
    best = int(np.argmin((above_u + margin) / above_g))
    return float(np.clip(above_u[best] / above_g[best], 0.05, 0.98))


def _features_of(docs: DataFrame, ids: DataFrame, sample: int, seed: int) -> np.ndarray:
    """Features of at most ``sample`` of the documents named in ``ids``, those whose hashed ids come first.

    Ids are chosen before any text is read, so no text is shuffled.
    """
    chosen = ids.distinct().orderBy(F.xxhash64(F.lit(seed), "doc_id")).limit(sample)

    def run(batches):
        for batch in slices(batches, "text"):
            rows = [text_features(t).tolist() for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64()))], names=["features"])

    # At most ``sample`` ids are sent to every task, and as many rows of features come back.
    rows = docs.join(F.broadcast(chosen), "doc_id").select("text").mapInArrow(run, "features array<double>").collect()
    return np.array([r.features for r in rows])


def train_quality(docs: DataFrame, good: DataFrame, sample: int = 10_000) -> Network | None:
    """Learn from the documents named in ``good`` (``doc_id``) and from all of ``docs`` as unlabelled text.

    At most ``sample`` texts of each kind are used. Without any good text there
    is nothing to learn, and the result is None.
    """
    docs, ids = docs.select("doc_id", "text"), docs.select("doc_id")
    trusted = _features_of(docs, ids.join(good.select("doc_id"), "doc_id", "left_semi"), sample, 1)
    if len(trusted) < 2:
        return None
    unlabelled = _features_of(docs, ids, sample, 2)
    return Network(np.concatenate([trusted, unlabelled])).fit(trusted, unlabelled, estimate_prior(trusted, unlabelled))


def score_quality(docs: DataFrame, model: Network | None) -> DataFrame:
    """Add ``score``, the probability from 0 to 1 that a whole text is good.

    Null and empty texts are scored as empty ones. Without a model every text
    gets 0.5. Other columns stay; a column already named ``score`` is replaced.
    """
    docs = docs.drop("score")

    def run(batches):
        for batch in slices(batches, "text"):
            if model is None:
                scores = np.full(batch.num_rows, 0.5)
            else:
                features = np.array([text_features(t) for t in batch.column("text").to_pylist()])
                scores = 1 / (1 + np.exp(-np.clip(model.logit(features), -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], names=[*batch.schema.names, "score"])

    return docs.mapInArrow(run, T.StructType([*docs.schema, T.StructField("score", T.DoubleType())]))


def held_out(folds: int, fold: int = 0) -> str:
    """SQL that is true for documents kept out of training: CRC-32 of the id as text, modulo ``folds``."""
    return f"crc32(cast(cast(doc_id as string) as binary)) % {folds} = {fold}"


def quality_model(docs: DataFrame, labels: DataFrame, folds: int = 5) -> Network | None:
    """The classifier learned from documents and labels outside the held-out fold."""
    return train_quality(docs.where(f"not {held_out(folds)}"), labels.where(f"quality = 1 and not {held_out(folds)}"))


def document_quality(spark: SparkSession, data_dir: str, least: float = 0.3) -> DataFrame:
    """Quality score of every document, and whether it reaches ``least``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    model = quality_model(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    scored = score_quality(docs.selectExpr("doc_id", "text", f"{held_out(5)} held_out"), model)
    return scored.selectExpr("doc_id", "held_out", "score", f"cast(score >= {least} as int) predicted")
