"""Short fingerprints of texts whose likeness can be told from the fingerprints alone.

The prefixes of a text are hashed as polynomials modulo a prime. Two numbers of
that array give the hash of any part of the text, so parts of all texts can be
tested for equality at once, and halving steps find how far two texts agree from
any two places on. A fingerprint keeps, for each of ``SLOTS`` classes of
hashes, the least hash of all parts of ``WIDTH`` characters. The share of equal
slots estimates how many of these parts two texts have in common.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from marketframe.llm.batches import slices

PRIME, BASE = (1 << 31) - 1, 1_000_003_001 % ((1 << 31) - 1)
WIDTH, SLOTS = 24, 64
EMPTY = 0xFFFF  # a slot that no part of the text belongs to


class Powers:
    """Powers of the base and of its inverse, as many as the longest text so far needs."""

    def __init__(self):
        self.up = self.down = np.ones(1, "u8")

    def reach(self, n: int) -> None:
        while len(self.up) < n:
            size = len(self.up)
            for name, base in (("up", BASE), ("down", pow(BASE, -1, PRIME))):
                old = getattr(self, name)
                setattr(self, name, np.concatenate([old, old * np.uint64(pow(base, size, PRIME)) % PRIME]))


_powers = Powers()


class PrefixHashes:
    """Hashes of all prefixes of a text; parts are given by their first character and length."""

    def __init__(self, text: str):
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype("u8") + 1
        _powers.reach(len(codes) + 1)
        self.size = len(codes)
        # A sum of 2**32 numbers below 2**31 still fits.
        self.prefixes = np.concatenate([np.zeros(1, "u8"), np.cumsum(codes * _powers.up[: self.size] % PRIME)])

    def parts(self, at: np.ndarray | int, length: np.ndarray | int) -> np.ndarray:
        """Hashes of the parts that start at ``at``; equal parts have equal hashes wherever they lie."""
        return (self.prefixes[at + length] - self.prefixes[at]) % PRIME * _powers.down[at] % PRIME

    def common(self, other: PrefixHashes, at: int = 0, place: int = 0) -> int:
        """How many characters from ``at`` on equal those of the other text from ``place`` on."""
        low, high = 0, min(self.size - at, other.size - place)
        while low < high:
            middle = (low + high + 1) // 2
            if self.parts(at, middle) == other.parts(place, middle):
                low = middle
            else:
                high = middle - 1
        return low

    def fingerprint(self) -> np.ndarray:
        """``SLOTS`` numbers of 16 bits. A text shorter than ``WIDTH`` is one part; an empty one has none."""
        least = np.full(SLOTS, 1 << 32, "u8")
        if self.size:
            n = max(self.size - WIDTH + 1, 1)
            width = min(self.size, WIDTH)
            found = (self.prefixes[width : width + n] - self.prefixes[:n]) % PRIME * _powers.down[:n] % PRIME
            found = (found + np.uint64(width << 31)) * np.uint64(0x9E3779B97F4A7C15)
            found = (found ^ found >> np.uint64(32)) * np.uint64(0xC2B2AE3D27D4EB4F)
            np.minimum.at(least, (found >> np.uint64(58)).astype("i8"), found >> np.uint64(26) & np.uint64(0xFFFFFFFF))
        # The lower bits of the least hash are as good as random, unlike the upper ones.
        return np.where(least >> np.uint64(32), EMPTY, least % EMPTY).astype("<u2")


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """From 0 to 1, the share of text that two fingerprints (or rows of them) have in common.

    With a share ``j`` of equal slots, ``2j / (1 + j)`` is the part of either
    text that is in the other, if both are of one length. Empty texts are alike.
    """
    used = (a != EMPTY) | (b != EMPTY)
    equal = ((a == b) & used).sum(axis=-1) / np.maximum(used.sum(axis=-1), 1)
    return np.where(used.any(axis=-1), 2 * equal / (1 + equal), 1.0)


def compare_texts(docs: DataFrame, text: str = "text", other: str = "other") -> DataFrame:
    """Replace two columns of whole texts by what their fingerprints tell.

    Added are ``fingerprint``, ``other_fingerprint`` (binary), ``likeness`` (0 to 1)
    and ``same_start``, the number of characters before the first difference. A
    null text is an empty one. Other columns stay; columns with the new names
    are replaced.
    """
    added = T.StructType().add("fingerprint", "binary").add("other_fingerprint", "binary").add("likeness", "double").add("same_start", "long")
    names = [c for c in docs.columns if c not in (text, other, *added.names)]

    def run(batches):
        for part in slices(batches, text):
            for batch in slices([part], other):
                pairs, starts = [], []
                for one, two in zip(batch.column(text).to_pylist(), batch.column(other).to_pylist(), strict=True):
                    a, b = PrefixHashes(one or ""), PrefixHashes(two or "")
                    pairs.append((a.fingerprint(), b.fingerprint()))
                    starts.append(a.common(b))
                columns = [pa.array([p[i].tobytes() for p in pairs], pa.binary()) for i in (0, 1)]
                alike = likeness(*np.array(pairs).transpose(1, 0, 2))
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), *columns, pa.array(alike), pa.array(starts, pa.int64())], names=[*names, *added.names])

    return docs.select(text, other, *names).mapInArrow(run, T.StructType([*(docs.schema[c] for c in names), *added]))


def add_likeness(pairs: DataFrame, one: str, two: str, name: str = "likeness") -> DataFrame:
    """Add the likeness of two columns of fingerprints; it is null where one of them is missing."""

    def run(batches):
        for batch in batches:
            a, b = batch.column(one), batch.column(two)
            both = pa.compute.and_(a.is_valid(), b.is_valid())
            rows = [np.frombuffer(b"".join(x.filter(both).to_pylist()), "<u2").reshape(-1, SLOTS) for x in (a, b)]
            alike = pa.array(likeness(*rows)).take(pa.array(np.cumsum(both.to_numpy(False)) - 1, mask=~both.to_numpy(False)))
            yield pa.RecordBatch.from_arrays([*batch.columns, alike], names=[*batch.schema.names, name])

    return pairs.drop(name).mapInArrow(run, T.StructType([*pairs.drop(name).schema, T.StructField(name, T.DoubleType())]))
