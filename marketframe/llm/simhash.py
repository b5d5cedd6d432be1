"""Near-duplicate documents by the Hamming distance of SimHash fingerprints.

Fingerprints within a maximum distance are found by a generalised pigeonhole
principle. The 64 bits are dealt to partitions, and each partition gets a
threshold of its own such that the thresholds add up to the maximum distance
less the number of partitions plus one. Two fingerprints within the maximum
distance are then within the threshold of at least one partition. Bits that
tend to agree share a partition, and the thresholds are those with the fewest
expected candidates. Each fingerprint is looked up under every value that its
bits of a partition can take within the threshold, and the full distance
decides.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marketframe.llm.batches import slices, stored
from marketframe.llm.components import connected_components


def fingerprint(text: str | None, size: int = 4) -> int:
    """The 64-bit SimHash of a whole text over shingles of ``size`` words, repeats included.

    Fewer words are one shingle; a null text or one without words gives zero.
    """
    words = (text or "").encode().lower().split()  # ASCII letters and ASCII white space only
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size)), strict=False)) if len(words) >= size else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), ">u8")
    ones = sum(np.unpackbits(hashes[i : i + 65536].view("u1")).reshape(-1, 64).sum(axis=0, dtype="i4") for i in range(0, len(hashes), 65536))
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes())


def add_fingerprints(docs: DataFrame, size: int = 4) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) of every document."""

    def run(batches):
        for batch in slices(batches, "text"):
            found = np.array([fingerprint(t, size) for t in batch.column("text").to_pylist()], "u8").view("i8")
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found)], names=["doc_id", "fingerprint"])

    docs = docs.select("doc_id", "text")
    return docs.mapInArrow(run, T.StructType([docs.schema["doc_id"], T.StructField("fingerprint", T.LongType())]))


def bit_counts(fingerprints: DataFrame) -> np.ndarray:
    """How many fingerprints have both bits of each pair set: 64 by 64 sums, each task sending its own."""

    def run(batches):
        total = np.zeros((64, 64))
        for batch in batches:
            bits = np.unpackbits(batch.column(0).to_numpy().astype(">i8").view("u1")).reshape(-1, 64).astype("f4")
            total += bits.T @ bits
        if total.any():
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(4096)), pa.array(total.ravel())], names=["place", "n"])

    out = np.zeros(4096)
    for place, n in fingerprints.select("fingerprint").mapInArrow(run, "place long, n double").groupBy("place").sum("n").collect():
        out[place] = n
    return out.reshape(64, 64)


def group_bits(both: np.ndarray, n: int, parts: int) -> list[list[int]]:
    """Deal the 64 bits to ``parts`` partitions of nearly equal size, correlated bits together."""
    share = np.diag(both) / max(n, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12))
    likeness = np.abs(both / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread)
    left, groups = list(range(64)), []
    for k in range(parts, 0, -1):
        group = [left.pop(int(np.argmax(likeness[np.ix_(left, left)].sum(axis=1))))]
        while len(group) < 64 // parts + (k <= 64 % parts):
            group.append(left.pop(int(np.argmax(likeness[np.ix_(left, group)].sum(axis=1)))))
        groups.append(sorted(group))
    return groups


def allocate_thresholds(groups: list[list[int]], share: np.ndarray, n: int, distance: int) -> list[int]:
    """Thresholds, one for each partition, that give the fewest lookups and expected candidates.

    ``share`` is how often each bit is set. A threshold of -1 leaves a partition
    out. The thresholds add up to ``distance - len(groups) + 1``.
    """

    def costs(group: list[int]) -> list[float]:
        at = np.zeros(distance + 1)  # chance that two fingerprints differ in so many bits of the partition
        at[0] = 1
        for p in (2 * share[b] * (1 - share[b]) for b in group):
            at = at * (1 - p) + np.concatenate([[0], at[:-1]]) * p
        return [0.0] + [n * sum(comb(len(group), j) for j in range(t + 1)) + n * n * at[: t + 1].sum() for t in range(distance + 1)]

    table = [costs(g) for g in groups]

    @cache
    def best(k: int, left: int) -> tuple[float, tuple[int, ...]]:
        if k == len(groups):
            return (0.0 if left == 0 else float("inf")), ()
        return min((table[k][t + 1] + (rest := best(k + 1, left - t))[0], (t, *rest[1])) for t in range(-1, distance + 1))

    return list(best(0, distance - len(groups) + 1)[1])


def _signed(bits: tuple[int, ...] | list[int]) -> int:
    """The long that has these bits set, bit 0 being the highest."""
    value = sum(1 << (63 - b) for b in bits)
    return value - (1 << 64) if value >= 1 << 63 else value


def close_pairs(distinct: DataFrame, distance: int = 4, parts: int = 3) -> DataFrame:
    """All pairs ``a < b`` of distinct fingerprints that differ in at most ``distance`` bits."""
    n, both = distinct.count(), bit_counts(distinct)
    groups = group_bits(both, n, parts)
    thresholds = allocate_thresholds(groups, np.diag(both) / max(n, 1), n, distance)
    values, lookups = [], []
    for i, (group, most) in enumerate(zip(groups, thresholds, strict=True)):
        if most >= 0:
            flips = [_signed(c) for t in range(most + 1) for c in combinations(group, t)]
            value = f"fingerprint & {_signed(group)}L"
            values.append(f"struct({i} part, {value} value)")
            lookups.append(f"transform(array({', '.join(f'{f}L' for f in flips)}), f -> struct({i} part, ({value}) ^ f value))")
    stored_values = distinct.selectExpr("fingerprint b", f"inline(array({', '.join(values)}))")
    looked_up = distinct.selectExpr("fingerprint a", f"inline(concat({', '.join(lookups)}))")
    return looked_up.join(stored_values, ["part", "value"]).where(f"a < b and bit_count(a ^ b) <= {distance}").select("a", "b").distinct()


def near_duplicates(docs: DataFrame, size: int = 4, distance: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` of every document.

    Documents whose fingerprints differ in at most ``distance`` bits are linked;
    ``component_id`` is the smallest ``doc_id`` that links lead to. Documents
    with the same fingerprint are one node, however many they are. Texts without
    words have fingerprint zero and are linked like any other.
    """
    marked = stored(add_fingerprints(docs, size), "fingerprints")
    distinct = stored(marked.groupBy("fingerprint").agg({"doc_id": "min"}).toDF("fingerprint", "first_id"), "distinct-fingerprints")
    joined = connected_components(close_pairs(distinct, distance)).toDF("fingerprint", "root")
    rooted = distinct.join(joined, "fingerprint", "left").selectExpr("fingerprint", "first_id", "coalesce(root, fingerprint) root")
    rooted = stored(rooted, "rooted-fingerprints")
    components = rooted.groupBy("root").agg({"first_id": "min"}).toDF("root", "component_id")
    named = stored(rooted.join(components, "root").select("fingerprint", "component_id"), "named-fingerprints")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet")).selectExpr(
        "doc_id", "lower(lpad(hex(fingerprint), 16, '0')) fingerprint", "component_id")
