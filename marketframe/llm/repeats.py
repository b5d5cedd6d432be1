"""Removal of long passages that occur more than once in a corpus, byte for byte.

Every window of ``length`` bytes is assigned to one of the 32-byte strings in
it, its anchor: the one whose hash is least. Equal windows have equal anchors,
so only stretches of text that share an anchor need be compared. A stretch that
occurs twice as a whole repeats in all its windows. The others are indexed: the
suffixes of the stretches are sorted, and the Burrows-Wheeler transform, the
byte before each suffix, is kept as runs of equal bytes. How far a suffix
matches its neighbour in that order is measured at the two ends of each run
only. Inside a run the match is that of the text position before, one byte
shorter, so streaming through the text gives the longest match of every
position.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketframe.llm.batches import slices, stored

ANCHOR = 32
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], "u8")


def stretches(data: bytes, length: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows with one anchor: first window, number of windows, hash of the anchor."""
    if len(data) < length:
        return np.zeros(0, "i8"), np.zeros(0, "i8"), np.zeros(0, "u8")
    eight = np.ndarray((len(data) - 7,), "<u8", data, 0, (1,))  # the eight bytes from each place on
    n = len(data) - ANCHOR + 1
    hashes = sum(eight[8 * i : 8 * i + n] * m for i, m in enumerate(MIX))
    hashes ^= hashes >> np.uint64(32)
    hashes *= MIX[0]
    # The upper half orders the anchors, the lower half gives the first of equal ones.
    least = hashes & np.uint64(0xFFFFFFFF00000000) | np.arange(n, dtype="u8")
    size, width = 1, length - ANCHOR + 1
    while size < width:
        step = min(size, width - size)
        least = np.minimum(least[:-step], least[step:])
        size += step
    place = (least & np.uint64(0xFFFFFFFF)).astype("i8")
    first = np.concatenate([[0], np.nonzero(np.diff(place))[0] + 1])
    return first, np.diff(np.append(first, len(place))), hashes[place[first]]


def longest_matches(texts: list[bytes]) -> np.ndarray:
    """For each byte of the joined texts, the length of the longest string from there on that also starts elsewhere.

    Strings don't continue from one text to the next.
    """
    sizes = np.array([len(t) for t in texts])
    data = np.frombuffer(b"".join(texts) + bytes(8), "u1")
    n = len(data) - 8
    ends = np.repeat(np.cumsum(sizes), sizes)
    left = ends - np.arange(n)
    # Rank all suffixes by their first 8 bytes, then 16, 32 and so on to the longest text.
    eight = np.ndarray((n,), ">u8", data, 0, (1,)).astype("u8")
    short = np.minimum(left, 8)
    eight = eight >> (8 * (8 - short)).astype("u8") << (8 * (8 - short)).astype("u8")
    order = np.lexsort((short, eight))
    new = np.concatenate([[True], (np.diff(eight[order]) != 0) | (np.diff(short[order]) != 0)])
    ranks, reach = [np.empty(n, "i8")], 8
    ranks[0][order] = np.cumsum(new)
    while reach < sizes.max() and ranks[-1].max() < n:
        rank, after = ranks[-1], np.arange(n) + reach
        following = np.where(after < ends, rank[np.minimum(after, n - 1)], 0)
        key = rank * (n + 1) + following
        order = np.argsort(key, kind="stable")
        ranks.append(np.empty(n, "i8"))
        ranks[-1][order] = np.cumsum(np.concatenate([[True], np.diff(key[order]) != 0]))
        reach *= 2

    starts = np.zeros(n, bool)
    starts[np.cumsum(sizes[:-1])] = starts[0] = True
    before = np.where(starts, -1, data[np.arange(n) - 1].astype("i2"))[order]  # the transform
    run_starts = np.nonzero(np.concatenate([[True], (np.diff(before) != 0) | (before[1:] < 0)]))[0]
    run_ends = np.append(run_starts[1:], n) - 1

    def match(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many bytes two suffixes share, by halving steps over the ranks."""
        shared, limit = np.zeros(len(a), "i8"), np.minimum(left[a], left[b])
        for k in range(len(ranks) - 1, -1, -1):
            i, j = np.minimum(a + shared, n - 1), np.minimum(b + shared, n - 1)
            shared += np.where((shared < limit) & (ranks[k][i] == ranks[k][j]), 8 << k, 0)
        for _ in range(7):
            i, j = np.minimum(a + shared, n - 1), np.minimum(b + shared, n - 1)
            shared += (shared < limit) & (data[i] == data[j])
        return np.minimum(shared, limit)

    longest = np.zeros(n, "i8")
    for ends_of_runs, step in ((run_starts, -1), (run_ends, 1)):
        neighbour = ends_of_runs + step
        inside = (neighbour >= 0) & (neighbour < n)
        sampled = np.full(n, -1, "i8")
        sampled[order[ends_of_runs]] = 0
        sampled[order[ends_of_runs[inside]]] = match(order[ends_of_runs[inside]], order[neighbour[inside]])
        last = np.maximum.accumulate(np.where(sampled >= 0, np.arange(n), 0))
        longest = np.maximum(longest, sampled[last] - (np.arange(n) - last))
    return longest


def _runs(flags: np.ndarray) -> np.ndarray:
    """Start and end of each run of true flags."""
    return np.nonzero(np.diff(np.concatenate([[False], flags, [False]])))[0].reshape(-1, 2)


def repeated_windows(texts: list[bytes], length: int) -> list[np.ndarray]:
    """For each text the runs of windows that also occur elsewhere in these texts."""
    repeated = np.split(longest_matches(texts) >= length, np.cumsum([len(t) for t in texts])[:-1])
    return [_runs(r) for r in repeated]


def _stretches(docs: DataFrame, length: int, counting: bool) -> DataFrame:
    """The stretches of every document; ``counting`` gives their anchors alone."""

    def run(batches):
        for batch in slices(batches, "text"):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                data = (text or "").encode()
                first, n, anchor = stretches(data, length)
                anchor = pa.array(anchor.view("i8"))
                if counting:
                    yield pa.RecordBatch.from_arrays([anchor], names=["anchor"])
                    continue
                whole = [xxhash.xxh3_64_intdigest(data[a : a + k + length - 1]) for a, k in zip(first.tolist(), n.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays([
                    pa.array([doc_id] * len(n), pa.int64()), pa.array(first), pa.array(n), anchor, pa.array(np.array(whole, "u8").view("i8"))],
                    names=["doc_id", "first", "n", "anchor", "whole"])

    return docs.mapInArrow(run, "anchor long" if counting else "doc_id long, first long, n long, anchor long, whole long")


def _indexed(texts: DataFrame, length: int, together: int = 1 << 16) -> DataFrame:
    """Index stretches that share anchors, about ``together`` bytes at a time, and give their repeated windows."""

    def result(held):
        rows = [(a, w, int(i), int(j)) for (a, w, _), runs in zip(held, repeated_windows([t for *_, t in held], length), strict=True) for i, j in runs]
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(4)], names=["anchor", "whole", "a", "b"])

    def run(batches):
        held, size = [], 0
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("anchor", "whole", "bytes")), strict=True):
                if size > together and row[0] != held[-1][0]:
                    yield result(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[2])
        if held:
            yield result(held)

    return texts.select("anchor", "whole", "bytes").repartition("anchor").sortWithinPartitions("anchor").mapInArrow(run, "anchor long, whole long, a long, b long")


def repeated_spans(docs: DataFrame, length: int = 200, most: int = 4096) -> DataFrame:
    """``doc_id`` and ``spans`` (array of ``a`` and ``b``: byte offsets, which may overlap) of documents with repeats.

    A span is covered by strings of ``length`` bytes that also start anywhere
    else, in the same document too. Anchors with more than ``most`` different
    stretches are not indexed in one task; their windows are counted by 128-bit
    hashes instead, with the same result. A ``doc_id`` names one text; further
    rows with it and the same text are further copies.
    """
    docs = docs.selectExpr("cast(doc_id as bigint) doc_id", "text")
    frequent = stored(_stretches(docs, length, True).groupBy("anchor").count().where("count > 1").select("anchor"), "repeated-anchors")
    found = stored(_stretches(docs, length, False).join(frequent, "anchor"), "stretches")
    kinds = stored(found.groupBy("anchor", "whole").agg(F.count("*").alias("copies"), F.min(F.struct("doc_id", "first", "n")).alias("at")), "stretch-kinds")
    several = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    places = stored(kinds.join(several, "anchor").selectExpr("anchor", "whole", "copies", "kinds", "at.*"), "stretch-places")
    texts = stored(docs.join(places, "doc_id").selectExpr(
        "anchor", "whole", "kinds", "n", f"substring(cast(text as binary), cast(first as int) + 1, cast(n as int) + {length - 1}) bytes").distinct(), "stretch-texts")
    indexed = _indexed(texts.where(f"kinds <= {most}"), length)
    windows = texts.where(f"kinds > {most}").selectExpr("anchor", "whole", "bytes", "explode(sequence(0L, n - 1)) a").selectExpr(
        "anchor", "whole", "a", f"substring(bytes, cast(a as int) + 1, {length}) window").selectExpr("anchor", "whole", "a", "xxhash64(window) h", "xxhash64(1, window) g")
    again = stored(windows.groupBy("h", "g").count().where("count > 1").select("h", "g"), "repeated-windows")
    counted = windows.join(again, ["h", "g"]).selectExpr("anchor", "whole", "a", "a + 1 b")
    copied = kinds.where("copies > 1").selectExpr("anchor", "whole", "0L a", "at.n b")
    repeats = stored(copied.union(indexed).union(counted).groupBy("anchor", "whole").agg(F.collect_set(F.struct("a", "b")).alias("runs")), "repeats")
    spans = found.join(repeats, ["anchor", "whole"]).selectExpr("doc_id", f"transform(runs, r -> struct(first + r.a a, first + r.b + {length - 1} b)) spans")
    return spans.groupBy("doc_id").agg(F.flatten(F.collect_list("spans")).alias("spans"))


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """Add ``kept`` (binary), ``n_bytes``, ``n_removed`` and ``n_spans`` for every whole text.

    ``kept`` is the text in UTF-8 without the bytes that a repeated string of
    ``length`` bytes covers; ``n_spans`` counts the runs taken out. A null text
    is empty. Other columns stay; columns with these names are replaced.
    """
    docs = docs.drop("kept", "n_bytes", "n_removed", "n_spans")
    names = docs.columns
    spans = repeated_spans(docs, length).toDF("__id", "__spans")
    joined = docs.join(spans, docs.doc_id == spans["__id"], "left").drop("__id")

    def run(batches):
        for batch in slices(batches, "text"):
            rows = []
            for text, found in zip(batch.column("text").to_pylist(), batch.column("__spans").to_pylist(), strict=True):
                data, gone = (text or "").encode(), 0
                if found:
                    change = np.zeros(len(data) + 1, "i4")
                    np.add.at(change, [s["a"] for s in found], 1)
                    np.add.at(change, [s["b"] for s in found], -1)
                    covered = np.cumsum(change[:-1]) > 0
                    gone, size = len(_runs(covered)), len(data)
                    data = np.frombuffer(data, "u1")[~covered].tobytes()
                    rows.append((data, size, size - len(data), gone))
                else:
                    rows.append((data, len(data), 0, 0))
            added = [pa.array([r[i] for r in rows], pa.int64() if i else pa.binary()) for i in range(4)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), *added], names=[*names, "kept", "n_bytes", "n_removed", "n_spans"])

    added = T.StructType().add("kept", "binary").add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long")
    return joined.mapInArrow(run, T.StructType([*docs.schema, *added]))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats elsewhere, and the digest of what is left."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs).selectExpr("doc_id", "n_bytes", "n_removed", "n_spans", "sha2(kept, 256) kept_sha256")
