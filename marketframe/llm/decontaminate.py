"""Benchmark items that occur in documents, exactly or with a few changes.

Texts are compared as lower-case words joined by single spaces, so punctuation,
case and line breaks don't matter. An item of n characters may differ in up to
n / 20 characters (its error budget). It is cut into one piece more than that,
so at least one piece of any such copy is unchanged. Short items have no error
budget, and their copies are whole words. Exact hits of pieces are
found for all items at once with an Aho-Corasick automaton, and each is verified
with Myers' bit-parallel edit distance.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marketframe.llm.batches import slices

WORD = re.compile(r"[^\W_]+")
LEAK = T.StructType([T.StructField("item_id", T.LongType()), *(T.StructField(n, T.IntegerType()) for n in ("distance", "start", "stop"))])
LEAK_TYPE = pa.list_(pa.struct([("item_id", pa.int64()), ("distance", pa.int32()), ("start", pa.int32()), ("stop", pa.int32())]))


def normalize(text: str | None) -> str:
    """The words of a text in lower case, joined by single spaces."""
    return " ".join(WORD.findall(text or "")).lower()


def best_match(item: str, text: str) -> tuple[int, int]:
    """The least edit distance of ``item`` to any part of ``text``, and where the first such part ends."""
    where: dict[str, int] = defaultdict(int)
    for i, c in enumerate(item):
        where[c] |= 1 << i
    full, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    more, less, distance = full, 0, len(item)
    best = (distance, 0)
    for at, c in enumerate(text, 1):
        same = where.get(c, 0)
        across = (((same & more) + more) ^ more) | same | less
        up, down = (less | ~(across | more)) & full, more & across
        distance += bool(up & last) - bool(down & last)
        if distance < best[0]:
            best = (distance, at)
        up, down = up << 1 & full, down << 1 & full  # a match may start anywhere
        more, less = (down | ~((same | less) | up)) & full, up & (same | less)
    return best


class LeakFinder:
    """Finds the copies of a set of items in texts."""

    def __init__(self, items: list[tuple[int, str]], short: int = 25, tolerance: int = 20):
        self.short = short
        self.items = [(item_id, text, len(text) // tolerance if len(text) >= short else 0) for item_id, text in items]
        pieces: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for k, (_, text, errors) in enumerate(self.items):
            cuts = [len(text) * i // (errors + 1) for i in range(errors + 2)]
            for a, b in zip(cuts, cuts[1:], strict=False):
                pieces[text[a:b]].append((k, b))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, places)
        self.automaton.make_automaton()

    def find(self, text: str | None) -> Iterator[tuple[int, int, int, int]]:
        """Item id, edit distance, start and end (in characters of the text) of each copy."""
        plain, seen, spans = normalize(text), defaultdict(set), None
        for end, places in self.automaton.iter(plain) if len(self.automaton) else ():
            for k, b in places:
                item_id, item, errors = self.items[k]
                start = end + 1 - b  # of the whole item, if nothing before the piece was added or left out
                if start in seen[k]:
                    continue
                seen[k].add(start)
                if len(item) < self.short and f" {plain} "[start : start + len(item) + 2] != f" {item} ":
                    continue
                low = max(0, start - errors)
                distance, stop = best_match(item, plain[low : start + len(item) + errors])
                if distance > errors:
                    continue
                stop += low
                start = stop - best_match(item[::-1], plain[max(0, stop - len(item) - errors) : stop][::-1])[1]
                if (start, stop) in seen[k]:
                    continue
                seen[k] |= {(start, stop), *range(start - errors, start + errors + 1)}
                spans = spans or self._places(text)
                yield item_id, distance, *self._span(spans, start, stop)

    @staticmethod
    def _places(text: str) -> tuple[list[int], list[tuple[int, int]]]:
        """Where each word starts in the normalized text, and its span in the text."""
        found = list(WORD.finditer(text))
        return list(accumulate((len(m[0].lower()) + 1 for m in found), initial=0)), [m.span() for m in found]

    @staticmethod
    def _span(places: tuple[list[int], list[tuple[int, int]]], start: int, stop: int) -> tuple[int, int]:
        """The words that a part of the normalized text touches, as a span of the text."""
        starts, spans = places
        return spans[bisect_right(starts, start) - 1][0], spans[min(bisect_left(starts, stop), len(spans)) - 1][1]


_finders: dict[int, LeakFinder] = {}


def add_leaks(docs: DataFrame, items: DataFrame, short: int = 25, together: int = 4 << 20) -> DataFrame:
    """Add ``leaks``: each copy of an item in a whole text, as ``item_id``, ``distance``, ``start`` and ``stop``.

    ``items`` has ``item_id`` (integer) and ``text``. Items with fewer than
    ``short`` normalized characters are found only unchanged and as whole words;
    null items and those without words match nothing. Items are sent to the tasks in
    groups of at most ``together`` characters (or one item), with a pass over the
    texts for each group. ``docs`` has ``text``; a null or empty one has an empty
    list. Other columns stay; a column already named ``leaks`` is replaced.
    """
    groups, held = [[]], 0
    for row in items.selectExpr("cast(item_id as bigint)", "text").distinct().toLocalIterator():
        if plain := normalize(row.text):
            if groups[-1] and held + len(plain) > together:
                groups.append([])
                held = 0
            groups[-1].append((row.item_id, plain))
            held += len(plain)
    docs = docs.drop("leaks")
    for group in groups:
        docs = _add_group(docs, group, short)
    return docs


def _add_group(docs: DataFrame, items: list[tuple[int, str]], short: int) -> DataFrame:
    held = docs.sparkSession.sparkContext.broadcast(items)
    others = [c for c in docs.columns if c != "leaks"]

    def run(batches):
        if (key := hash((short, *held.value))) not in _finders:
            _finders.clear()
            _finders[key] = LeakFinder(held.value, short)
        finder, names = _finders[key], ("item_id", "distance", "start", "stop")
        for batch in slices(batches, "text"):
            found = [[dict(zip(names, leak, strict=True)) for leak in finder.find(t)] for t in batch.column("text").to_pylist()]
            if "leaks" in batch.schema.names:
                found = [a + b for a, b in zip(batch.column("leaks").to_pylist(), found, strict=True)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), pa.array(found, LEAK_TYPE)], names=[*others, "leaks"])

    return docs.mapInArrow(run, T.StructType([*(docs.schema[c] for c in others), T.StructField("leaks", T.ArrayType(LEAK))]))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every copy of a benchmark item in a document, with its edit distance and place."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return add_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")).selectExpr("doc_id", "inline(leaks)")
