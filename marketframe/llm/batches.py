"""Helpers for Arrow batches of long texts: bounded slices, distinct words, shared files."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from marketframe.session import fresh_work_path


def slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each piece holds at most ``limit`` bytes of ``column``, or a single row.

    Python objects made from a piece (words, ids) then take bounded memory,
    however many rows Spark puts into a batch.
    """
    for batch in batches:
        sizes = pa.compute.fill_null(pa.compute.binary_length(batch.column(column)), 0).to_pylist()
        start = held = 0
        for i, size in enumerate(sizes):
            if i > start and held + size > limit:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size
        if start < len(sizes):
            yield batch.slice(start)


class WordTable(dict):
    """What a tokenizer makes of each distinct word, computed once while the table has room.

    ``compute`` gets the words of a batch that are new and returns their values
    in order. Over ``limit`` words the table keeps those of the latest batch
    only, so frequent words stay and memory is bounded.
    """

    def __init__(self, compute: Callable[[list[str]], Iterable], limit: int = 600_000):
        self.compute, self.limit = compute, limit

    def learn(self, word_lists: Iterable[list[str]]) -> None:
        words = set().union(*word_lists)
        new = [w for w in words if w not in self]
        if len(self) + len(new) > self.limit:
            kept = {w: self[w] for w in words if w in self}
            self.clear()
            self.update(kept)
        self.update(zip(new, self.compute(new), strict=True))


def filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a shared folder, given as a URI or an absolute path."""
    return fs.FileSystem.from_uri(folder)


def spread(files: DataFrame) -> DataFrame:
    """One partition for each row of a short list of files, so that tasks share the reading."""
    return files.repartition(max(1, files.count()))


def stored(table: DataFrame, name: str) -> DataFrame:
    """The table, written once to the shared work folder, so that it outlives lost executors."""
    path = fresh_work_path(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
