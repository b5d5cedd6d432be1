"""Token ids in flat binary files that a training job can memory-map.

A folder holds, for each shard, ``<name>.ids`` (all token ids, little-endian,
16-bit unsigned where the vocabulary allows it and else 32-bit) and
``<name>.docs`` (64-bit integers: the document ids, then where each document
starts in the shard, then the shard's length). The Parquet table ``shards``
lists the shards in ascending order of document id, with ``base``, the number
of tokens in all shards before. A token's place in the corpus is its shard's
base plus its place in the shard.
"""

from __future__ import annotations

import os
import uuid
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from marketframe.llm.batches import WordTable, filesystem, slices, spread
from marketframe.session import fresh_work_path

TOKENIZER = "word_bpe_49k.json"
END = 2

MARKS = '.,;:!?"()'

_tables: dict[tuple[int, str], WordTable] = {}


class WordIds:
    """Token ids of words, as bytes.

    A word of letters between common marks is made of up to three parts that the
    tokenizer never joins. Letters are encoded once, many words in one text:
    each ends with the only one of its tokens that ends a word. Other words are
    encoded alone, so anything special in them is left to the tokenizer.
    """

    def __init__(self, tokenizer: str, dtype: str):
        self.library, self.dtype = Tokenizer.from_str(tokenizer), dtype
        vocabulary = self.library.get_vocab(with_added_tokens=True)
        suffix = self.library.model.end_of_word_suffix
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.last[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        self.letters, self.others = WordTable(self.together), WordTable(self.alone)

    def alone(self, words: list[str]) -> list[bytes]:
        return [np.array(e.ids, self.dtype).tobytes() for e in self.library.encode_batch_fast(words, add_special_tokens=False)]

    def together(self, words: list[str], size: int = 1000) -> list[bytes]:
        out, width = [], np.dtype(self.dtype).itemsize
        for i in range(0, len(words), size):
            some = words[i : i + size]
            ids = np.array(self.library.encode(" ".join(some), add_special_tokens=False).ids, self.dtype)
            ends = (np.flatnonzero(self.last[ids]) + 1) * width
            if len(ends) == len(some):  # every word gives at least one end, so here each gives one
                coded, start = ids.tobytes(), 0
                for end in ends.tolist():
                    out.append(coded[start:end])
                    start = end
            else:
                out += self.alone(some)
        return out

    def __call__(self, words: list[str]) -> list[bytes]:
        cores = [word.strip(MARKS) for word in words]
        # Only ASCII letters have the same small letters in every library.
        cores = [(c.lower() if c.isascii() else c) if c.isalpha() else "" for c in cores]
        self.letters.learn([cores])
        rest = [self._around(word, core) for word, core in zip(words, cores, strict=True)]
        self.others.learn(rest)
        letters, others = self.letters, self.others
        return [others[r[0]] + letters[core] + others[r[1]] if r else letters[core] for r, core in zip(rest, cores, strict=True)]

    @staticmethod
    def _around(word: str, core: str) -> tuple[str, ...]:
        """What stands before and after the letters of a word, if anything does."""
        if len(word) == len(core):
            return ()
        if not core:
            return word, ""
        before = len(word) - len(word.lstrip(MARKS))
        return word[:before], word[before + len(core) :]


def _ids_of_words(tokenizer: str, dtype: str) -> WordTable:
    """One table of encoded words for each worker process.

    The tokenizer drops spaces and never looks across one, so the pieces of a
    text between spaces are encoded separately.
    """
    if (key := (hash(tokenizer), dtype)) not in _tables:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task for each core
        _tables[key] = WordTable(WordIds(tokenizer, dtype))
    return _tables[key]


def _encode(texts: pa.Array, table: WordTable) -> tuple[memoryview, list[int]]:
    """The ids of all texts in one piece of memory, and where each text begins and the last one ends.

    Arrow splits the texts and puts the ids together; Python sees each distinct word once.
    """
    split = pc.split_pattern(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "), " ")
    words = split.flatten().dictionary_encode()
    distinct = words.dictionary.to_pylist()
    table.learn([distinct])
    ids = pa.array(map(table.__getitem__, distinct), pa.binary()).take(words.indices)
    _, places, coded = ids.buffers()
    return memoryview(coded or b""), np.frombuffer(places, "<i4")[split.offsets.to_numpy()].tolist()


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end: int = END) -> DataFrame:
    """Encode every whole text, append ``end`` to each and write the shards below ``folder``.

    ``docs`` has ``doc_id`` (integer) and ``text``; other columns are not read.
    ``tokenizer`` is the JSON of a tokenizers file that drops white space.
    Documents lie in ascending ``doc_id`` order, rows without an id first and
    rows with the same id in the order of their texts. A null or empty text
    holds the end id alone. Returns the table of shards. A repeated task writes
    files of its own, and the table names only those of the task that counted.
    """
    library = Tokenizer.from_str(tokenizer)
    dtype = "<u2" if max(library.get_vocab_size(), end + 1) <= 1 << 16 else "<u4"
    held = docs.sparkSession.sparkContext.broadcast(tokenizer)  # one vocabulary file

    def run(batches):
        table, last = _ids_of_words(held.value, dtype), np.array([end], dtype).tobytes()
        files, root = filesystem(folder)
        name, ids, starts = uuid.uuid4().hex, [], [0]
        with files.open_output_stream(f"{root}/{name}.ids") as out:
            for batch in slices(batches, "text"):
                coded, bounds = _encode(batch.column("text"), table)
                for a, b in pairwise(bounds):
                    out.write(coded[a:b])
                    out.write(last)
                    starts.append(starts[-1] + (b - a + len(last)) // int(dtype[2]))
                ids.extend(batch.column("doc_id").to_pylist())
        if not ids:
            files.delete_file(f"{root}/{name}.ids")
            return
        nulls = sum(i is None for i in ids)
        with files.open_output_stream(f"{root}/{name}.docs") as out:
            out.write(np.array([i or 0 for i in ids] + starts, "<i8").tobytes())
        row = {"shard": TaskContext.get().partitionId(), "name": name, "dtype": dtype, "n_docs": len(ids), "n_null_ids": nulls, "n_tokens": starts[-1]}
        yield pa.RecordBatch.from_pylist([row])

    files, root = filesystem(folder)
    files.create_dir(root)
    ordered = docs.selectExpr("cast(doc_id as bigint) doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    written = ordered.mapInArrow(run, "shard long, name string, dtype string, n_docs long, n_null_ids long, n_tokens long")
    written.write.parquet(f"{folder}/written")  # runs the job once
    spark = docs.sparkSession
    # A row for each shard: few enough for one window.
    shards = spark.read.parquet(f"{folder}/written").selectExpr(
        "*", "coalesce(sum(n_tokens) over (order by shard rows between unbounded preceding and 1 preceding), 0) base")
    shards.write.parquet(f"{folder}/shards")
    return spark.read.parquet(f"{folder}/shards")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a folder of token files: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the tokens of all documents before it. ``ids`` is binary:
    little-endian 32-bit unsigned integers. Local and mounted folders are
    memory-mapped; other stores are read a shard at a time.
    """

    def run(batches):
        files, root = filesystem(folder)
        if isinstance(files, fs.LocalFileSystem):
            files = fs.LocalFileSystem(use_mmap=True)

        def numbers(name: str, dtype: str) -> np.ndarray:
            with files.open_input_file(f"{root}/{name}") as f:
                return np.frombuffer(f.read_buffer(), dtype)

        for batch in batches:
            for shard in batch.to_pylist():
                ids, docs, n = numbers(f"{shard['name']}.ids", shard["dtype"]), numbers(f"{shard['name']}.docs", "<i8"), shard["n_docs"]
                for i in range(0, n, 1000):
                    starts = docs[n + i : n + min(i + 1000, n) + 1]
                    doc_ids = [None if i + k < shard["n_null_ids"] else int(d) for k, d in enumerate(docs[i : i + len(starts) - 1])]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(doc_ids, pa.int64()), pa.array(starts[:-1] + shard["base"], pa.int64()), pa.array(np.diff(starts), pa.int64()),
                        pa.array([ids[a:b].astype("<u4").tobytes() for a, b in zip(starts[:-1], starts[1:], strict=True)], pa.binary()),
                    ], names=["doc_id", "start", "n_tokens", "ids"])

    return spread(spark.read.parquet(f"{folder}/shards")).mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token files of all documents, read them back and give each document's place and checksum."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as f:
        tokenizer = f.read()
    folder = fresh_work_path(spark, "token-files")
    write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), folder, tokenizer)
    return read_token_files(spark, folder).selectExpr("doc_id", "start", "n_tokens", "crc32(ids) ids_crc32")
