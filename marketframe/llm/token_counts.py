"""Token counts without merging every word.

Most words of a text are themselves pieces of the vocabulary. Which pieces
encode alone as exactly one token is worked out once, before any text is read;
words among them count one. Only the remaining distinct words are merged.
"""

from __future__ import annotations

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marketframe.llm.batches import WordTable, slices
from marketframe.llm.sentencepiece_bpe import SPACE, check_pieces, library_ids, model_bytes, words


def whole_tokens(library: sentencepiece.SentencePieceProcessor) -> frozenset[str]:
    """Words (with their leading spaces) that the library encodes as a single token.

    Raises ValueError if a piece spans two words, as texts could then not be
    counted word by word.
    """
    pieces = [library.id_to_piece(i) for i in range(library.get_piece_size())
              if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i))]
    check_pieces(pieces)
    texts = [p.replace(SPACE, " ") for p in pieces]
    return frozenset(t for t, ids in zip(texts, library_ids(library, texts), strict=True) if len(ids) == 1)


_counters: dict[int, tuple[frozenset[str], WordTable]] = {}


def _counter(model: bytes, single: frozenset[str]) -> WordTable:
    """One word table for each worker process; words that are whole tokens never reach the library."""
    if (key := hash(model)) not in _counters:
        library = sentencepiece.SentencePieceProcessor(model_proto=model)

        def count(new: list[str]):
            rest = [w for w in new if w not in single]
            merged = dict(zip(rest, map(len, library_ids(library, rest)), strict=True))
            return [merged.get(w, 1) for w in new]

        _counters[key] = WordTable(count)
    return _counters[key]


def count_tokens(docs: DataFrame, model: bytes, text: str = "text") -> DataFrame:
    """Add ``n_tokens`` (long) for every whole text; null and empty texts have none.

    Other columns stay; a column already named ``n_tokens`` is replaced.
    """
    docs = docs.drop("n_tokens")
    single = whole_tokens(sentencepiece.SentencePieceProcessor(model_proto=model))
    held = docs.sparkSession.sparkContext.broadcast((model, single))  # one vocabulary

    def run(batches):
        table = _counter(*held.value)
        for batch in slices(batches, text):
            split = [words(t) for t in batch.column(text).to_pylist()]
            table.learn(split)
            counts = pa.array([sum(map(table.__getitem__, ws)) for ws in split], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, counts], names=[*batch.schema.names, "n_tokens"])

    return docs.mapInArrow(run, T.StructType([*docs.schema, T.StructField("n_tokens", T.LongType())]))


def document_token_counts(spark: SparkSession, data_dir: str, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return count_tokens(docs.selectExpr("doc_id", "text", "cast(coalesce(octet_length(text), 0) as bigint) n_bytes"), model_bytes()).selectExpr(
        "doc_id", "n_bytes", "n_tokens", f"n_tokens > {limit} over_limit")
