"""Encoding and decoding with merge-type SentencePiece vocabularies.

A merge-type vocabulary gives every piece a score. Encoding starts from single
characters and keeps an agenda of adjacent pairs whose joined text is a piece;
the best score is joined first, and of equal scores the leftmost. Characters
without a piece fall back to their UTF-8 bytes. Texts are cut before spaces and
between letters and other characters. A vocabulary is accepted only if no piece
contains such a place, so no merge crosses a cut and each distinct word is
encoded once. Every word encoded this way is compared with the sentencepiece
library before its ids are used.
"""

from __future__ import annotations

import heapq
import os
import re
import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketframe.llm.batches import WordTable, slices

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
NEVER = float("inf")
# Superscripts and fractions count as word characters in Python, but join with punctuation here.
WORDS = re.compile(r" *[^\W\d_¹²³¼½¾]+| *(?:[\d_¹²³¼½¾]|[^\w \n])+|\n| +")


def model_bytes(path: str | None = None) -> bytes:
    """The vocabulary file; by default the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL), "rb") as f:
        return f.read()


def words(text: str | None) -> list[str]:
    """Runs of letters or of other characters, each with the spaces before it; joined they give a space and the text."""
    return WORDS.findall(" " + text.replace(SPACE, " ")) if text else []


def check_pieces(pieces: Iterable[str]) -> None:
    """Raise ValueError if a piece could be joined across the places where ``words`` cuts."""
    if spanning := [p for p in pieces if len(WORDS.findall(p.replace(SPACE, " "))) > 1 or "\n" in p]:
        raise ValueError(f"texts can't be encoded word by word: pieces such as {spanning[0]!r} span two words")


def library_ids(library: sentencepiece.SentencePieceProcessor, batch: list[str], together: int = 200) -> list[list[int]]:
    """What the library makes of words inside a text.

    The words are encoded as texts of many lines, which is much faster than one
    call for each word. No piece contains a line break, so its id ends each
    word; the line break as a word of its own is an empty line.
    """
    end = library.encode("\n")[-1]
    lines = [w.strip("\n") for w in batch]
    out = []
    for ids in library.encode(["\n" + "\n".join(lines[i : i + together]) + "\n" for i in range(0, len(batch), together)], num_threads=1):
        start = ids.index(end) + 1
        while start < len(ids):
            stop = ids.index(end, start)
            out.append(ids[start:stop] or [end])
            start = stop + 1
    return out


class PieceCodec:
    """Encoder and decoder of one merge-type vocabulary."""

    def __init__(self, model: bytes):
        self.library = sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = sp.get_piece_size()
        pieces = [sp.id_to_piece(i) for i in range(size)]
        plain = [not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i)) for i in range(size)]
        self.ids = {p: i for i, p in enumerate(pieces) if plain[i]}
        self.cost = {p: -sp.get_score(i) for p, i in self.ids.items()}
        check_pieces(self.ids)
        self.byte = {int(p[1:-1], 16): i for i, p in enumerate(pieces) if sp.is_byte(i)}
        if len(self.byte) < 256:
            raise ValueError("the vocabulary has no byte fallback")
        value = {i: b for b, i in self.byte.items()}
        self.unknown = sp.unk_id()
        self.surface = [
            bytes([value[i]]) if i in value else b"" if sp.is_control(i)
            else sp.decode([i]).encode() if i == self.unknown else p.replace(SPACE, " ").encode()
            for i, p in enumerate(pieces)
        ]

    def encode_word(self, word: str) -> list[int]:
        """Ids of one word (with its leading spaces), joining the best pair of the agenda until none is left."""
        parts = list(word.replace(" ", SPACE))
        parts = self._join_short(parts) if len(parts) <= 64 else self._join_long(parts)
        ids = []
        for part in parts:
            if (known := self.ids.get(part)) is not None:
                ids.append(known)
            else:
                ids.extend(self.byte[b] for b in part.encode())
        return ids

    def _join_short(self, parts: list[str]) -> list[str]:
        """The agenda is a list with the cost of each pair; scanning it is fastest for few characters."""
        cost = self.cost.get
        agenda = [cost(a + b, NEVER) for a, b in zip(parts, parts[1:], strict=False)]
        while agenda and (best := min(agenda)) != NEVER:
            i = agenda.index(best)
            parts[i] += parts.pop(i + 1)
            del agenda[i]
            if i < len(agenda):
                agenda[i] = cost(parts[i] + parts[i + 1], NEVER)
            if i:
                agenda[i - 1] = cost(parts[i - 1] + parts[i], NEVER)
        return parts

    def _join_long(self, parts: list[str]) -> list[str]:
        """The agenda is a heap, so that texts without spaces take little more than linear time."""
        cost, n = self.cost.get, len(parts)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        agenda = [(c, i, i + 1, 2) for i in range(n - 1) if (c := cost(parts[i] + parts[i + 1])) is not None]
        heapq.heapify(agenda)
        while agenda:
            _, i, j, size = heapq.heappop(agenda)
            # Either side may have been joined with another part since the pair was noted.
            if not parts[i] or not parts[j] or after[i] != j or len(parts[i]) + len(parts[j]) != size:
                continue
            parts[i] += parts[j]
            parts[j] = ""
            after[i] = k = after[j]
            if k < n:
                before[k] = i
            for a, b in ((before[i], i), (i, k)):
                if a >= 0 and b < n and (c := cost(joined := parts[a] + parts[b])) is not None:
                    heapq.heappush(agenda, (c, a, b, len(joined)))
        return [p for p in parts if p]

    def encode_words(self, batch: list[str]) -> Iterator[bytes]:
        """Ids of distinct words as little-endian 32-bit integers, each compared with the library."""
        for word, theirs in zip(batch, library_ids(self.library, batch), strict=True):
            ids = self.encode_word(word)
            if ids != theirs:
                raise ValueError(f"{word!r} gives {ids}, the library {theirs}")
            yield struct.pack(f"<{len(ids)}i", *ids)

    def decode(self, ids: list[int]) -> str:
        """The text of ids: the space before the first piece goes, invalid bytes become U+FFFD."""
        text = b"".join(map(self.surface.__getitem__, ids))
        return (text[1:] if text[:1] == b" " else text).decode(errors="replace")


_codecs: dict[int, tuple[PieceCodec, WordTable]] = {}


def _codec(model: bytes) -> tuple[PieceCodec, WordTable]:
    """One codec and word table for each worker process."""
    if (key := hash(model)) not in _codecs:
        codec = PieceCodec(model)
        _codecs[key] = codec, WordTable(codec.encode_words)
    return _codecs[key]


def encode_decode(docs: DataFrame, model: bytes, text: str = "text") -> DataFrame:
    """Add ``ids`` (array of int) and ``decoded`` (string) of every whole text.

    A null or empty text has no ids and decodes to the empty string. Other
    columns stay; columns already named ``ids`` or ``decoded`` are replaced.
    """
    docs = docs.drop("ids", "decoded")
    held = docs.sparkSession.sparkContext.broadcast(model)  # one vocabulary file

    def run(batches):
        codec, table = _codec(held.value)
        for batch in slices(batches, text):
            split = [words(t) for t in batch.column(text).to_pylist()]
            table.learn(split)
            coded = [b"".join(map(table.__getitem__, ws)) for ws in split]
            offsets = np.concatenate([[0], np.cumsum([len(c) // 4 for c in coded])]).astype("i4")
            flat = np.frombuffer(b"".join(coded), "<i4")
            listed = flat.tolist()
            decoded = [codec.decode(listed[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))
            yield pa.RecordBatch.from_arrays([*batch.columns, ids, pa.array(decoded, pa.string())], names=[*batch.schema.names, "ids", "decoded"])

    schema = T.StructType([*docs.schema, T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType())])
    return docs.mapInArrow(run, schema)


def piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and the decoded text of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return encode_decode(docs, model_bytes()).selectExpr(
        "doc_id", "cast(size(ids) as bigint) n_tokens",
        "sha2(concat_ws(',', cast(ids as array<string>)), 256) ids_sha256", "sha2(decoded, 256) decoded_sha256",
    )
