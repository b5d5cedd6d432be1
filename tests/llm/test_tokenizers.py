"""Token ids and counts, against the tokenizer libraries on whole texts."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from marketframe.llm.sentencepiece_bpe import PieceCodec, encode_decode, model_bytes
from marketframe.llm.token_counts import count_tokens, whole_tokens
from marketframe.llm.token_files import END, TOKENIZER, read_token_files, write_token_files

pytestmark = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")

ODD = [
    None, "", " ", "   ", "\n", "\n\n \n", "\t\t", "\r\n", "a", " a", "a ", "The  quick   brown fox.", "don't stop—now…", "1234567890", "x=1;y[2]=3", "ÀÉÎõü ß Œ", "ｆｕｌｌ width",
    "日本語のテキスト。", "привет, мир", "مرحبا", "🙂👍🏽 👨‍👩‍👧", "▁under▁score_", "<s> </s> <unk> <|endoftext|> <pad>", " nbsp​zero﻿", "½ x² ³", "é combining", "\x00\x01 control", " private", "A" * 3000, "ab" * 2000,
    "word " * 3000, "<0x41>", "a b c\x85d\x0b\x0c",
]


def texts() -> list[str | None]:
    rng = random.Random(2)
    letters = "abc deTH .,-'\n\t0129éя語▁_²🙂  "
    return ODD + ["".join(rng.choice(letters) for _ in range(rng.randrange(1, 200))) for _ in range(300)] + ODD[10:14]


def table(spark, column: str):
    return spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts())], f"doc_id long, text string, {column} string").repartition(3)


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_proto=model_bytes())


def test_pieces_and_decoded_texts_equal_the_library(spark, library):
    got = {r.doc_id: r for r in encode_decode(table(spark, "ids"), model_bytes()).collect()}
    for i, text in enumerate(texts()):
        ids = library.encode(text or "")
        assert (got[i].ids, got[i].decoded) == (ids, library.decode(ids)), repr(text)


def test_long_words_join_in_the_same_order(library):
    codec, rng = PieceCodec(model_bytes()), random.Random(6)
    for n in (63, 64, 65, 500):
        word = "".join(rng.choice("aeinrst") for _ in range(n))
        assert codec.encode_word(" " + word) == library.encode(word)


def test_counts_equal_the_library(spark, library):
    got = {r.doc_id: r.n_tokens for r in count_tokens(table(spark, "n_tokens"), model_bytes()).collect()}
    assert got == {i: len(library.encode(t or "")) for i, t in enumerate(texts())}


def test_whole_tokens_are_single_tokens(library):
    single = whole_tokens(library)
    assert len(single) > 10_000 and " the" in single
    assert all(len(library.encode(w[1:])) == 1 for w in sorted(single)[:2000] if w[:1] == " " and w.strip())


def test_token_files_round_trip(spark, tmp_path):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as f:
        json = f.read()
    tokenizer = Tokenizer.from_str(json)
    write_token_files(table(spark, "ids"), str(tmp_path / "files"), json)
    got = {r.doc_id: r for r in read_token_files(spark, str(tmp_path / "files")).collect()}
    start = 0
    for i, text in enumerate(texts()):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, END]
        assert (got[i].start, got[i].n_tokens, np.frombuffer(got[i].ids, "<u4").tolist()) == (start, len(ids), ids), repr(text)
        start += len(ids)


def test_empty_tables(spark, tmp_path):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert encode_decode(empty, model_bytes()).count() == 0
    assert count_tokens(empty, model_bytes()).count() == 0
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as f:
        write_token_files(empty, str(tmp_path / "files"), f.read())
    assert read_token_files(spark, str(tmp_path / "files")).count() == 0
