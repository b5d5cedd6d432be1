"""Copies of benchmark items, against a plain edit-distance table."""

from __future__ import annotations

import random

from marketframe.llm.decontaminate import add_leaks, best_match, normalize

LETTERS = "abcdefghijklmnop"


def least_distance(item: str, text: str) -> int:
    """Edit distance of an item to the closest part of a text, by the full table."""
    row = [0] * (len(text) + 1)
    for i, c in enumerate(item, 1):
        new = [i]
        for j, d in enumerate(text, 1):
            new.append(min(row[j - 1] + (c != d), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice(LETTERS) for _ in range(rng.randrange(2, 9))) for _ in range(n))


def edited(rng: random.Random, text: str, errors: int) -> str:
    for _ in range(errors):
        i, kind = rng.randrange(len(text)), rng.randrange(3)
        text = text[:i] + ("" if kind == 0 else rng.choice(LETTERS)) + text[i + (kind < 2) :]
    return text


def test_bit_parallel_distance():
    rng = random.Random(1)
    for _ in range(200):
        item, text = ("".join(rng.choice("abc") for _ in range(rng.randrange(1, n))) for n in (90, 40))
        distance, stop = best_match(item, text)
        assert distance == least_distance(item, text) == least_distance(item, text[:stop])


def test_finds_exactly_the_items_within_their_budgets(spark):
    rng = random.Random(7)
    items = [(i, words(rng, rng.randrange(6, 40))) for i in range(30)]
    texts: list[str | None] = [None, "", "short text"]
    for _ in range(60):
        item = rng.choice(items)[1]
        copy = edited(rng, item, rng.randrange(0, len(item) // 12))
        texts.append(f"{words(rng, rng.randrange(30))} {copy.upper().replace(' ', ', ')}!\n{words(rng, 10)}")
    texts.append(" ".join(t for _, t in items))
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, leaks string")
    odd = [(100, None), (101, ""), (102, "short"), items[0]]
    benchmark = spark.createDataFrame(items + odd, "item_id long, text string")
    got = {(r.doc_id, leak.item_id) for r in add_leaks(docs, benchmark).collect() for leak in r.leaks}
    want = {(d, i) for d, text in enumerate(texts) for i, item in items if least_distance(item, normalize(text)) <= len(item) // 20}
    assert 60 < len(want) < 100
    want.add((2, 102))  # a short item, unchanged
    assert got == want
    # One item for each pass over the texts gives the same.
    assert {(r.doc_id, leak.item_id) for r in add_leaks(docs, benchmark, together=1).collect() for leak in r.leaks} == want


def test_short_items_are_found_as_whole_words_only(spark):
    benchmark = spark.createDataFrame([(1, "2 + 2?"), (2, "Who am I?"), (3, "你好吗")], "item_id long, text string")
    texts = ["so 2+2 is", "12 2", "2 22", "who am i", "Who am it", "who are i", "he said: 你好吗。", "x你好吗"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {(r.doc_id, leak.item_id, texts[r.doc_id][leak.start : leak.stop]) for r in add_leaks(docs, benchmark).collect() for leak in r.leaks}
    assert got == {(0, 1, "2+2"), (3, 2, "who am i"), (6, 3, "你好吗")}


def test_spans_cover_the_copies(spark):
    item = "What is the capital of the smallest country in Europe?"
    text = f"Intro: Élan! {item.upper()} And more. {item}"
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    (row,) = add_leaks(docs, spark.createDataFrame([(9, item)], "item_id long, text string")).collect()
    assert [text[s.start : s.stop] for s in row.leaks] == [item.upper()[:-1], item[:-1]]
    assert [s.distance for s in row.leaks] == [0, 0]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert [r.leaks for r in add_leaks(docs, items).collect()] == [[]]
    assert add_leaks(docs.limit(0), items).count() == 0
