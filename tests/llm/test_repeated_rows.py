"""Rows that occur twice in the documents, through the first stages of the pipeline."""

from __future__ import annotations

import random

from corpus_pipeline import cut_repeats, keep_one_of_each


def test_a_repeated_row_keeps_its_text(spark):
    rng = random.Random(2)
    texts = [" ".join(str(rng.randrange(10**6)) for _ in range(80)) for _ in range(4)]
    rows = [(i, t, len(t)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[1], rows[1]], "doc_id long, text string, n_chars long")
    got = cut_repeats(spark, keep_one_of_each(spark, docs, ""), "").collect()
    assert sorted(map(tuple, got)) == rows
