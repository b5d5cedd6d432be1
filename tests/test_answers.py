"""Hand-computed answers of single jobs on small frames made up for the test."""

from __future__ import annotations

import datetime as dt
import json
import math

import pytest

from marketframe.operators import indicators as ind
from marketframe.operators.search import search_quality


@pytest.mark.parametrize("price", [0.1, 10.1])
def test_equal_closes_cross_nothing(spark, price):
    rows = [("A", dt.date(2025, 1, 1) + dt.timedelta(days=i), price, price, price, price, 5) for i in range(70)]
    bars = spark.createDataFrame(rows, "ticker string, date date, open double, high double, low double, close double, volume long")
    assert {r.price_above_bb for r in ind.bollinger_bands(bars).collect()} == {0}
    assert {r.sma_cross for r in ind.sma_features(bars).collect()} == {0}


def test_search_quality(spark):
    log = [(1, "Abc ", "A"), (2, "abc", "D"), (3, " ABC", "Z"), (3, " ABC", "Z"), (4, "abc", None), (5, "none", None), (6, " ", "A"), (7, None, "A")]
    results = [("abc", t, i) for i, t in enumerate("ABCDE", 1)] + [("other", "A", 1)]
    got = search_quality(spark.createDataFrame(log, "event_id long, q string, ticker string"), spark.createDataFrame(results, "query string, ticker string, rank int"))
    assert {tuple(r) for r in got.collect()} == {("abc", 4, 3, 5, 2, 1.25 / 3), ("none", 1, 0, 0, 0, None)}
