"""Largest inner products, against all products."""

from __future__ import annotations

import numpy as np

from marketframe.llm.inner_products import largest_products


def expected(vectors: dict[int, list[float]], queries: list[int], k: int) -> list[tuple]:
    out = []
    for q in queries:
        products = sorted((-float(np.dot(vectors[q], v)), i) for i, v in vectors.items() if i != q)
        out += [(q, rank, i, -p) for rank, (p, i) in enumerate(products[:k], 1)]
    return out


def search(spark, table: list[tuple], k: int = 5, **settings) -> list[tuple]:
    vectors = spark.createDataFrame(table, "vec_id long, vector array<double>, score string").repartition(3)
    return sorted(tuple(r) for r in largest_products(vectors, "vec_id % 10 = 0", k, **settings).collect())


def test_equals_all_products_with_ties_and_odd_rows(spark):
    rng = np.random.default_rng(1)
    made = np.floor(rng.normal(size=(400, 12)) * rng.exponential(20, (400, 1)) * np.linspace(2, 0.1, 12))
    made[50:90] = made[50]  # equal vectors tie
    made[100] = 0
    vectors = {i - 5: v.tolist() for i, v in enumerate(made)}
    odd = [(1000, None), (1010, [None] + [1.0] * 11), (1020, [float("nan")] * 12), (1030, [float("inf")] * 12), (1040, [])]
    rows = [(i, v, "x") for i, v in [*vectors.items(), *odd]]
    want = expected(vectors, sorted(i for i in vectors if i % 10 == 0), 5)
    assert search(spark, rows) == want
    assert search(spark, rows, rows=16, head=3) == want


def test_fewer_candidates_than_asked_for(spark):
    vectors = {0: [1.0, 2.0], 1: [3.0, -1.0], 10: [0.0, 1.0]}
    assert search(spark, [(i, v, None) for i, v in vectors.items()]) == expected(vectors, [0, 10], 5)
    assert search(spark, [(0, [1.0], None)]) == []
    assert search(spark, [(0, None, None)]) == []
    assert search(spark, []) == []
