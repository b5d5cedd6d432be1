"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketframe.llm.batches import stored


def _least_neighbours(edges: DataFrame) -> DataFrame:
    # Written before it is joined: Spark can then split the join at nodes with very many edges.
    return stored(edges.groupBy("a").agg({"b": "min"}).toDF("a", "m").selectExpr("a", "least(a, m) m"), "least-neighbours")


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (two columns of longs) can reach.

    Returns ``node`` and ``component`` for every node that reaches a smaller
    one; the others are their own component. Alternates two steps until nothing
    changes: each node hands its larger neighbours to its smallest one, then its
    smaller ones. Both keep the components and turn them into stars, in a number
    of steps that grows with the logarithm of their size. Edges with a null and
    edges from a node to itself are ignored.
    """
    a, b = edges.columns
    edges = stored(edges.selectExpr(f"greatest({a}, {b}) a", f"least({a}, {b}) b").where(f"{a} <> {b}").distinct(), "edges")
    seen = None
    while (state := tuple(edges.selectExpr("count(*)", "bit_xor(xxhash64(a, b))").first())) != seen:
        seen = state
        both = edges.union(edges.selectExpr("b", "a"))
        larger = both.where("b > a").join(_least_neighbours(both), "a").selectExpr("b a", "m b").distinct()
        larger = stored(larger, "edges")
        least = _least_neighbours(larger)
        smaller = larger.join(least, "a").where("b > m").selectExpr("b a", "m b").union(least)
        edges = stored(smaller.distinct(), "edges")
    return edges.toDF("node", "component")
