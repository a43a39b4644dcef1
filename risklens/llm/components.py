"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from risklens.llm.tables import written


def _nearest(edges: DataFrame, name: str) -> DataFrame:
    """(u, m): the smallest node next to each u, or u itself. Written, so that a join on a busy u can be split."""
    return written(edges.groupBy("u").agg(F.least("u", F.min("v")).alias("m")), name)


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def component_labels(edges: DataFrame) -> DataFrame:
    """(node, label) for every node of ``edges`` (u, v; long ids); the label is the component's smallest node.

    Alternates two steps that keep the components and pull nodes towards their
    smallest member: first every node links its larger neighbours to its
    smallest one, then its smaller neighbours. Each step is one aggregation and
    one join; the number of rounds grows with the logarithm of the longest
    path. Stops when the edges are stars around the labels.
    """
    edges = written(edges.filter("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                    .distinct(), "edges")
    before = None
    while (now := _state(edges)) != before:
        before = now
        both = edges.union(edges.select("v", "u"))
        larger = both.join(_nearest(both, "large-star"), "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        larger = written(larger.distinct(), "edges")
        near = _nearest(larger, "small-star")
        smaller = larger.join(near, "u").filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = written(smaller.union(near.select("u", "m")).distinct(), "edges")
    return edges.select(F.col("u").alias("node"), F.col("v").alias("label")).union(edges.select("v", "v").distinct())
