"""Connected components of a link table, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import write_scratch


def smallest_reachable(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: ``(node, root)``.

    ``links`` has long columns ``a`` and ``b``.  Alternates two steps until nothing
    changes: every node hands its larger neighbours to its smallest neighbour, then
    its smaller ones.  Both shrink the graph towards stars around the smallest
    nodes, so long chains take a number of rounds that grows with their logarithm.
    """
    edges = write_scratch(
        links.filter("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
        .distinct(), "links")
    state = _fingerprint(edges)
    while True:
        edges = write_scratch(_to_smaller(_to_larger(edges)), "links")
        previous, state = state, _fingerprint(edges)
        if state == previous:
            return edges


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())


def _to_larger(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("root", "node"))
    centre = both.groupBy("node").agg(F.least(F.min("root"), F.first("node")).alias("centre"))
    return (both.filter("root > node").join(centre, "node")
            .select(F.col("root").alias("node"), F.col("centre").alias("root")).distinct())


def _to_smaller(edges: DataFrame) -> DataFrame:
    centre = edges.groupBy("node").agg(F.min("root").alias("centre"))
    moved = edges.join(centre, "node").filter("root != centre") \
        .select(F.col("root").alias("node"), F.col("centre").alias("root"))
    return moved.union(centre.select("node", "centre")).distinct()
