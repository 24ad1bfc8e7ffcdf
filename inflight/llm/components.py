"""Connected components of a graph given as links, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``links`` (``a``, ``b``).

    Each round hangs every node's larger neighbours below its smallest one, then
    does the same among the smaller neighbours, until only stars are left: a number of
    rounds that grows with the logarithm of the longest chain. Only links move.
    """
    edges = _downward(links.select("a", "b")).checkpoint()
    while not _only_stars(edges):
        both = edges.selectExpr("inline(array(struct(a, b), struct(b AS a, a AS b)))")
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = _downward(both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                          .unionByName(lowest.select("a", F.col("m").alias("b"))))
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = _downward(small.unionByName(lowest.select("a", F.col("m").alias("b")))).checkpoint()
    tops = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(tops)


def _only_stars(edges: DataFrame) -> bool:
    """Whether every node hangs below one node at most, which itself hangs below none."""
    ends = edges.selectExpr("inline(array(struct(a AS node, 1 AS above, 0 AS below), struct(b AS node, 0 AS above, 1 AS below)))")
    nodes = ends.groupBy("node").agg(F.sum("above").alias("above"), F.sum("below").alias("below"))
    return nodes.agg(F.count_if(F.expr("above > 1 OR (above > 0 AND below > 0)"))).first()[0] == 0


def _downward(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger node ``a`` to the smaller ``b``, without loops."""
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
