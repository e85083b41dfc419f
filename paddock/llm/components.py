"""Connected components of a link table, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.tables import stored


def _settled(edges: DataFrame) -> bool:
    """Whether every node either has links from larger nodes only, or one link to a smaller node and no other."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("down"), F.lit(0).alias("up")).unionByName(
        edges.select(F.col("b").alias("node"), F.lit(0).alias("down"), F.lit(1).alias("up"))
    )
    return ends.groupBy("node").agg(F.sum("down").alias("down"), F.max("up").alias("up")).where("down + up > 1").isEmpty()


def _star(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours to the smallest node around it.

    ``edges`` has a > b. With ``larger_only`` all neighbours are looked at and the
    larger ones move; otherwise only the smaller ones are looked at and move.
    """
    around = edges.select(F.col("a").alias("u"), F.col("b").alias("v"))
    if larger_only:
        around = around.unionByName(edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
    least = stored(around.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")), "least")
    moved = around.join(least, "u")
    if larger_only:
        moved = moved.where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    else:
        moved = moved.where("v > m").select(F.col("v").alias("a"), F.col("m").alias("b")).unionByName(
            least.select(F.col("u").alias("a"), F.col("m").alias("b"))
        )
    return stored(moved.where("a > b").distinct(), "star")


def components(links: DataFrame) -> DataFrame:
    """The component of each linked node: ``node``, ``component`` (its smallest node).

    ``links`` has integer columns ``a`` and ``b``; direction, repeats and self
    links do not matter, and a null on either side links nothing. Nodes without
    a link to another node are not returned. Every round is a partial
    aggregation and a join that can split a node with very many links; the
    number of rounds grows with the logarithm of the longest chain.
    """
    edges = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    while not _settled(edges):
        edges = _star(_star(edges, True), False)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
