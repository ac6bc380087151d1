"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewpay.llm.tables import written


def _hang(pairs: DataFrame, with_self: bool) -> DataFrame:
    """Rehang each ``u``'s neighbours ``v`` on the smallest node around ``u``."""
    lowest = written(
        pairs.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")), "lowest"
    )
    moved = pairs.join(lowest, "u")
    if with_self:
        stars = moved.select(F.explode(F.array("v", "u")).alias("u"), F.col("m").alias("v"))
    else:
        stars = moved.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return stars.where("u <> v").distinct()


def _unsettled(edges: DataFrame) -> bool:
    """Whether a node hangs on two others, or on one that hangs itself."""
    ends = edges.select(F.explode(F.array(F.struct(F.col("u").alias("id"), F.lit(1).alias("up")), F.struct(F.col("v").alias("id"), F.lit(0).alias("up")))).alias("e"))
    nodes = ends.groupBy("e.id").agg(F.sum("e.up").alias("ups"), F.count("*").alias("n"))
    return not nodes.where("ups > 1 or (ups = 1 and n > 1)").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """``(id, component_id)`` of every node in ``links(a, b)``; the component
    is named by its smallest id. Nodes without a link to another are left out.

    Each pass hangs all neighbours of a node on the smallest one (first the
    larger neighbours, then the smaller ones); it ends when every component is a
    star around its smallest node. The
    number of passes grows with the logarithm of the longest chain, and a node
    with very many links is only ever aggregated or joined, never gathered.
    """
    edges = written(
        links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .where("u <> v")
        .distinct(),
        "edges",
    )
    while _unsettled(edges):
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        edges = written(_hang(written(_hang(both, False), "stars"), True), "edges")
    roots = edges.select(F.col("v").alias("id"), F.col("v").alias("component_id")).distinct()
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component_id")).unionByName(roots)
