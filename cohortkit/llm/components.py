"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.storage import WorkTables


def _to_smallest(edges: DataFrame, upwards: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest node among them and itself.

    With ``upwards`` only neighbours above the node move (a node reaches all its
    neighbours); else neighbours below it move, with the node itself.
    """
    if upwards:
        near = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        near = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    moved = near.join(least, "a")
    if upwards:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            least.select("a", F.col("m").alias("b")))
    return moved.where("a <> b").distinct()


def components(edges: DataFrame, work: WorkTables) -> DataFrame:
    """(node, component): the smallest node reachable from each node that has an edge.

    ``edges`` has columns ``a`` and ``b``; loops and nulls are ignored. Alternates
    between the two linking steps until nothing changes, which takes a number
    of rounds that grows with the logarithm of the graph's diameter.
    """
    now = work.stored(edges.select("a", "b").where("a <> b").distinct(), "edges")
    mark = None
    while True:
        now = work.stored(_to_smallest(_to_smallest(now, True), False), "edges")
        seen = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == mark:
            break
        mark = seen
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
