"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revsift.llm.staging import staged


def _point_at_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Replace every link of a node by one to the smallest node among itself and its neighbours.

    With ``larger_only`` the node's larger neighbours are moved there, else
    its smaller ones and the node itself.  Both keep components as they are.
    """
    if larger_only:
        sides = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        sides = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = sides.groupBy("a").agg(F.min("b").alias("least_b")).select("a", F.least("a", "least_b").alias("root"))
    joined = sides.join(smallest, "a")
    if larger_only:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        moved = joined.select(F.explode(F.array("a", "b")).alias("a"), F.col("root").alias("b"))
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links (a, b)``; the smallest node names the component.

    Links are moved towards smaller nodes until every node has one link, to the
    smallest of its component.  Links never grow in number, and the steps grow
    with the logarithm of the longest chain.
    """
    def fingerprint(table: DataFrame) -> tuple:
        return tuple(table.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    links = staged(links.select("a", "b").where("a <> b").distinct(), "links")
    before = None
    while before != (now := fingerprint(links)):
        before = now
        links = staged(_point_at_smallest(_point_at_smallest(links, True), False), "links")
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
