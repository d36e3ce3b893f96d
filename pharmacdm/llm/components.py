"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pharmacdm.llm.store import stored


def _state(table: DataFrame) -> tuple:
    return tuple(table.agg(F.count("*"), F.sum(F.xxhash64(*table.columns).cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """For each node of ``links`` (columns a, b) its component, named by the smallest node in it.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest neighbour, then its smaller ones.  The number of
    rounds grows with the logarithm of the longest path.  Returns node, component.
    """
    edges = stored(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while (now := _state(edges)) != before:
        around = edges.select(F.inline(F.array(F.struct(F.col("a").alias("u"), F.col("b").alias("v")), F.struct(F.col("b").alias("u"), F.col("a").alias("v")))))
        lowest = F.least("u", F.min("v").over(Window.partitionBy("u")))
        large = around.select("u", "v", lowest.alias("m")).filter("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
        small = large.select("a", "b", F.min("b").over(Window.partitionBy("a")).alias("m"))
        small = small.select(F.inline(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))))
        edges = stored(small.filter("a <> b").distinct(), "links")
        before = now
    smallest = edges.select("b").distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(smallest.select(F.col("b").alias("node"), F.col("b").alias("component")))
