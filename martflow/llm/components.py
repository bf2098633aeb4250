"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.sources.stage import stage


def tops(above: DataFrame) -> DataFrame:
    """``node`` and ``top``, where the steps from a node to its lesser ``top`` end.

    Each pass doubles the steps taken, so few are needed. Every pass is a stored table.
    """
    while True:
        further = above.select(F.col("node").alias("top"), F.col("top").alias("further"))
        moved = above.join(further, "top", "left").select("node", F.coalesce("further", "top").alias("top"), F.col("top").alias("before"))
        moved = stage(moved, "tops")
        above = moved.select("node", "top")
        if moved.filter("top <> before").isEmpty():
            return above


def lifted(df: DataFrame, end: str, merged: DataFrame) -> DataFrame:
    """``df`` with the node in column ``end`` replaced by the one that it was merged into, if any."""
    into = merged.withColumnRenamed("node", end)
    return df.join(into, end, "left").withColumn(end, F.coalesce("top", end)).drop("top")


def ordered(links: DataFrame) -> DataFrame:
    """Every link once, from its lesser end ``a`` to its greater end ``b``."""
    return links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def merge(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What each node is merged into, which is less, and the links that are left between merged nodes."""
    merged = tops(links.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("top")))
    left = lifted(lifted(links, "a", merged), "b", merged).filter("a <> b")
    return merged, stage(ordered(left), "links")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its least node, for every node in ``links`` (columns a, b).

    Each pass merges every node into its least neighbour, if that is less, and goes on with the
    links between merged nodes. The many links of a dense group are so read by the first pass only.
    """
    links = stage(ordered(links), "links")
    components = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("component", F.col("node"))
    links = links.filter("a < b")
    while not links.isEmpty():
        merged, links = merge(links)
        components = stage(lifted(components, "component", merged).select("node", "component"), "components")
    return components
