"""Connected components of a graph of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.tables import saved


def _are_stars(edges: DataFrame) -> bool:
    """Whether every component is a star around its smallest node, so that no node above another has a further link."""
    ends = F.array(*(F.struct(F.col(end).alias("node"), F.lit(above).alias("above")) for end, above in (("u", 0), ("v", 1))))
    nodes = edges.select(F.explode(ends).alias("end")).groupBy("end.node").agg(F.sum("end.above").alias("above"), F.count(F.lit(1)).alias("n"))
    return nodes.where("above > 0 and n > 1").isEmpty()


def _pull(edges: DataFrame) -> DataFrame:
    """Link every neighbour above a node to the smallest node around it."""
    least = edges.groupBy(F.col("v").alias("u")).agg(F.min("u").alias("least"))
    return edges.join(least, "u", "left").select(F.coalesce("least", "u").alias("u"), "v")


def _settle(edges: DataFrame) -> DataFrame:
    """Link every node, and its smaller neighbours, to the smallest of them."""
    least = edges.groupBy("v").agg(F.min("u").alias("least"))
    ends = edges.join(least, "v").select("least", F.explode(F.array("u", "v")).alias("v"))
    return ends.where("least != v").select(F.col("least").alias("u"), "v").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node in ``links`` (u, v).

    Each step (large-star, then small-star) shortens all paths at once, so
    the steps grow with the logarithm of the longest one. Only whether
    another step is needed reaches the driver. ``links`` is read several times.
    """
    edges = links.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).where("u != v").distinct()
    while not _are_stars(edges):
        edges = saved(_settle(_pull(edges)), "components")
    return edges.select(F.col("v").alias("node"), F.col("u").alias("root")).union(
        edges.select(F.col("u").alias("node"), F.col("u").alias("root")).distinct()
    )
