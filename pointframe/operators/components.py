"""Connected components of links between numbered nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node in ``links`` (``a``, ``b``): the smallest node it is linked to, however far.

    In each round every node points to the smallest of itself and its neighbours, pointers are followed to their
    ends by doubling, and only links between different ends remain.  At least half of the nodes that still have links
    drop out per round.  All state is in DataFrames.
    """
    links = materialize(links.select("a", "b").where("a <> b").distinct())
    found = None
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        ends = both.groupBy(F.col("a").alias("node")).agg(F.least(F.first("a"), F.min("b")).alias("end"))
        ends = follow(materialize(ends))
        found = ends if found is None else renamed(found, "end", ends)
        links = renamed(renamed(links, "a", ends), "b", ends).where("a <> b").distinct()
        links = materialize(links)
    if found is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return found.select("node", F.col("end").alias("component"))


def renamed(rows: DataFrame, column: str, ends: DataFrame) -> DataFrame:
    """``rows`` with the nodes in ``column`` replaced by their ends, where they have one."""
    known = ends.select(F.col("node").alias("_node"), F.col("end").alias("_end"))
    return (
        rows.join(known, F.col(column) == F.col("_node"), "left")
        .withColumn(column, F.coalesce("_end", column))
        .drop("_node", "_end")
    )


def follow(ends: DataFrame) -> DataFrame:
    """Pointers ``node, end`` followed until every end points to itself."""
    while True:
        further = materialize(renamed(ends.withColumn("_before", F.col("end")), "end", ends))
        done = further.where(F.col("end") != F.col("_before")).isEmpty()
        ends = further.drop("_before")
        if done:
            return ends
