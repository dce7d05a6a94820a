"""Paths that start at many nodes and run together, such as water flowing downhill."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize


def trace_paths(steps: DataFrame) -> DataFrame:
    """``node, outlet, upstream`` for ``steps``: each ``node`` with the ``next`` one on its way, null where it ends.

    ``outlet`` is the node where the path ends, ``upstream`` the number of nodes whose paths pass through this one, itself
    included.  Nodes are unique, every ``next`` is a node, and no path leads back to its start.

    Each round doubles the length of all steps, so a path of a million nodes takes twenty.  After k rounds a node
    has counted all nodes less than 2^k steps away from it; those that now step right onto it bring their own counts.
    """
    state = steps.select("node", "next", F.col("node").alias("outlet"), F.lit(1).cast("bigint").alias("upstream"))
    state = materialize(state)
    while True:
        moving = state.where("next is not null")
        if moving.isEmpty():
            return state.drop("next")
        ahead = state.select(F.col("node").alias("next"), F.col("next").alias("_next"), F.col("outlet").alias("_outlet"))
        moved = moving.join(ahead, "next").select("node", F.col("_next").alias("next"), F.col("_outlet").alias("outlet"), "upstream")
        arrived = moving.groupBy(F.col("next").alias("node")).agg(F.sum("upstream").alias("_more"))
        state = materialize(
            moved.unionByName(state.where("next is null"))
            .join(arrived, "node", "left")
            .select("node", "next", "outlet", (F.col("upstream") + F.coalesce("_more", F.lit(0))).alias("upstream"))
        )
