"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalwise.llm.exchange import stored


def connected_components(edges: DataFrame, store: Callable[[DataFrame], DataFrame] = stored) -> DataFrame:
    """``(id, component)`` for every node of ``edges (a, b)``: the smallest id that it is linked to.

    Each round gives a node the smallest component among its neighbours' and its own, then lets
    every component adopt the component of its own smallest member. Following these links doubles
    the distance a label covers, so the rounds grow with the logarithm of the longest path.
    ``store`` writes and rereads the tables between the rounds, the result included.
    """
    both = store(edges.select("a", "b").union(edges.select("b", "a")).where("a != b").distinct())
    labels = store(both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("m"))
                    .select("id", F.least("id", "m").alias("component")))
    while True:
        near = (both.join(labels, both.b == labels.id).groupBy("a").agg(F.min("component").alias("near")))
        lower = labels.join(near, labels.id == near.a).select(
            "id", F.col("component").alias("old"), F.least("component", "near").alias("component"))
        # The component an old label's own node moves to is reached by all that carried the label.
        hooks = lower.groupBy(F.col("old").alias("root")).agg(F.min("component").alias("hook"))
        moved = lower.join(hooks, lower.component == hooks.root, "left").select(
            "id", "old", F.least("component", F.coalesce("hook", "component")).alias("component"))
        moved = store(moved)
        if moved.where("component != old").isEmpty():
            return moved.select("id", "component")
        labels = moved.select("id", "component")
