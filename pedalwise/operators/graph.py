"""Random-walk ranking (PageRank with dangling-node redistribution) over a weighted edge list.

Power iteration on DataFrames, where each step reads the previous state exactly once: one join
of the state to the out-edges of its nodes and one sum per target node. Dangling nodes (no
out-edges) hand their rank to all nodes in equal parts. That adds the same amount to every node,
so it only scales the solution: the steps leave it out, and the ranks are divided by their total
at the end:

    x(v) = (1 - d) / N + d * sum_u x(u) w(u, v) / W(u),  r(v) = x(v) / sum of all x.

Edges are partitioned by source once, so a step shuffles only the state. Every ``check_every``
steps the state is checkpointed to the shared checkpoint folder (bounding the plan and the
lineage a lost executor would recompute) and convergence is tested.
"""

from __future__ import annotations

import logging
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalwise.session import checkpoint_root

log = logging.getLogger(__name__)


def flow_rank(spark: SparkSession, edges: DataFrame, damping: float = 0.85,
              relative_error: float = 5e-5, max_iterations: int = 2000,
              check_every: int = 10) -> DataFrame:
    """Ranks ``(node, rank)`` summing to 1 for a graph given as ``(src, dst, weight)`` rows.

    Node ids must be non-NULL. Every rank is at least (1 - d) / N and the iteration contracts
    geometrically, so it stops once the L1 change over ``check_every`` steps is below
    ``relative_error * (1 - d) / N * (1 - d ** check_every)``: each node's remaining error is then
    well below ``relative_error`` of its rank.
    """
    checkpoint_root(spark)
    edges = (edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
             .groupBy("src", "dst").agg(F.sum("weight").cast("double").alias("weight")))
    nodes = (edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node")))
             .distinct().checkpoint())
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(None).cast("double").alias("rank"))
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    flows = edges.join(out_weight, "src").select("src", "dst", (F.col("weight") / F.col("_out")).alias("p"))
    # An empty flow from each node to itself keeps nodes without in-edges in the state.
    stay = nodes.select(F.col("node").alias("src"), F.col("node").alias("dst"), F.lit(0.0).alias("p"))
    transitions = flows.unionByName(stay).repartition("src").checkpoint()
    teleport = (1.0 - damping) / n
    tolerance = relative_error * teleport * (1.0 - damping ** check_every)

    def step(state: DataFrame) -> DataFrame:
        return (state.join(transitions, state["node"] == transitions["src"])
                .groupBy(F.col("dst").alias("node"))
                .agg((F.lit(teleport) + F.lit(damping) * F.sum(F.col("rank") * F.col("p"))).alias("rank")))

    state = nodes.withColumn("rank", F.lit(1.0 / n)).checkpoint()
    done = 0
    began = time.monotonic()
    while done < max_iterations:
        previous = state
        for _ in range(check_every):
            state = step(state)
        state = state.checkpoint()
        done += check_every
        change, total = (state.join(previous.withColumnRenamed("rank", "before"), "node")
                         .agg(F.sum(F.abs(F.col("rank") - F.col("before"))), F.sum("rank")).first())
        log.info("flow rank: %d steps, L1 change %.3g (target %.3g), %.1f s", done, change,
                 tolerance, time.monotonic() - began)
        if change < tolerance:
            return state.withColumn("rank", F.col("rank") / F.lit(total))
    raise RuntimeError(f"the ranking has not converged after {max_iterations} steps")


def connected_groups(links: DataFrame) -> DataFrame:
    """``(id, first)`` for every id in ``links (a, b)``: the smallest id that it is linked to, over any chain.

    Each round takes the smallest label among the neighbours and then follows labels one step further, so
    the reach doubles and long chains need few rounds. The labels are checkpointed between rounds.
    """
    checkpoint_root(links.sparkSession)
    both = links.select("a", "b").union(links.select("b", "a")).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("first")).checkpoint()
    while True:
        near = both.join(labels, F.col("b") == F.col("id")).groupBy("a").agg(F.min("first").alias("near"))
        lower = labels.join(near, F.col("id") == F.col("a")).select("id", F.col("first").alias("old"), F.least("first", "near").alias("first"))
        # All that carried a label follow it to the smallest label that any of them has found.
        ahead = lower.groupBy(F.col("old").alias("label")).agg(F.min("first").alias("further"))
        moved = lower.join(ahead, F.col("old") == F.col("label")).select(
            "id", "old", F.least("first", "further").alias("first")).checkpoint()
        labels = moved.select("id", "first")
        if moved.where("first != old").isEmpty():
            return labels
