"""Bounded reachability over a directed edge table.

Breadth-first expansion by joins: each round joins the newly reached
``(origin, node)`` pairs to the edges leaving ``node`` and keeps only pairs
not reached before, so every pair is produced once, at its shortest hop
count, and cycles or parallel edges cannot multiply rows.  Each round's
result is checkpointed to the shared checkpoint folder, which cuts the
lineage and lets a lost executor recompute one round, not all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halyard.session import ensure_checkpoint_dir


def reachability(edges: DataFrame, max_depth: int = 8, source: str = "source_key",
                 target: str = "target_key", origins: DataFrame | None = None) -> DataFrame:
    """``(origin, node, hops)`` for every node reachable from an edge source within ``max_depth``.

    ``origins`` (one column) names the nodes to start from, so that only their
    pairs are built; without it the walk starts from every source.  With
    ``source`` and ``target`` swapped it leads upstream.
    ``hops`` is the length of the shortest directed path.  A node reaching
    itself through a cycle is kept with the cycle's length.  Only each
    round's new pairs are written; the result is the union of the rounds.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    step = (edges.select(F.col(source).alias("node"), F.col(target).alias("next"))
            .filter(F.col("node").isNotNull() & F.col("next").isNotNull()).distinct().checkpoint())
    first = step if origins is None else step.join(origins.toDF("node"), "node", "left_semi")
    frontier = first.select(F.col("node").alias("origin"), F.col("next").alias("node"), F.lit(1).alias("hops")).checkpoint()
    rounds = [frontier]
    for depth in range(2, max_depth + 1):
        seen = rounds[0].select("origin", "node")
        for r in rounds[1:]:
            seen = seen.unionByName(r.select("origin", "node"))
        expanded = (frontier.join(step, "node", "inner")
                    .select("origin", F.col("next").alias("node")).distinct())
        fresh = (expanded.join(seen, ["origin", "node"], "left_anti")
                 .withColumn("hops", F.lit(depth)).checkpoint())
        if fresh.isEmpty():
            break
        rounds.append(fresh)
        frontier = fresh
    reached = rounds[0]
    for r in rounds[1:]:
        reached = reached.unionByName(r)
    return reached
