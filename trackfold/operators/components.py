"""Connected components of an undirected graph held as an edge DataFrame.

Uses the alternating large-star / small-star algorithm (Kiveris, Lattanzi,
Mirrokni, Rastogi and Vassilvitskii, "Connected Components in MapReduce and
Beyond", SoCC 2014).  Each step is a grouped ``min`` and a join on a unique
key, so the work per round is linear in the edges and the number of rounds is
logarithmic in the graph size for practical graphs, independent of the longest
chain.  Edge sets are checkpointed to the session's shared folder every round
to keep the plan short and let a lost executor recompute only one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackfold.session import shared_folder


def _both_directions(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _large_star(edges: DataFrame) -> DataFrame:
    adj = _both_directions(edges)
    m = adj.groupBy(F.col("a").alias("_u")).agg(F.least(F.min("b"), F.col("_u")).alias("_m"))
    out = (
        adj.where(F.col("b") > F.col("a"))
        .join(m, F.col("a") == F.col("_u"), "inner")
        .select(F.col("b").alias("a"), F.col("_m").alias("b"))
    )
    return out.distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    adj = _both_directions(edges).where(F.col("b") < F.col("a"))
    m = adj.groupBy(F.col("a").alias("_u")).agg(F.min("b").alias("_m"))
    members = adj.select("a", "b").unionByName(adj.select("a", F.col("a").alias("b")))
    out = (
        members.join(m, F.col("a") == F.col("_u"), "inner")
        .where(F.col("b") != F.col("_m"))
        .select(F.col("b").alias("a"), F.col("_m").alias("b"))
    )
    return out.distinct()


def _normalise(edges: DataFrame) -> DataFrame:
    """Undirected edges as (larger, smaller) pairs without self-links or repeats."""
    return (
        edges.where(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b")))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )


def _is_stars(edges: DataFrame) -> bool:
    """True when every child has one parent and no parent is itself a child, decided by one ``groupBy``."""
    roles = edges.select(F.col("a").alias("_n"), F.lit(1).alias("_child"), F.lit(0).alias("_parent")).unionByName(
        edges.select(F.col("b").alias("_n"), F.lit(0).alias("_child"), F.lit(1).alias("_parent"))
    )
    per_node = roles.groupBy("_n").agg(F.sum("_child").alias("_child"), F.max("_parent").alias("_parent"))
    return per_node.where((F.col("_child") > 1) | ((F.col("_child") > 0) & (F.col("_parent") > 0))).isEmpty()


def connected_components(nodes: DataFrame | None, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its component, and count the component.

    ``nodes`` has one column ``node``; ``edges`` has columns ``a`` and ``b``
    (endpoints that ``nodes`` lacks are added; without ``nodes`` only endpoints
    are labelled).  Returns ``node, component_id, component_size``.
    """
    shared_folder(edges.sparkSession)
    current = _normalise(edges).checkpoint()
    while not _is_stars(current):
        current = _normalise(_small_star(_large_star(current))).checkpoint()

    # Converged edges are stars around each component's smallest node.
    labelled = current.select(F.col("a").alias("node"), F.col("b").alias("component_id")).unionByName(
        current.select(F.col("b").alias("node"), F.col("b").alias("component_id")).distinct()
    )
    if nodes is not None:
        alone = nodes.where(F.col("node").isNotNull()).select("node").distinct().join(labelled, "node", "left_anti")
        labelled = labelled.unionByName(alone.select("node", F.col("node").alias("component_id")))
    sizes = labelled.groupBy(F.col("component_id").alias("_c")).agg(F.count(F.lit(1)).alias("component_size"))
    return labelled.join(sizes, F.col("component_id") == F.col("_c"), "inner").drop("_c")
