"""Connected components of a graph too large for one machine.

Every edge list is kept as (node, smaller neighbour) and rewritten by two alternating steps
until it no longer changes: each node hands its larger neighbours to its smallest one, then
its smaller neighbours to the smallest of them. Each step at most keeps the number of edges
and the result is a star around the smallest node of each component. The steps are joins and
minimum aggregates, so a node with very many neighbours is pre-aggregated and split like any
skewed join key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.session import checkpointed


def _towards_smallest(edges: DataFrame, both_ways: bool) -> DataFrame:
    """One step over edges (u > v).

    ``both_ways``: a node's larger neighbours move to its smallest neighbour or itself;
    otherwise its smaller neighbours and the node itself move to the smallest of them.
    """
    if both_ways:
        around = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = around.groupBy("u").agg(F.min("v").alias("m"))
        least = least.select("u", F.least("u", "m").alias("m"))
        moved = around.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        moved = (
            edges.join(least, "u")
            .where("v > m")
            .select(F.col("v").alias("u"), F.col("m").alias("v"))
            .union(least.select("u", F.col("m").alias("v")))
        )
    return moved.where("u > v").distinct()


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node that appears in ``edges``; component: its smallest node.

    ``a`` and ``b`` hold comparable node ids of one type. Edges may repeat, point either way
    or join a node to itself (such a node forms its own component unless linked elsewhere).
    Edges with a null end are ignored. Each round is checkpointed on shared storage.
    """
    given = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).dropna()
    given = checkpointed(given.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    now, seen = given.where("u > v"), None
    while True:
        now = checkpointed(_towards_smallest(_towards_smallest(now, True), False))
        state = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            break
        seen = state
    nodes = given.select(F.col("v").alias("node")).union(given.select(F.col("u").alias("node"))).distinct()
    return nodes.join(now.select(F.col("u").alias("node"), F.col("v").alias("component")), "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )
