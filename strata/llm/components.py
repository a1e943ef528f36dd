"""Connected components of large graphs by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import keep


def _star(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link neighbours of each node with the smallest of them and the node itself.

    Edges run from ``src`` down to a smaller ``dst``. With ``larger_only`` a node passes its
    larger neighbours on, else its smaller ones and itself.
    """
    down = edges.select(F.col("src").alias("hub"), F.col("dst").alias("node"))
    up = edges.select(F.col("dst").alias("hub"), F.col("src").alias("node"))
    around = down.union(up) if larger_only else down
    lowest = around.groupBy("hub").agg(F.least(F.min("node"), F.col("hub")).alias("low"))
    if larger_only:
        moved = up.join(lowest, "hub").select(F.col("node").alias("src"), F.col("low").alias("dst"))
    else:
        moved = down.join(lowest, "hub").select(F.col("node").alias("src"), F.col("low").alias("dst"))
        moved = moved.union(lowest.select(F.col("hub").alias("src"), F.col("low").alias("dst")))
    return moved.where("src > dst").distinct()


def _state(edges: DataFrame) -> tuple:
    """Count and checksum of the edges, to see whether a step changed any."""
    total = F.sum(F.xxhash64("src", "dst").cast("decimal(20,0)"))
    return tuple(edges.agg(F.count("*"), total).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of the undirected links ``src, dst``; the root is the
    component's smallest node. Nodes without a link to another node are left out.

    Every step is a few equi-joins whose number of edges never grows. The number of steps
    grows with the logarithm of the largest component. Null ends are ignored.
    """
    edges = links.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    edges = edges.where("src > dst").distinct()
    before = None
    while True:
        edges = keep(_star(_star(edges, True), False), "components")
        state = _state(edges)
        if state == before:
            break
        before = state
    own = edges.select(F.col("dst").alias("node"), F.col("dst").alias("root")).distinct()
    return edges.select(F.col("src").alias("node"), F.col("dst").alias("root")).union(own)
