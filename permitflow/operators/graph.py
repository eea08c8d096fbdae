"""Connected components of a bipartite graph by minimum-label propagation
with pointer jumping.

Nodes on the left (e.g. national ids) link to nodes on the right (e.g. phone
numbers).  Every left node starts with its own label.  Each round

1. a right node takes the smallest label of its left nodes, and each left
   node the smallest label among its right nodes (propagation), then
2. each node takes the label of its label (pointer jumping), which halves
   the remaining distance to the component's smallest node,

so long chains finish in a number of rounds that grows with the logarithm
of their length rather than the length.  Labels only decrease and always
name a node of the same component; the loop stops when a round changes
nothing.  All steps are partial-aggregated group-bys and merge joins, so no
table of nodes or links is gathered in the driver's memory to broadcast it.  Each
step's result is written to the shared folder before it is joined, so plans stay
small, a lost executor costs no earlier step, and a link or label held by very
many nodes is split between tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from permitflow.session import saved


def _round(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Labels after one round, with whether each one changed."""
    per_link = saved(edges.join(labels.hint("merge"), "node")
                     .groupBy("link").agg(F.min("label").alias("link_label")), "links")
    offered = edges.join(per_link.hint("merge"), "link").groupBy("node").agg(F.min("link_label").alias("offer"))
    propagated = saved(labels.join(offered.hint("merge"), "node", "left")
                       .select("node", F.col("label").alias("before"),
                               F.least("label", F.coalesce("offer", "label")).alias("label")), "labels")
    hops = propagated.select(F.col("node").alias("__via"), F.col("label").alias("__hop"))
    jumped = propagated.join(hops.hint("merge"), F.col("label") == F.col("__via"), "left")
    smallest = F.least("label", F.coalesce("__hop", "label"))
    return saved(jumped.select("node", smallest.alias("label"), (smallest < F.col("before")).alias("changed")), "labels")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``nodes(node)`` and ``edges(node, link)`` to ``(node, component)`` where
    ``component`` is the smallest node of its component (natural order)."""
    edges = saved(edges.select("node", "link").distinct(), "edges")
    labels = nodes.select("node").distinct().withColumn("label", F.col("node"))
    while True:
        after = _round(edges, labels)
        labels = after.drop("changed")
        if after.where("changed").isEmpty():
            return labels.withColumnRenamed("label", "component")
