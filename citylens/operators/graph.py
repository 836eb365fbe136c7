"""Connected components of a bipartite membership graph.

Nodes (for example owner registrations) are linked when they share a hub
(for example a building address).  Every round, each node and the node it is
labelled with take the least label seen at any shared hub, and labels then
skip ahead to their label's own label.  Chains therefore shrink by a factor
each round, and a chain of thousands takes about a dozen.  No node-to-node
edge list is ever built, so a hub shared by many nodes costs one row per
membership rather than all pairs.  Labels are checkpointed to the session's
checkpoint folder every round so the lineage (and a lost executor's
recomputation) stays one round long.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylens.sources.sinks import materialise


def _cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise to the reliable checkpoint folder (``spark.checkpoint.dir``)."""
    return materialise(df)


def connected_components(nodes: DataFrame, memberships: DataFrame, node: str,
                         hub: Sequence[str]) -> DataFrame:
    """Label every node with the smallest node id of its component.

    ``nodes`` has one row per node in column ``node``; ``memberships`` has
    distinct (node, *hub) rows.  Returns (node, component).

    Node ids are first replaced by 64-bit numbers in the same order (a range
    sort followed by increasing ids), so every round aggregates numbers with
    hash aggregation; the numbers are mapped back at the end.
    """
    hub = list(hub)
    ids = _cut_lineage(nodes.select(node).distinct().orderBy(node)
                       .withColumn("_id", F.monotonically_increasing_id()))
    edges = _cut_lineage(memberships.select(node, *hub).distinct()
                         .join(ids, node).select(F.col("_id").alias("_node"), *hub))
    labels = propagate_min_labels(ids.select(F.col("_id").alias("_node")), edges, "_node", hub)
    named = ids.select(F.col("_id").alias("_node"), node)
    comp_name = ids.select(F.col("_id").alias("component"), F.col(node).alias("_component"))
    return (labels.join(named, "_node").join(comp_name, "component")
            .select(node, F.col("_component").alias("component")))


def propagate_min_labels(nodes: DataFrame, edges: DataFrame, node: str, hub: list[str]) -> DataFrame:
    """Label numbered nodes over (node, *hub) edges; returns (node, component)."""
    labels = _cut_lineage(nodes.withColumn("component", F.col(node)))
    while True:
        labelled = edges.join(labels, node)
        hub_label = labelled.groupBy(*hub).agg(F.min("component").alias("_offer"))
        offers = labelled.join(hub_label, hub).where(F.col("_offer") < F.col("component"))
        offered = (offers.select(F.explode(F.array(node, "component")).alias(node), "_offer")
                   .groupBy(node).agg(F.min("_offer").alias("_offer")))
        hooked = _cut_lineage(labels.join(offered, node, "left").select(
            node, F.least("component", "_offer").alias("component"), F.col("_offer").isNotNull().alias("_changed")))
        if hooked.where("_changed").isEmpty():
            return hooked.drop("_changed")
        ahead = hooked.where(F.col(node) != F.col("component")).select(
            F.col(node).alias("component"), F.col("component").alias("_ahead"))
        labels = _cut_lineage(hooked.join(ahead, "component", "left").select(
            node, F.coalesce("_ahead", "component").alias("component")))
