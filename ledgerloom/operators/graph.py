"""Connected components of an undirected graph with DataFrame joins.

Labels start as the node ids.  Each round every edge offers the label of one
end to the other end and to the node that the other end's label names, so whole
trees of labels merge at once.  Every node keeps the smallest offer, then takes
its label's label (pointer jumping).  Chains in any order settle in a number
of rounds that grows with the logarithm of their length, and the loop runs
until a round changes nothing.  Every round's labels are checkpointed to the
shared folder, so the lineage stays one round long and a lost executor
recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.session import ensure_checkpoint_dir


def star_edges(memberships: DataFrame, member: str, group: str) -> DataFrame:
    """Edges linking each member of a group to the group's smallest member.

    A group of ``k`` members gives ``k - 1`` edges, never all ``k^2`` pairs,
    and the smallest member per group is a partial aggregation.
    """
    pairs = memberships.select(F.col(member).alias("a"), F.col(group).alias("_g")).distinct()
    hub = pairs.groupBy("_g").agg(F.min("a").alias("b"))
    return pairs.join(hub, "_g").where(F.col("a") != F.col("b")).select("a", "b")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, component)``: the smallest node id of each node's component.

    ``nodes`` has column ``node``; ``edges`` has columns ``a`` and ``b``.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    both = both.checkpoint(eager=True)
    labels = nodes.select("node", F.col("node").alias("label")).distinct().checkpoint(eager=True)
    while True:
        jumped = _label_round(both, labels).checkpoint(eager=True)
        labels = jumped.select("node", "label")
        if jumped.where(F.col("label") != F.col("before")).limit(1).count() == 0:
            return labels.select("node", F.col("label").alias("component"))


def _label_round(both: DataFrame, labels: DataFrame) -> DataFrame:
    """``(node, label, before)`` after one round of offers and one pointer jump."""
    ends = both.join(labels.select(F.col("node").alias("b"), F.col("label").alias("offer")), "b").join(
        labels.select(F.col("node").alias("a"), F.col("label").alias("named")), "a"
    )
    offers = ends.select(F.explode(F.array("a", "named")).alias("node"), F.col("offer").alias("label"))
    own = labels.select("node", "label", F.col("label").alias("before"))
    lowest = (
        own.unionByName(offers, allowMissingColumns=True)
        .groupBy("node")
        .agg(F.min("label").alias("label"), F.min("before").alias("before"))
    )
    target = lowest.select(F.col("node").alias("label"), F.col("label").alias("next"))
    return lowest.join(target, "label", "left").select(
        "node", F.coalesce("next", "label").alias("label"), "before"
    )
