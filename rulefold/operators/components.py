"""Connected components of a bipartite graph, as DataFrame iterations.

Nodes (items) link through shared groups (bodies). Every node starts with its
own id as label; each round takes, per group, the least label of its nodes,
gives every node the least label of its groups, and then lets every node jump
to its label's label (pointer jumping), which halves path lengths so the
number of rounds grows with the logarithm of the component diameter, not the
diameter itself. All steps are aggregations or equi-joins; a group used by
very many nodes is a hot key of a min-aggregation, which Spark combines
map-side. Each round is checkpointed, so the plan never grows with the number
of rounds and a lost executor recomputes at most one round.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulefold.session import shared_root, shuffled

# graphs of up to this many links stay in one partition, where joining them takes no shuffle
SMALL = 100_000


def connected_components(edges: DataFrame, scope: Sequence[str], node: str, group: str) -> DataFrame:
    """(scope..., node, label): label is the least node id of the node's component within its scope.

    ``edges`` holds one row per (scope, node, group) link; components never
    cross scopes. Labels only ever fall, so the rounds end by themselves.
    """
    scope = list(scope)
    shared_root(edges.sparkSession)
    links = edges.select(*scope, node, group).distinct().checkpoint()
    if links.count() <= SMALL:
        links = links.coalesce(1).checkpoint()
    labels = links.select(*scope, node).distinct().withColumn("label", F.col(node)).checkpoint()
    while True:
        group_min = (links.join(shuffled(labels), [*scope, node])
                     .groupBy(*scope, group).agg(F.min("label").alias("_gmin")))
        node_min = (links.join(shuffled(group_min), [*scope, group])
                    .groupBy(*scope, node).agg(F.min("_gmin").alias("_nmin")))
        stepped = labels.join(shuffled(node_min), [*scope, node], "left").select(
            *scope, node, F.col("label").alias("_old"), F.least("label", "_nmin").alias("label"))
        parent = stepped.select(*[F.col(c).alias("_p_" + c) for c in scope],
                                F.col(node).alias("_parent"), F.col("label").alias("_plabel"))
        on = [stepped[c] == parent["_p_" + c] for c in scope] + [stepped["label"] == parent["_parent"]]
        jumped = (stepped.join(shuffled(parent), on, "left")
                  .select(*[stepped[c] for c in scope], stepped[node], stepped["_old"],
                          F.least(stepped["label"], parent["_plabel"]).alias("label"))
                  .checkpoint())
        # the previous label rides along, so the check reads the checkpoint without a join
        settled = jumped.where(F.col("label") != F.col("_old")).isEmpty()
        labels = jumped.drop("_old")
        if settled:
            return labels
