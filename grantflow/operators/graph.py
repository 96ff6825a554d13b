"""Connected components over a membership relation.

Members (organisations) that share a group (project) are linked. Instead of
materialising member pairs, which grows with the square of a group's size,
labels propagate over the bipartite member-group graph: each group takes the
least label of its members, then each member the least label of its groups.
Both steps are partially aggregated before their shuffle, so a huge group
costs one row per task. A label is itself a member of the same component, so
each round also lets a member take its label's label (pointer jumping), which
shortens long chains much faster than propagation alone. Lineage is cut with
reliable checkpoints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantflow.session import checkpoint_root


def connected_components(memberships: DataFrame, member: str, group: str) -> DataFrame:
    """One row per member with ``component`` (least member reachable) and ``component_size``.

    ``memberships`` holds (member, group) rows; NULL members are ignored, NULL
    groups link nobody. Iterates until no label changes.
    """
    spark = memberships.sparkSession
    checkpoint_root(spark)
    edges = (memberships.where(F.col(member).isNotNull())
             .select(F.col(member).alias("m"), F.col(group).alias("g")).distinct())
    linked = edges.where(F.col("g").isNotNull())
    labels = edges.select("m").distinct().withColumn("label", F.col("m")).checkpoint()
    changed = 1
    while changed:
        group_label = (linked.join(labels, "m").groupBy("g").agg(F.min("label").alias("glabel")))
        proposed = (linked.join(group_label, "g").groupBy("m").agg(F.min("glabel").alias("proposed")))
        stepped = (labels.join(proposed, "m", "left")
                   .select("m", F.col("label").alias("old"),
                           F.least("label", F.coalesce("proposed", "label")).alias("label")))
        hops = stepped.select(F.col("m").alias("_hop_m"), F.col("label").alias("_hop_label"))
        updated = (stepped.join(hops, stepped["label"] == hops["_hop_m"], "left")
                   .select("m", F.least("label", F.coalesce("_hop_label", "label")).alias("label"), "old")
                   .withColumn("changed", F.col("label") < F.col("old")).drop("old"))
        updated = updated.checkpoint()
        changed = updated.where("changed").limit(1).count()
        labels = updated.select("m", "label")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return (labels.join(sizes, "label")
            .select(F.col("m").alias(member), F.col("label").alias("component"), "component_size"))
