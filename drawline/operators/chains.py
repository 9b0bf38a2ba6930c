"""Reversal chains: which original activity each reversal resolves to, and which activities are still in effect.

A link goes from an activity with ``cancels_activity_id`` to that activity when it exists. Links form a forest
(each activity has at most one outgoing link) with possible cycles.

* Roots and depths use pointer jumping: every round replaces each activity's pointer by its pointer's pointer, so
  a chain of length d resolves in about log2(d) joins. Activities still unresolved after enough rounds to cover
  every possible path lie on a cycle or lead into one. By then their pointers have reached the cycles and cover them,
  which tells the two apart: those on a cycle are left out, the others have no root.
* "In effect" is evaluated from the leaves up: an activity is in effect iff none of the activities that link to it
  is in effect. Each round resolves the activities whose cancellers are all resolved (or one of which is in effect).

Both loops carry only unresolved activities from round to round. Each round's outcome is written once to the shared
checkpoint folder, and only single counts come to the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drawline.session import cut_lineage


def chain_links(activities: DataFrame) -> DataFrame:
    """Links (activity_id -> parent_id) to existing activities."""
    ids = activities.select(F.col("activity_id").alias("parent_id"))
    return (
        activities.where(F.col("cancels_activity_id").isNotNull())
        .select("activity_id", F.col("cancels_activity_id").alias("parent_id"))
        .join(ids, "parent_id", "left_semi")
    )


def cancellation_chains(activities: DataFrame) -> DataFrame:
    """Per activity with a link or linked to: its root, the number of links to it, and whether it is in effect.

    Root and depth are null if the links lead into a cycle. Activities on a cycle are left out.
    """
    spark = activities.sparkSession
    links = cut_lineage(chain_links(activities), spark, "chain-links")
    nodes = links.select("activity_id").union(links.select(F.col("parent_id").alias("activity_id"))).distinct()
    # A path without a cycle has fewer links than there are activities; doubling covers it in as many rounds.
    max_rounds = max(1, math.ceil(math.log2(max(nodes.count(), 2)))) + 1

    zero, one = (F.lit(n).cast("long") for n in (0, 1))
    roots = nodes.join(links, "activity_id", "left_anti").select("activity_id", F.col("activity_id").alias("root"), zero.alias("depth"))
    resolved = cut_lineage(roots, spark, "chain-roots")
    pending = links.select("activity_id", F.col("parent_id").alias("ptr"), one.alias("dist"))
    for _ in range(max_rounds):
        # Distances on a cycle double in every round, so they need 64 bits.
        target = resolved.select(F.col("activity_id").alias("ptr"), "root", F.col("depth").alias("_d"))
        hit = pending.join(target, "ptr", "inner").select("activity_id", "root", (F.col("dist") + F.col("_d")).alias("depth"))
        hop = pending.select(F.col("activity_id").alias("ptr"), F.col("ptr").alias("_next"), F.col("dist").alias("_d"))
        jumped = pending.join(target, "ptr", "left_anti").join(hop, "ptr", "inner").select(
            "activity_id", F.col("_next").alias("ptr"), (F.col("dist") + F.col("_d")).alias("dist")
        )
        resolved = resolved.unionByName(cut_lineage(hit, spark, "chain-roots"))
        pending = cut_lineage(jumped, spark, "chain-pending")
        if pending.isEmpty():
            break

    lost = pending.join(pending.select(F.col("ptr").alias("activity_id")).distinct(), "activity_id", "left_anti")
    resolved = resolved.unionByName(lost.select("activity_id", F.lit(None).alias("root"), F.lit(None).alias("depth")))
    return resolved.join(in_effect(resolved.select("activity_id"), links), "activity_id", "inner").select(
        "activity_id", F.col("root").alias("root_activity_id"), F.col("depth").cast("int").alias("depth"), "in_effect"
    )


def in_effect(members: DataFrame, links: DataFrame) -> DataFrame:
    """Per member activity: true iff no member activity linking to it is in effect (leaves are in effect).

    ``members`` must be free of cycles; a round that resolves nothing while some are left is an error.
    """
    spark = members.sparkSession
    edges = links.join(members, "activity_id", "left_semi").select(
        F.col("activity_id").alias("child"), F.col("parent_id").alias("activity_id")
    )
    waiting = cut_lineage(edges.groupBy("activity_id").agg(F.count("*").alias("open")), spark, "chain-waiting")
    new = members.join(waiting, "activity_id", "left_anti").select("activity_id", F.lit(True).alias("in_effect"))
    done = new = cut_lineage(new, spark, "chain-effect")
    while not waiting.isEmpty():
        if new.isEmpty():
            raise RuntimeError("activities that cancel each other in a cycle have no state")
        told = edges.join(new.withColumnRenamed("activity_id", "child"), "child").groupBy("activity_id").agg(
            F.count("*").alias("told"), F.bool_or("in_effect").alias("cancelled")
        )
        state = waiting.join(told, "activity_id", "left")
        outcome = F.when(F.col("cancelled"), F.lit(False)).when(F.col("open") == F.col("told"), F.lit(True))
        state = cut_lineage(state.select("activity_id", "open", "told", outcome.alias("in_effect")), spark, "chain-effect")
        new = state.where("in_effect is not null").select("activity_id", "in_effect")
        waiting = state.where("in_effect is null").select("activity_id", (F.col("open") - F.coalesce("told", F.lit(0))).alias("open"))
        done = done.unionByName(new)
    return done
