"""Connected groups of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.session import Workspace, materialize


def connected_groups(links: DataFrame) -> DataFrame:
    """``(doc_id, group_id)`` for each end of the links ``(a, b)``; the group is its smallest id.

    Each turn points every node at its smallest neighbour, follows the pointers to their
    ends and contracts the links.  Only nodes smaller than all their neighbours are left
    for the next turn, at most half of them, so the number of turns grows with the
    logarithm of the number of nodes.  The links are read several times, so store them first.
    """
    with Workspace(links.sparkSession, "groups") as work:
        links, labels = links.select("a", "b").where("a <> b"), None
        while labels is None or not links.isEmpty():
            ends = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
            parents = _pointer_ends(work.store(ends.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("parent")), "parents"), work)
            above = lambda name, parents=parents: parents.select(F.col("a").alias(name), F.col("parent").alias(f"{name}_parent"))
            if labels is None:
                labels = parents.select(F.col("a").alias("doc_id"), F.col("parent").alias("group_id"))
            else:
                labels = work.store(labels.join(above("group_id"), "group_id", "left").select(
                    "doc_id", F.coalesce("group_id_parent", "group_id").alias("group_id")), "labels")
            links = work.store(links.join(above("a"), "a").join(above("b"), "b").select(
                F.col("a_parent").alias("a"), F.col("b_parent").alias("b")).where("a <> b"), "links")
        return materialize(labels, work.spark, "groups")


def _pointer_ends(parents: DataFrame, work: Workspace) -> DataFrame:
    """Replace each parent by its own parent until none has another one."""
    while True:
        up = parents.select(F.col("a").alias("parent"), F.col("parent").alias("next"))
        jumped = work.store(parents.join(up, "parent").select("a", "parent", "next"), "parents")
        parents = jumped.select("a", F.col("next").alias("parent"))
        if jumped.where("parent <> next").isEmpty():
            return parents
