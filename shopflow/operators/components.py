"""Connected components of a graph given as links, without leaving the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.session import reliable_checkpoint


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of ``links(a, b)``.

    Every pass points each node at the smallest node that it or a neighbour
    points at, and then at what that one points at, so the number of passes
    grows with the logarithm of the longest path. Minima are taken before the
    shuffle, so a node with very many links costs no task more than others.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    both = reliable_checkpoint(both)
    labels = reliable_checkpoint(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")))
    while True:
        near = both.join(labels.select(F.col("node").alias("b"), "component"), "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        lower = labels.join(near, "node").select("node", F.col("component").alias("was"), F.least("component", "near").alias("component"))
        further = labels.select(F.col("node").alias("component"), F.col("component").alias("beyond"))
        found = lower.join(further, "component", "left").select("node", "was", F.least("component", F.coalesce("beyond", "component")).alias("component"))
        found = reliable_checkpoint(found)
        if found.filter("component != was").isEmpty():
            return found.select("node", "component")
        labels = found.select("node", "component")
