"""Connected components of a graph of links, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattsight.llm.tables import store


def connected_components(links: DataFrame) -> DataFrame:
    """Component of each linked node, from rows ``a``, ``b``: the smallest node that it is linked to.

    In each step a node takes the smallest label around it, then the label of that label, so that
    the number of steps grows with the logarithm of the longest chain. Returns ``node`` and ``component``.
    """
    both = store(links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    labels = store(both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("node"), F.min("b")).alias("component")), "labels")
    while True:
        around = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        nearer = labels.join(around, "node").select("node", "component", F.least("component", "near").alias("near"))
        ahead = labels.select(F.col("node").alias("near"), F.col("component").alias("further"))
        step = store(nearer.join(ahead, "near", "left").select(
            "node", F.least("near", "further").alias("component"), (F.least("near", "further") != F.col("component")).alias("changed")), "labels")
        changed = not step.where("changed").isEmpty()
        labels = step.select("node", "component")
        if not changed:
            return labels
