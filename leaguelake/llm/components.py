"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """node, component (the smallest node that can be reached) for all nodes of `links` (a, b).

    Every round each node takes the smallest label around it, then the label of its label, so
    chains of any length close in about log2 of their length. Labels are written each round."""
    both = materialize(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct(), reliable=True)
    labels = materialize(both.groupBy("a").agg(F.min("b").alias("near")).select(F.col("a").alias("node"), F.least("a", "near").alias("component")), reliable=True)
    while True:
        offered = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("offer"))
        lower = labels.join(offered, F.col("node") == F.col("a")).select("node", F.col("component").alias("was"), F.least("component", "offer").alias("component"))
        above = labels.select(F.col("node").alias("component"), F.col("component").alias("next"))
        new = lower.join(above, "component").select("node", "was", F.least("component", "next").alias("component"))
        new = materialize(new, reliable=True)
        labels = new.select("node", "component")
        if new.where("was <> component").isEmpty():
            return labels
