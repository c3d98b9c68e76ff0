"""Connected components of links between rows that have a number or name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantflow.storage import saved


def components(links: DataFrame) -> DataFrame:
    """(node, component) for each end of ``links`` (a, b): the smallest node that it reaches.

    In every round a node takes the smallest label around it, hands it to all that share its old label, and follows
    labels one step on, so long chains shrink by half. All steps are joins and minima that Spark combines before it
    shuffles them; a node with very many links needs no task of its own.
    """
    both = saved(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("node"), F.min("b")).alias("component"))
    while True:
        labels = saved(labels, "labels")
        around = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("around"))
        near = labels.join(around, F.col("node") == F.col("a")).select("node", "component", F.least("component", "around").alias("new"))
        lowest = near.groupBy(F.col("component").alias("old")).agg(F.min("new").alias("lowest"))
        near = near.join(lowest, F.col("component") == F.col("old")).select("node", "component", "lowest")
        onward = labels.select(F.col("node").alias("at"), F.col("component").alias("further"))
        moved = saved(near.join(onward, F.col("lowest") == F.col("at")).select("node", "component", F.least("lowest", "further").alias("new")), "moved")
        labels = moved.select("node", F.col("new").alias("component"))
        if moved.where("new != component").isEmpty():
            return labels
