"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridwise.session import new_job_dir, shuffled


def component_labels(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every node of ``links`` (a, b).

    Returns ``node`` and ``component``.  Every node points to a smaller one of its
    component.  In each round it and the node it points to take the smallest pointer
    found next to it, then pointers skip a step (FastSV; Zhang, Azad and Hu, 2020), so
    the rounds grow with the logarithm of the longest chain.  Each round is written as a
    table and never leaves the cluster.
    """
    spark = links.sparkSession
    base = new_job_dir(spark, "components")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{base}/{name}")
        return spark.read.parquet(f"{base}/{name}")

    def with_skip(labels: DataFrame) -> DataFrame:
        """Add ``skip``, the node that a node's pointer points to."""
        return labels.join(shuffled(labels.select(F.col("node").alias("to"), F.col("to").alias("skip"))), "to").select("node", "to", "skip")

    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    first = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("to")).select("node", F.least("node", "to").alias("to"))
    labels, number = stored(with_skip(first), "0"), 0
    while True:
        near = both.join(shuffled(labels.select(F.col("node").alias("b"), "skip")), "b").groupBy(F.col("a").alias("node")).agg(F.min("skip").alias("near"))
        seen = labels.join(shuffled(near), "node")
        pointed = seen.groupBy(F.col("to").alias("node")).agg(F.min("near").alias("hook"))
        moved = seen.join(shuffled(pointed), "node", "left").select("node", F.least("to", "skip", "near", "hook").alias("to"), F.col("skip").alias("before"))
        number += 1
        moved = stored(moved, f"{number}-moved")
        labels = stored(with_skip(moved.select("node", "to")), str(number))
        if labels.join(shuffled(moved), "node").where("skip != before").isEmpty():
            return labels.select("node", F.col("skip").alias("component"))
