"""Connected components of a graph that is kept as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsewire.session import work_path


def saved(table: DataFrame, name: str) -> DataFrame:
    """``table`` as written to the shared work folder, which ends its lineage."""
    spark = table.sparkSession
    table.write.parquet(path := work_path(spark, name))
    return spark.read.schema(table.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``links`` (a, b): (node, component).

    Every round points each node, and the node that it pointed at, to the
    smallest label next to it, then follows pointers once more. The rounds
    grow with the logarithm of the longest path, not with a node's number of
    links. Repeated links and links of a node to itself change nothing.
    """
    both = saved(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    labels = saved(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), "labels")
    while True:
        near = both.join(labels, both["b"] == labels["node"]).select(F.col("a").alias("node"), "component")
        # What a node has learned also moves the node that it pointed at.
        best = near.groupBy("node").agg(F.min("component").alias("best"))
        hooked = labels.join(best, "node").select(F.col("component").alias("node"), F.least("best", "component").alias("component"))
        moved = (labels.unionByName(best.withColumnRenamed("best", "component")).unionByName(hooked)
                 .groupBy("node").agg(F.min("component").alias("component")))
        after = moved.select(F.col("node").alias("component"), F.col("component").alias("further"))
        jumped = saved(moved.join(after, "component").select("node", F.col("further").alias("component")), "labels")
        if not jumped.join(labels, "node").where(jumped["component"] < labels["component"]).limit(1).count():
            return jumped
        labels = jumped
