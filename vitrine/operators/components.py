"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.session import saved


def connected_components(links: DataFrame) -> DataFrame:
    """One row (node, component) per node of ``links`` (a, b); component is its smallest reachable node.

    Every round gives each node the smallest label among its neighbours and
    then the label of the node so named, which halves long chains. Labels only
    fall, so the rounds end by themselves. Each round is written to the shared
    folder. Links may repeat, be given in either or both directions, or join a
    node to itself; links with a NULL end are ignored.
    """
    ends = links.select("a", "b").where("a IS NOT NULL AND b IS NOT NULL")
    both = saved(ends.union(ends.select("b", "a")).distinct(), "component-links")
    labels = saved(both.groupBy("a").agg(F.least("a", F.min("b")).alias("label")), "component-labels")
    while True:
        near = (
            both.join(labels.withColumnRenamed("a", "b"), "b")
            .groupBy("a")
            .agg(F.min("label").alias("near_label"))
        )
        stepped = labels.join(near, "a").withColumn("step", F.least("label", "near_label"))
        named = labels.select(F.col("a").alias("step"), F.col("label").alias("hop"))
        labels = saved(
            stepped.join(named, "step").select(
                "a", F.least("step", "hop").alias("label"), (F.least("step", "hop") < F.col("label")).alias("fell")
            ),
            "component-labels",
        )
        if labels.where("fell").isEmpty():
            return labels.select(F.col("a").alias("node"), F.col("label").alias("component"))
        labels = labels.drop("fell")
