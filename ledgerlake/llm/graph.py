"""Connected components of a distributed set of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest reachable ``node`` for every node of ``links`` (``a``, ``b``), as ``component``.

    Every node takes the smallest label among its neighbours and then its
    label's own label, which shortens long chains by half each time. It ends
    when no label changes; each step is kept in the shared folder.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct(), "links")
    labels = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("component"))
                    .select(F.col("a").alias("node"), "component"), "labels")
    while True:
        near = (both.join(labels.withColumnRenamed("node", "b"), "b").groupBy("a").agg(F.min("component").alias("near"))
                .withColumnRenamed("a", "node"))
        own = labels.join(near, "node").select("node", F.col("component").alias("old"),
                                               F.least("component", "near").alias("hop"))
        onward = labels.select(F.col("node").alias("hop"), F.col("component").alias("next"))
        step = stored(own.join(onward, "hop").select("node", "old", F.least("hop", "next").alias("component")), "labels")
        labels = step.select("node", "component")
        if step.where("component <> old").isEmpty():
            return labels
