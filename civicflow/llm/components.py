"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.llm.blocks import remove, stored
from civicflow.session import cut_lineage


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node with a link.

    Every step gives a node the smallest label among its neighbours and then
    the label of that label, so long chains shorten by half.  Labels are
    stored each step; neither links nor labels reach the driver.  They are read
    back from tables because a checkpoint passes on what the planner knows of
    its columns, which doubles with every step.  Each table goes when the next
    one is there.
    """
    both = stored(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))), "links")
    labels = stored(both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("label")), "labels")
    moved = True
    while moved:
        near = (both.join(labels.withColumnRenamed("a", "b"), "b")
                .groupBy("a").agg(F.min("label").alias("near")))
        closer = labels.join(near, "a").select("a", "label", F.least("label", "near").alias("new"))
        target = labels.select(F.col("a").alias("new"), F.col("label").alias("jump"))
        stepped = stored(closer.join(target, "new", "left").select(
            "a", F.least("new", F.coalesce("jump", "new")).alias("label"), F.col("label").alias("before")), "labels")
        moved = not stepped.where(F.col("label") < F.col("before")).isEmpty()
        remove(labels)
        labels = stepped
    found = cut_lineage(labels.select(F.col("a").alias("node"), F.col("label").alias("component")))
    remove(both, labels)
    return found
