"""Connected components of an undirected graph held as a table of links.

Links are rewritten until every one points from a node to the smallest node
of its component. A round has two steps, each one aggregation and one join:

* large star: every node sends its larger neighbours to the smallest node it knows;
* small star: every node sends itself and its smaller neighbours there.

Both keep the components unchanged and shorten paths geometrically, so a
chain of a million links settles in a few dozen rounds. Each round is
checkpointed, which keeps plans short and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _hooked(links: DataFrame) -> DataFrame:
    """Each node's neighbours ``dst`` and the node itself, all linked to the smallest of them."""
    lowest = links.groupBy("src").agg(F.min("dst").alias("low")).withColumn("low", F.least("src", "low"))
    moved = links.join(lowest, "src").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
    return moved.unionByName(lowest.select("src", F.col("low").alias("dst")))


def connected_components(links: DataFrame) -> DataFrame:
    """Map every node of ``links`` (columns ``src``, ``dst`` of one ordered type) to its component.

    Returns (node, component), where component is the smallest node reachable,
    itself included. Links with a null end are ignored; a node linked only to
    itself is its own component.
    """
    links = links.select("src", "dst").where("src IS NOT NULL AND dst IS NOT NULL").checkpoint()
    alone = links.where("src = dst").select(F.col("src").alias("node")).distinct()
    stars = links.where("src <> dst").select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct()
    while True:
        both = stars.unionByName(stars.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        low = both.groupBy("src").agg(F.min("dst").alias("low")).withColumn("low", F.least("src", "low"))
        large = both.where("dst > src").join(low, "src").select(
            F.col("dst").alias("src"), F.col("low").alias("dst")).distinct()
        stars = _hooked(large).where("src <> dst").distinct().checkpoint()
        # Settled when every node points to one node only, and none of those points further down.
        torn = stars.groupBy("src").agg(F.min("dst").alias("low"), F.max("dst").alias("high")).where("low < high")
        if torn.isEmpty() and stars.join(stars.select(F.col("dst").alias("src")), "src", "left_semi").isEmpty():
            break
    labelled = stars.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    roots = stars.select(F.col("dst").alias("node")).unionByName(alone).distinct()
    return labelled.unionByName(roots.join(labelled, "node", "left_anti").select("node", F.col("node").alias("component")))
