"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from reelstats.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links(a, b)`` with the smallest node of its component.

    Each round gives a node the smallest label among its neighbours, then the
    label of that label, so the number of rounds stays small on long chains.
    Every round starts from a written table; joins read such tables directly,
    which lets adaptive execution split the rows of a node with many links.
    Returns ``node, label``; an empty table gives an empty result.
    """
    links = stored(links.union(links.select("b", "a")).distinct(), "links")
    labels = stored(links.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("label")),
                    "labels")
    while True:
        least = (links.join(labels, F.col("b") == F.col("node"))
                 .groupBy(F.col("a").alias("node")).agg(F.min("label").alias("offered")))
        offered = stored(labels.join(least, "node")
                         .select("node", F.least("label", "offered").alias("label"),
                                 (F.col("offered") < F.col("label")).alias("moved")), "labels")
        jump = offered.select(F.col("node").alias("label"), F.col("label").alias("further"))
        labels = stored(offered.join(jump, "label").select("node", F.col("further").alias("label")),
                        "labels")
        if offered.filter("moved").isEmpty():
            return labels
