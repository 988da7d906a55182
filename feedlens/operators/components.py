"""Connected components of a table of links, without gathering them anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.sources.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a, b); component is its smallest node.

    Each round points every node to its smallest neighbour, follows the pointers
    to their ends and contracts the links onto those. At least half of the nodes
    that still have links vanish, so the rounds grow with the logarithm of the
    longest chain. Repeated links and links of a node to itself do no harm.
    """
    links = stored(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    labels = stored(links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
                    .withColumn("component", F.col("node")), "labels")
    links = links.where("a < b")
    while not links.isEmpty():
        both = links.union(links.select("b", "a")).toDF("node", "next")
        pointers = stored(both.groupBy("node").agg(F.min("next").alias("next"))
                          .select("node", F.least("node", "next").alias("next")), "pointers")
        while True:
            ahead = pointers.toDF("next", "beyond")
            moved = stored(pointers.join(ahead, "next").select("node", F.col("beyond").alias("next"),
                                                               (F.col("beyond") != F.col("next")).alias("moved")),
                           "pointers")
            pointers = moved.select("node", "next")
            if moved.where("moved").isEmpty():
                break
        to = pointers.toDF("component", "root")
        labels = stored(labels.join(to, "component", "left")
                        .select("node", F.coalesce("root", "component").alias("component")), "labels")
        links = stored(links.join(pointers.toDF("a", "from_a"), "a").join(pointers.toDF("b", "from_b"), "b")
                       .select(F.least("from_a", "from_b").alias("a"), F.greatest("from_a", "from_b").alias("b"))
                       .where("a < b").distinct(), "links")
    return labels
