"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import written


def _large_star(links: DataFrame) -> DataFrame:
    """Tie each node's larger neighbours to the smallest node around it."""
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    # Written, so that the join shuffles afresh and Spark can split the task of a node with very many neighbours.
    least = written(both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("_least")), "smallest-neighbours")
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("_least").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Tie each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("_least"))
    moved = links.join(least, "a").where("b > _least").select(F.col("b").alias("a"), F.col("_least").alias("b"))
    return moved.unionByName(least.select("a", F.col("_least").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node but the roots.

    ``links`` has two columns of one comparable type, ``a`` and ``b``, and no
    nulls; direction, repeats and loops do not matter.  Rounds of
    two grouping steps rewire the links until every node is tied to its root.
    Each round is written to shared storage, so neither the plan nor the loss
    of an executor grows with the number of rounds.  Nothing but a count and a
    checksum reaches the driver.
    """
    links = written(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    state = None
    while True:
        found = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state or not found[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = found
        links = written(_small_star(_large_star(links)), "links")
