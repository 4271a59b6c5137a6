"""Connected components of a graph given as pairs, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tatami.llm.common import saved


# Pairs are two numbers each, so a task can hold many.
TASK_PAIRS = 100_000


def connected(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges(a, b)``; root is the component's smallest node.

    Each round hangs every node's larger neighbours, then its smaller ones, on the smallest
    node it knows. Paths shorten by a constant factor a round, and no step gathers the
    neighbours of a node in one row: each takes a minimum, which Spark combines before it
    shuffles, and joins it back. Self-pairs keep lone nodes. Null nodes are left out.

    A round has as many tasks and files as its pairs need, whatever the number of shuffle
    partitions: few pairs take one of each and no shuffle.
    """
    links = edges.where("a IS NOT NULL AND b IS NOT NULL").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    )
    links = saved(links, "links")
    before = _summary(links)
    while True:
        tasks = 1 + before["pairs"] // TASK_PAIRS
        back = F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
        both = links.coalesce(tasks).select(F.inline(F.array(F.struct("a", "b"), back)))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.where("b >= a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        joined = large.join(low, "a")
        own, other = (F.struct(F.col(node).alias("a"), F.col("low").alias("b")) for node in ("a", "b"))
        small = joined.select(F.inline(F.array(own, other)))
        links = saved(small.distinct().coalesce(tasks), "links")
        # A star forest maps onto itself: the same pairs, counted and summed, twice in a row.
        now = _summary(links)
        if now == before:
            return links.coalesce(tasks).groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
        before = now


def _summary(links: DataFrame) -> Row:
    return links.agg(F.count("*").alias("pairs"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("sum")).first()
