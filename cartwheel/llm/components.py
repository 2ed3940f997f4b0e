"""Connected components of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.session import reliable_checkpoint


def components(links: DataFrame) -> DataFrame:
    """(node, root): every node of ``links`` (a, b) with its component's smallest node.

    Each round every node joins its neighbour of least priority, under a
    random order of its own, and links between joined nodes close. That takes
    away a constant share of the nodes a round, whatever the shape, so the
    number of rounds grows with the logarithm of the largest component.
    """
    open_links = reliable_checkpoint(links.select("a", "b").filter("a != b").distinct())
    nodes = open_links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    joined = nodes.select("node", F.col("node").alias("at"))
    turn = 0
    while not open_links.isEmpty():
        turn += 1
        both = open_links.union(open_links.select("b", "a"))
        priority = F.struct(F.xxhash64(F.lit(turn), "b"), F.col("b"))
        own = F.struct(F.xxhash64(F.lit(turn), "a"), F.col("a").alias("b"))
        steps = both.groupBy("a").agg(F.min(priority).alias("best"))
        steps = reliable_checkpoint(steps.select(F.col("a").alias("at"), F.least("best", own).getField("b").alias("to")))
        joined = reliable_checkpoint(
            joined.join(steps, "at", "left").select("node", F.coalesce("to", "at").alias("at"))
        )
        moved = open_links.join(steps.toDF("a", "to_a"), "a").join(steps.toDF("b", "to_b"), "b")
        open_links = reliable_checkpoint(
            moved.filter("to_a != to_b")
            .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b"))
            .distinct()
        )
    smallest = joined.groupBy("at").agg(F.min("node").alias("root"))
    return joined.join(smallest, "at").select("node", "root")
