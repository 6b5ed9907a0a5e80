"""Connected components of a graph given as a table of links, in rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..session import materialize


def _smallest(links: DataFrame) -> DataFrame:
    """Rows (a, b) with the smallest node ``m`` among ``a`` and all its ``b``; pre-aggregated, so hubs are no burden."""
    return links.join(links.groupBy("a").agg(F.min("b").alias("m")), "a").withColumn("m", F.least("a", "m"))


def components(links: DataFrame, rounds: int = 60) -> DataFrame:
    """Map every linked node to the smallest node of its component.

    ``links`` has columns a and b of any ordered type; direction, repeats, self-links and nulls do not matter.
    Returns (node, root), one row per node that has a link to another node.

    Each round hangs the larger neighbours of a node, then the smaller ones, under its smallest neighbour.  Stars
    remain when nothing changes any more.  Every round is written to the checkpoint folder.
    """
    links = materialize(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct(), "links")
    before = None
    for _ in range(rounds):
        both = links.select("a", "b").union(links.select("b", "a"))
        large = _smallest(both.toDF("a", "b")).filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.filter("a != b").distinct()
        small = _smallest(large)
        links = materialize(small.select(F.col("b").alias("a"), F.col("m").alias("b"))
                            .union(small.select("a", F.col("m").alias("b"))).filter("a != b").distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.toDF("node", "root")
        before = now
    raise RuntimeError(f"components did not settle in {rounds} rounds")
