"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydroframe.session import cut_lineage


def _to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest of them and the node itself.

    With ``larger_only`` the neighbours above the node are moved, otherwise the
    node and its neighbours below it.  The smallest is found before it is joined
    back, so that a node with very many links is pre-aggregated and its rows can
    be split over tasks.
    """
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    if not larger_only:
        both = both.where("b < a")
    least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    moved = both.where("b > a") if larger_only else both.unionByName(
        both.groupBy("a").agg(F.min("b").alias("b")).select("a", F.col("a").alias("b")))
    return (moved.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .where("a <> b").distinct())


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node, as ``node`` and ``component``.

    ``links`` has two integer columns ``a`` and ``b``.  Two moves alternate until
    nothing changes: every larger neighbour, then every smaller one, is linked to
    the smallest node in sight.  The rounds grow with the logarithm of the
    longest path, and each ends in a checkpoint, so no round is done twice when
    an executor is lost.
    """
    links = cut_lineage(links.select("a", "b").where("a <> b"))
    before = None
    while True:
        links = cut_lineage(_to_smallest(_to_smallest(links, larger_only=True), larger_only=False))
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("b").alias("node")).distinct()
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(roots.withColumn("component", F.col("node"))))
