"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlens.session import new_run_dir


def _written(links: DataFrame) -> tuple[DataFrame, tuple]:
    """The links as a written table, and a summary that changes when they do."""
    path = new_run_dir(links.sparkSession, "links")
    links.distinct().write.parquet(path)
    links = links.sparkSession.read.parquet(path)
    code = F.xxhash64("a", "b").cast("decimal(38,0)")
    return links, tuple(links.agg(F.count("*"), F.sum(code)).first())


def _with_smallest(pairs: DataFrame) -> DataFrame:
    """Each pair with `low`, the smallest of its `a` and all that stand beside that `a`."""
    return pairs.join(pairs.groupBy("a").agg(F.least("a", F.min("b")).alias("low")), "a")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); component is the smallest node reachable.

    Large-star and small-star steps alternate until nothing changes, which takes
    a number of rounds that grows with the logarithm of the longest path. Each
    round is written to the session's work folder, so a lost executor costs one
    round. Links with a null end and links of a node to itself are ignored. No
    links give an empty table.
    """
    links, summary = _written(links.where("a <> b").select("a", "b"))
    while True:
        both = links.union(links.select("b", "a"))
        large = _with_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b")
        stars = _with_smallest(down)
        small = stars.select(F.col("b").alias("a"), F.col("low").alias("b")).union(stars.select("a", "low"))
        links, now = _written(small.where("a <> b"))
        if now == summary:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct()
            )
        summary = now
