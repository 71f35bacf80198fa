"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termindex.sources.storage import new_run_dir, stage


def _large_star(links: DataFrame) -> DataFrame:
    """Attach every larger neighbour of a node to the smallest node around it."""
    both = links.union(links.select("low", "high")).toDF("node", "other")
    lowest = both.groupBy("node").agg(F.min("other").alias("lowest"))
    return (
        both.where("other > node")
        .join(lowest, "node")
        .select(F.col("other").alias("high"), F.least("node", "lowest").alias("low"))
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Attach a node and its smaller neighbours to the smallest of them."""
    lowest = links.groupBy("high").agg(F.min("low").alias("lowest"))
    moved = links.join(lowest, "high").where("low > lowest").select(F.col("low").alias("high"), F.col("lowest").alias("low"))
    return moved.union(lowest.select("high", F.col("lowest").alias("low"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Components of an undirected graph.

    ``links`` has two columns of ids; order, repeats, nulls and self-links do
    not matter. Returns ``(node, component)`` for every linked node, where
    ``component`` is the smallest id it reaches. Large-star and small-star
    steps alternate until nothing changes, which takes a number of rounds
    logarithmic in the longest chain; no component is gathered anywhere.
    Every round is written to the shared work folder.
    """
    spark = links.sparkSession
    folder = new_run_dir(spark, "components")
    a, b = (F.col(c) for c in links.columns[:2])
    links = links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()
    state = None
    for step in range(10_000):
        links = stage(links, f"{folder}/{step}")
        now = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("high", "low") % (1 << 31))).first())
        if now == state or not now[0]:
            break
        state, links = now, _small_star(_large_star(links))
    roots = links.select("low").distinct().select(F.col("low").alias("node"), F.col("low").alias("component"))
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots)
