"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from resaleflow.llm.frames import keep_written


def _towards_smallest(links: DataFrame, upwards: bool) -> DataFrame:
    """Ties the neighbours of each node to its smallest neighbour: larger ones, or the others and itself."""
    pairs = links if not upwards else links.union(links.select("low", "high"))
    least = pairs.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("least"))
    moved = pairs.join(least, "high")
    if upwards:
        moved = moved.where("low > high").select(F.col("low").alias("high"), F.col("least").alias("low"))
    else:
        own = least.select("high", F.col("least").alias("low"))
        moved = moved.select(F.col("low").alias("high"), F.col("least").alias("low")).union(own)
    return moved.where("high <> low").distinct()


def components(links: DataFrame) -> DataFrame:
    """For each node of `links` (two long columns) that isn't the smallest of its component: node, root.

    Alternating large-star and small-star steps: every step works on links alone, so that a node
    with very many neighbours costs no more than its links, and their number of rounds grows with
    the logarithm of the longest path.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high <> low").distinct()
    state, links = None, keep_written(links, "components")
    while True:
        links = keep_written(_towards_smallest(_towards_smallest(links, True), False), "components")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("high").alias("node"), F.col("low").alias("root"))
        state = now
