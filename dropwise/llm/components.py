"""Connected components of a graph whose links are a frame."""
from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropwise.llm.frames import stored


def _star(links: DataFrame) -> DataFrame:
    """Tie every node's neighbours to the smallest node near it: first the larger neighbours,
    then the smaller ones. ``links`` holds (a, b) with a > b, and so does the result."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    upper = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    least = upper.groupBy("a").agg(F.min("b").alias("low"))
    lower = upper.join(least, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return lower.union(least).distinct()


def components(links: DataFrame) -> DataFrame:
    """The component of every linked node: node, component (its smallest node).

    ``links`` has two long columns; order, repeats and links to oneself don't matter. Each round
    is written to shared storage, and the rounds end when every component is a star around its
    smallest node, after about the logarithm of the longest path."""
    first, second = links.columns
    links = stored(links.where(F.col(first) != F.col(second))
                   .select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b")).distinct())
    state = None
    while True:
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.hash("a", "b").cast("long"))).first()
        if now == state or not now[0]:
            break
        state, links = now, stored(_star(links))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
