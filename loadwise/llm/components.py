"""Connected components of a link table, by joins and grouped minima only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwise.llm.shared import stage


def _stars(links: DataFrame, upwards: bool) -> DataFrame:
    """Hang the neighbours of each node on the smallest of them: the larger ones, or the others and itself."""
    around = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if upwards else links
    lowest = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    hung = around.join(lowest, "a")
    moved = hung.filter(F.col("b") > F.col("a")) if upwards else hung.filter(F.col("b") != F.col("low"))
    moved = moved.select(F.col("b").alias("a"), F.col("low").alias("b"))
    if not upwards:
        moved = moved.unionByName(lowest.select("a", F.col("low").alias("b")))
    return moved.filter(F.col("a") != F.col("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node with a link in (a, b); a component is named by its smallest node.

    Each round points the larger neighbours of every node at its smallest neighbour and then merges the
    lower ones, which keeps the components and ends in one star for each. The links are staged after
    every round, so a lost executor costs one round at most.
    """
    larger = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    links = stage(links.filter("a != b").select(*larger).distinct(), "links")
    mark = None
    while True:
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == mark or not now[0]:
            break
        mark = now
        links = stage(_stars(_stars(links, upwards=True), upwards=False), "links")
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
