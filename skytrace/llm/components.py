"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrace.llm.rows import stored


def _both_ways(links: DataFrame) -> DataFrame:
    return links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """Link the neighbours of each node to its smallest neighbour (or to itself).

    With ``larger``, each node moves its larger neighbours; otherwise its
    smaller ones and itself.
    """
    near = _both_ways(links) if larger else links.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    )
    lowest = near.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    moved = near.join(lowest, "a")
    if larger:
        moved = moved.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("low").alias("b")).unionAll(
            lowest.select("a", F.col("low").alias("b"))
        )
    return moved.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``label``, the smallest node it is connected with, for each linked node.

    ``links`` has whole numbers ``a`` and ``b`` without nulls; a link of a node
    with itself counts for nothing.  Links are redrawn as stars around ever
    smaller nodes until nothing changes, in few rounds even for long chains.
    Each round is written to the shared work folder, and only a count and a sum
    reach the driver.
    """
    links = stored(links.where("a <> b").select("a", "b").distinct())
    before = None
    while True:
        links = stored(_stars(_stars(links, True), False))
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("label")).unionAll(
                links.select(F.col("b").alias("node"), F.col("b").alias("label")).distinct()
            )
        before = state
