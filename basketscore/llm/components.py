"""Connected components of a large graph, labelled with their smallest node."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketscore.llm.tables import stored


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Hangs the neighbours of every node below the smallest node next to it.

    With ``larger`` only larger neighbours move, else only smaller ones and the node.
    """
    down = edges.select(F.col("high").alias("node"), F.col("low").alias("next"))
    both = down.union(edges.select(F.col("low").alias("node"), F.col("high").alias("next"))) if larger else down
    least = both.groupBy("node").agg(F.least("node", F.min("next")).alias("root"))
    moved = both.join(least, "node")
    if larger:
        moved = moved.where(F.col("next") > F.col("node")).select(F.col("root").alias("low"), F.col("next").alias("high"))
    else:
        moved = moved.select(F.col("root").alias("low"), F.col("next").alias("high")).union(
            least.select(F.col("root").alias("low"), F.col("node").alias("high"))
        )
    return moved.where("low < high").distinct()


def components(edges: DataFrame) -> DataFrame:
    """The columns ``node`` and ``root`` for every node of the edges ``low`` < ``high``.

    Alternates large-star and small-star steps until the edges stop changing: they then
    are one star around the smallest node of each component. Every step groups with
    partial aggregates and stores its edges, so neither a node with very many neighbours
    nor a lost executor holds it up. The number of steps grows with the logarithm of the
    graph's size.
    """
    seen = None
    edges = stored(edges.select("low", "high").distinct(), "links")
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("low", "high"))).first()
        if now == seen or now[0] == 0:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("root")).union(
                edges.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct()
            )
        seen = now
        edges = stored(_star(_star(edges, larger=True), larger=False), "links")
