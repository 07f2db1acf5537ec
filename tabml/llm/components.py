"""Connected components of a distributed link table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabml.session import ensure_checkpoint_dir


def _hang_larger(links: DataFrame) -> DataFrame:
    """Every node hangs its larger neighbours on the smallest node it knows (itself included)."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _hang_smaller(links: DataFrame) -> DataFrame:
    """Every node hangs itself and its smaller neighbours on the smallest of them; links point from a down to b."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").where("b > least").select("b", "least")
    return moved.union(least).toDF("a", "b").distinct()


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component`` (the smallest reachable node) for every node that has a link to another.

    Links may repeat and point either way; loops and links with a null end say
    nothing. Each step is a checkpointed table, and hot nodes are only ever
    aggregated or joined, never gathered.
    """
    ensure_checkpoint_dir(links.sparkSession)
    ends = links.where(f"{a} != {b}").select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    known, stars = None, ends.checkpoint()
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == known or not state[0]:
            return stars.union(stars.select("b", "b").distinct()).toDF("node", "component")
        known, stars = state, _hang_smaller(_hang_larger(stars)).checkpoint()
