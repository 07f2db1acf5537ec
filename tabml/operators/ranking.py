"""Ranking any number of rows without a task that holds all of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabml.session import ensure_checkpoint_dir


def ranked(df: DataFrame, group: str, order: list[Column], rank: str = "idx") -> DataFrame:
    """``df`` with the place of each row in its group, from 0, in the given order.

    Rows are sorted across partitions by ranges, each partition numbers its own,
    and the rows of earlier partitions are added. The numbered rows are stored
    once, since another run could cut the ranges elsewhere.
    """
    ensure_checkpoint_dir(df.sparkSession)
    keys = [F.col(group).asc(), *order]
    numbered = (df.repartitionByRange(*keys).sortWithinPartitions(*keys)
                .withColumn("_at", F.monotonically_increasing_id()).withColumn("_part", F.shiftright("_at", 33)).checkpoint())
    # One row for each partition and group in it.
    pieces = numbered.groupBy(group, "_part").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.select(group, "_part", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"))
    return (numbered.join(offsets, [group, "_part"]).withColumn(rank, F.col("_at") + F.col("_shift"))
            .drop("_at", "_part", "_shift"))
