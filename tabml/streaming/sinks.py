"""Idempotent micro-batch output: one folder per batch id, replaced on a retry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_batch(df: DataFrame, sink: str, batch_id: int) -> None:
    """Write one micro-batch; a batch re-run after a failure replaces its own folder."""
    df.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")


def read_batches(spark: SparkSession, sink: str, schema: str | None = None) -> DataFrame:
    """All micro-batches written so far, with their ``batch_id``."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(f"{schema}, batch_id long")
    return reader.parquet(sink)


def latest_per_key(df: DataFrame, keys: list[str], order: str = "batch_id") -> DataFrame:
    """For update-mode output: the value each key had in the last batch that touched it.

    ``max`` over a struct led by the batch id aggregates map-side, so a hot
    key does not land in one task.
    """
    rest = [c for c in df.columns if c not in keys and c != order]
    g = df.groupBy(*keys).agg(F.max(F.struct(order, *rest)).alias("_last"))
    return g.select(*keys, *[F.col(f"_last.{c}").alias(c) for c in rest])
