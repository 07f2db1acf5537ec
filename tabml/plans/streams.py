"""Streaming queries over the request log, run to the end of the available input.

Each query starts a stream over the stored request file with a checkpoint
and sink in a fresh folder, lets it process everything available, and
returns the sink's final content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.session import new_folder
from tabml.sources.tables import table_path
from tabml.streaming import windows
from tabml.streaming.scoring import (
    RESPONSE_SCHEMA, SCORED_SCHEMA, ProductionModels, start_scoring, stream_location,
)
from tabml.streaming.sinks import latest_per_key, read_batches

REQUESTS = "score_requests"
VERSIONS = "model_versions"


def _run_scoring(spark: SparkSession, data_dir: str, responses: bool) -> DataFrame:
    root = new_folder(spark, "scoring-stream")
    folder, glob = stream_location(spark, table_path(data_dir, REQUESTS))
    q = start_scoring(spark, folder, table_path(data_dir, VERSIONS), f"{root}/sink",
                      f"{root}/checkpoint", responses=responses, file_glob=glob)
    q.awaitTermination()
    return read_batches(spark, f"{root}/sink", RESPONSE_SCHEMA if responses else SCORED_SCHEMA)


def stream_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored request rows produced by the stream; equal to batch scoring."""
    cols = [c.split()[0] for c in SCORED_SCHEMA.split(", ")]
    return _run_scoring(spark, data_dir, responses=False).select(*cols)


def production_scoring_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """One response per request: resolved version, stage, status and row predictions."""
    cols = [c.split()[0] for c in RESPONSE_SCHEMA.split(", ")]
    return _run_scoring(spark, data_dir, responses=True).select(*cols)


def _run_windows(spark: SparkSession, data_dir: str, build, keys: list[str]) -> DataFrame:
    root = new_folder(spark, "window-stream")
    folder, glob = stream_location(spark, table_path(data_dir, REQUESTS))
    q = windows.start_windowed(spark, folder, build, f"{root}/sink", f"{root}/checkpoint",
                               file_glob=glob)
    q.awaitTermination()
    return latest_per_key(read_batches(spark, f"{root}/sink"), keys)


def scoring_request_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and rows per client in five-minute windows of arrival time."""
    out = _run_windows(spark, data_dir, windows.request_rate, ["window_start", "client_id"])
    return out.select("window_start", "window_end", "client_id", "n_requests", "n_rows")


def late_arrivals_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per five-minute window of send time, late rows beyond one hour dropped."""
    out = _run_windows(spark, data_dir, windows.send_time_counts, ["window_start"])
    return out.select("window_start", "window_end", "n_requests")


def model_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Models a scorer holds after loading the newest Production versions from the registry."""
    models = ProductionModels(spark, table_path(data_dir, VERSIONS))
    models.refresh()
    loaded_at = models.loaded_at
    return (models.frame().where(F.col("has_production"))
            .select("name", "version", F.lit("Production").alias("stage"),
                    F.size("coefficients").cast("int").alias("n_coefficients"),
                    F.lit(loaded_at).cast("timestamp").alias("loaded_at")))
