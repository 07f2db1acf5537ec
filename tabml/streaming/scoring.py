"""Scoring requests as they arrive, with the production model resolved per micro-batch.

The scorer keeps the models it has loaded. Before each micro-batch it looks
whether the registry has changed, and if so reloads the newest Production
version of every name, so a promotion takes effect without a restart and all rows of one batch use the
same version; if the reload fails the models already loaded stay in use.
Each batch is written to a folder named by its batch id and replaced if the
batch is re-run, and the checkpoint records progress, so a stop and restart
loses and repeats no request.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabml.operators.scoring import (
    PRODUCTION, latest_production, request_predictions, score_rows, validate_requests,
)
from tabml.session import new_folder, remove_folder, stored_files
from tabml.sources.models import REGISTRY_SCHEMA
from tabml.streaming.sinks import write_batch

log = logging.getLogger(__name__)

SCORED_SCHEMA = ("request_id bigint, received_at timestamp, row_pos int, customer_id string, "
                 "model_name string, model_version string, margin double, probability double, "
                 "prediction double")
RESPONSE_SCHEMA = ("request_id bigint, received_at timestamp, model_version string, "
                   "model_stage string, status string, predictions array<double>, "
                   "scored_at timestamp")


class ProductionModels:
    """The models a running scorer holds, reloaded from the registry on request.

    The resolved set has one row per model name and is kept as a stored table,
    so it may hold any number of names and later changes of the registry do not
    show before the next refresh. A table that has been replaced is removed.
    """

    def __init__(self, spark: SparkSession, registry_path: str):
        self.spark = spark
        self.registry_path = registry_path
        self.table: DataFrame | None = None
        self.loaded_at: dt.datetime | None = None
        self._folder: str | None = None
        self._files: list | None = None

    def refresh(self) -> bool:
        """Reload the newest Production versions if the registry has changed; on failure keep what is loaded.

        Returns True when the loaded models are those of the registry. Raises
        only if nothing was ever loaded, since a scorer without a model cannot
        answer.
        """
        try:
            files = stored_files(self.spark, self.registry_path)
            if self.table is not None and files == self._files:
                return True
            versions = self.spark.read.schema(REGISTRY_SCHEMA).parquet(self.registry_path)
            folder = new_folder(self.spark, "loaded-models")
            latest_production(versions).coalesce(1).write.parquet(folder)
            replaced, self._folder, self._files = self._folder, folder, files
            self.table = self.spark.read.parquet(folder)
            self.loaded_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
            if replaced is not None:
                remove_folder(self.spark, replaced)
            return True
        except Exception as exc:  # the previous models stay in service
            if self.table is None:
                raise
            log.warning("model reload failed, keeping loaded models: %s", exc)
            return False

    def frame(self) -> DataFrame:
        if self.table is None:
            raise RuntimeError("no model loaded")
        return self.table


def score_batch(batch: DataFrame, models: DataFrame) -> DataFrame:
    """Scored rows of one batch of requests (same result as batch scoring)."""
    return score_rows(validate_requests(batch, models))


def respond_batch(batch: DataFrame, models: DataFrame) -> DataFrame:
    """One response per request: version, stage, status, predictions and scoring time."""
    v = validate_requests(batch, models)
    return v.select("request_id", "received_at", "model_version",
                    F.when(F.col("model_version").isNotNull(), F.lit(PRODUCTION)).alias("model_stage"),
                    "status", request_predictions(v).alias("predictions"),
                    F.current_timestamp().alias("scored_at"))


def stream_location(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """Folder and file-name filter to stream the table stored at ``path``.

    A table stored as a folder of files streams from that folder; a table
    stored as one file streams from its parent folder, limited to its name.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isDirectory():
        return path, None
    return hpath.getParent().toString(), hpath.getName()


def request_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None,
                   file_glob: str | None = None) -> DataFrame:
    """Request files in the folder ``source`` read as a stream.

    ``file_glob`` restricts the stream to matching file names, for a folder
    that holds other tables too. The schema is taken from the files present.
    A micro-batch takes all new files unless ``max_files_per_trigger`` limits it.
    """
    batch = spark.read
    stream = spark.readStream
    if max_files_per_trigger:
        stream = stream.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        batch = batch.option("pathGlobFilter", file_glob)
        stream = stream.option("pathGlobFilter", file_glob)
    schema = batch.parquet(source).schema
    return stream.schema(schema).parquet(source)


def start_scoring(spark: SparkSession, source: str, registry_path: str, sink: str,
                  checkpoint: str, responses: bool = False, max_files_per_trigger: int | None = None,
                  available_now: bool = True, processing_time: str | None = None,
                  file_glob: str | None = None) -> StreamingQuery:
    """Start the scoring stream; returns the running query.

    ``responses=False`` writes one scored row per matrix row (as batch
    scoring); ``responses=True`` one answer per request, as the service gives.
    """
    models = ProductionModels(spark, registry_path)
    build = respond_batch if responses else score_batch

    def handle(batch: DataFrame, batch_id: int) -> None:
        models.refresh()
        write_batch(build(batch, models.frame()), sink, batch_id)

    writer = (request_stream(spark, source, max_files_per_trigger, file_glob).writeStream
              .foreachBatch(handle).option("checkpointLocation", checkpoint))
    if processing_time is not None:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
