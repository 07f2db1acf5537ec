"""Request counts over five-minute event-time windows, as streams.

Two output modes. ``update`` (the default): every micro-batch writes the
windows it changed into its own folder, and the current value of a window
is the one from the last batch that touched it, so the final result also
holds windows that are still open when the input ends. ``append``: a window
is written exactly once, when the watermark passes its end, which is what a
downstream consumer that must not see revisions wants. Either way state
lives in the checkpoint, so a restart continues the counts instead of
starting over or counting twice. Windows start at multiples of five minutes
from midnight UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabml.streaming.scoring import request_stream
from tabml.streaming.sinks import write_batch

WINDOW = "5 minutes"


def request_rate(stream: DataFrame, watermark: str | None = None) -> DataFrame:
    """Requests and matrix rows per client and arrival-time window.

    Files need not come in time order, so by default no row counts as late.
    Append mode needs a ``watermark``, which must span the disorder of the input.
    """
    rows = F.when(F.col("features").isNull(), F.lit(0)).otherwise(F.size("features"))
    timed = stream.withWatermark("received_at", watermark) if watermark else stream
    return (timed
            .groupBy(F.window("received_at", WINDOW), "client_id")
            .agg(F.count(F.lit(1)).alias("n_requests"), F.sum(rows).cast("long").alias("n_rows"))
            .select(F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"), "client_id", "n_requests", "n_rows"))


def send_time_counts(stream: DataFrame, watermark: str = "1 hour") -> DataFrame:
    """Requests per send-time window; rows more than ``watermark`` behind are dropped."""
    return (stream.where(F.col("sent_at").isNotNull())
            .withWatermark("sent_at", watermark)
            .groupBy(F.window("sent_at", WINDOW))
            .agg(F.count(F.lit(1)).alias("n_requests"))
            .select(F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"), "n_requests"))


def start_windowed(spark: SparkSession, source: str, build, sink: str, checkpoint: str,
                   max_files_per_trigger: int | None = None, available_now: bool = True,
                   file_glob: str | None = None, output_mode: str = "update") -> StreamingQuery:
    """Run a windowed aggregate of the request stream into per-batch folders."""
    if output_mode not in ("update", "append"):
        raise ValueError("output_mode must be 'update' or 'append'")
    agg = build(request_stream(spark, source, max_files_per_trigger, file_glob))
    writer = (agg.writeStream.outputMode(output_mode)
              .foreachBatch(lambda df, batch_id: write_batch(df, sink, batch_id))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
