"""The run log: one long table of metrics and parameters keyed by run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RUN_LOG_SCHEMA = ("run_id string, kind string, key string, value double, text string, "
                  "logged_at timestamp")


def metrics_rows(df: DataFrame, run_id: str, columns: list[str], kind: str = "metric") -> DataFrame:
    """Unpivot numeric columns of a result into run-log rows."""
    wide = df.select(*[F.col(c).cast("double").alias(c) for c in columns])
    long = wide.unpivot([], columns, "key", "value")
    return long.select(F.lit(run_id).alias("run_id"), F.lit(kind).alias("kind"), "key", "value",
                       F.col("value").cast("string").alias("text"),
                       F.current_timestamp().alias("logged_at"))


def param_rows(spark: SparkSession, run_id: str, params: dict) -> DataFrame:
    """Run-log rows for fit parameters; numbers also go in ``value``."""
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    rows = []
    for k, v in sorted(params.items()):
        num = float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
        rows.append((run_id, "param", str(k), num, str(v), now))
    return spark.createDataFrame(rows, RUN_LOG_SCHEMA)


def append_run_log(rows: DataFrame, path: str) -> None:
    """Append rows to the run log, one folder per run."""
    rows.select("run_id", "kind", "key", "value", "text", "logged_at") \
        .write.mode("append").partitionBy("run_id").parquet(path)


def read_run_log(spark: SparkSession, path: str) -> DataFrame:
    """The run log with its fixed schema."""
    return spark.read.schema(RUN_LOG_SCHEMA).parquet(path)
