"""Storing fitted classifiers and the registry of model versions.

The registry is a Parquet table with the columns of a registry export:
``name, version (text), tags, created_at, run_id, source, coefficients,
intercept``. Registering appends one row whose version is one above the
name's highest (compared as integers). Classifiers themselves are stored in
MLlib's own format; a whole set of registry models can also be stored as one
Parquet folder per model and loaded back with an explicit schema.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

REGISTRY_SCHEMA = ("name string, version string, tags map<string,string>, created_at timestamp, "
                   "run_id string, source string, coefficients array<double>, intercept double")
TRANSFORMS_SCHEMA = ("run_id string, position int, column_name string, kind string, levels array<string>, "
                     "mean double, std double")
STORED_MODEL_SCHEMA = "coefficients array<double>, intercept double, name string, version string"


def save_classifier(model: LogisticRegressionModel, path: str) -> None:
    """Store a fitted classifier at a new path; an existing path is an error."""
    model.write().save(path)


def load_classifier(path: str) -> LogisticRegressionModel:
    """Load a classifier stored by :func:`save_classifier`."""
    return LogisticRegressionModel.load(path)


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    """The registry table, or an empty one if nothing was registered yet."""
    try:
        return spark.read.schema(REGISTRY_SCHEMA).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], REGISTRY_SCHEMA)


def register_model(spark: SparkSession, path: str, name: str, coefficients: list[float],
                   intercept: float, run_id: str, source: str,
                   tags: dict[str, str] | None = None) -> str:
    """Append a new version of ``name`` to the registry and return its version text."""
    current = read_registry(spark, path).where(F.col("name") == name)
    top = current.agg(F.max(F.col("version").try_cast("long")).alias("v")).first()["v"]
    version = str((top or 0) + 1)
    row = (name, version, dict(tags or {}), dt.datetime.now(dt.timezone.utc).replace(tzinfo=None),
           run_id, source, [float(c) for c in coefficients], float(intercept))
    spark.createDataFrame([row], REGISTRY_SCHEMA).write.mode("append").parquet(path)
    return version


def store_encoding(spark: SparkSession, path: str, run_id: str, parts: list[dict]) -> None:
    """Append the encoding of a training run, one row a column, to the table at ``path``."""
    columns = [c.split()[0] for c in TRANSFORMS_SCHEMA.split(", ")]
    rows = [tuple({"run_id": run_id, **part}[c] for c in columns) for part in parts]
    spark.createDataFrame(rows, TRANSFORMS_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def store_models(models: DataFrame, path: str) -> None:
    """Store every ``(name, version, coefficients, intercept)`` row in its own folder under a new path."""
    (models.select("coefficients", "intercept", "name", "version")
     .write.mode("errorifexists").partitionBy("name", "version").parquet(path))


def load_models(spark: SparkSession, path: str, name: str | None = None,
                version: str | None = None) -> DataFrame:
    """Load stored models back; a name and version read only that model's folder."""
    df = spark.read.schema(STORED_MODEL_SCHEMA).parquet(path)
    if name is not None:
        df = df.where(F.col("name") == name)
    if version is not None:
        df = df.where(F.col("version") == version)
    return df


def promote_version(spark: SparkSession, path: str, name: str, version: str,
                    stage: str = "Production") -> str:
    """Promote a registered version: append a new version with its weights tagged ``stage``.

    The registry is append-only, so a promotion is a new row; scorers that
    resolve the newest version of the stage pick it up on their next refresh.
    """
    src = (read_registry(spark, path)
           .where((F.col("name") == name) & (F.col("version") == version)).first())
    if src is None:
        raise KeyError(f"{name} version {version} is not registered")
    tags = dict(src["tags"] or {})
    tags["stage"] = stage
    tags["promoted_from"] = version
    return register_model(spark, path, name, list(src["coefficients"]), src["intercept"],
                          src["run_id"], src["source"], tags)
