"""Reading the customer extracts and picking the days the jobs compare."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabml.operators.prep import clean
from tabml.schema import DEFAULT_SPEC, FeatureSpec
from tabml.sources.snapshots import extract_bounds, one_extract, read_snapshots
from tabml.sources.tables import table_path

SNAPSHOTS = "customer_snapshots"


def snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stored customer extracts, schema-checked."""
    return read_snapshots(spark, table_path(data_dir, SNAPSHOTS))


def extract_days(spark: SparkSession, data_dir: str):
    """(earliest, latest) extract day of the stored snapshots."""
    return extract_bounds(snapshots(spark, data_dir))


def extract_rows(spark: SparkSession, data_dir: str, day=None) -> tuple[object, DataFrame]:
    """All rows of extract ``day`` (default the latest), with the day used."""
    df = snapshots(spark, data_dir)
    if day is None:
        day = extract_bounds(df)[1]
    return day, one_extract(df, day)


def kept_rows(spark: SparkSession, data_dir: str, day=None,
              spec: FeatureSpec = DEFAULT_SPEC) -> tuple[object, DataFrame]:
    """Rows of one extract kept by the feature job's cleaning rule."""
    day, df = extract_rows(spark, data_dir, day)
    return day, clean(df, spec)


def baseline_and_latest(spark: SparkSession, data_dir: str,
                        spec: FeatureSpec = DEFAULT_SPEC):
    """Cleaned rows of the earliest and the latest extract, with both days."""
    df = snapshots(spark, data_dir)
    first, last = extract_bounds(df)
    return first, last, clean(one_extract(df, first), spec), clean(one_extract(df, last), spec)
