"""Queries over the landed upload lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabml.sources import uploads
from tabml.sources.tables import read_table

LINES = "upload_lines"


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LINES).select("file_name", "line_no", "line")


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed customer rows of every well-formed upload line."""
    return uploads.typed_rows(uploads.parse_lines(_lines(spark, data_dir)))


def upload_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload lines that cannot become rows, with the reason."""
    return uploads.quarantine(uploads.parse_lines(_lines(spark, data_dir)))


def csv_inferred_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inferred type of every header column of every upload file."""
    return uploads.inferred_types(uploads.parse_lines(_lines(spark, data_dir)))


def upload_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per upload file: header check and line counts."""
    lines = _lines(spark, data_dir)
    return uploads.file_summary(lines, uploads.parse_lines(lines))
