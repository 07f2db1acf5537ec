"""Queries over stored drift report files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.functions.columns import utc_day
from tabml.operators.drift import drift_decision
from tabml.sources.reports import psi_from_body
from tabml.sources.tables import read_table

REPORTS = "drift_reports"


def parsed_reports(spark: SparkSession, data_dir: str, threshold: float = 0.2) -> DataFrame:
    """Every stored report with its psi and the retraining decision."""
    r = read_table(spark, data_dir, REPORTS)
    return r.select("report_path", "model_name", "written_at",
                    psi_from_body("body").alias("psi")).withColumn(
        "retrain", drift_decision(F.col("psi"), threshold))


def drift_report_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """psi and the retraining decision of every stored report."""
    return parsed_reports(spark, data_dir)


def daily_report_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and UTC day, the decision of the day's last report.

    ``max`` over a struct ordered by (written_at, report_path) picks the last
    report with a map-side partial aggregate instead of a per-group sort.
    """
    p = parsed_reports(spark, data_dir)
    g = p.groupBy("model_name", utc_day("written_at").alias("report_day")).agg(
        F.max(F.struct("written_at", "report_path", "psi", "retrain")).alias("last"))
    return g.select("model_name", "report_day", "last.report_path", "last.psi", "last.retrain")
