"""Queries over the scoring-request log and the model registry export."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabml.functions.columns import all_finite, utc_day
from tabml.operators import drift
from tabml.operators.areas import score_areas
from tabml.operators.joins import lookup_join
from tabml.operators.scoring import latest_production, score_rows, validate_requests
from tabml.plans.common import snapshots
from tabml.session import new_folder
from tabml.sources.models import load_models, store_models
from tabml.sources.snapshots import extract_bounds, one_extract
from tabml.sources.tables import read_table

REQUESTS = "score_requests"
VERSIONS = "model_versions"
FEATURE_WIDTH = 23
# Serving drift compares the first and the last full week of requests: first moment, and the one after the last.
BASELINE_WEEK = ("2026-03-01T00:00:00Z", "2026-03-08T00:00:00Z")
CURRENT_WEEK = ("2026-03-22T00:00:00Z", "2026-03-29T00:00:00Z")


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scoring-request log."""
    return read_table(spark, data_dir, REQUESTS)


def versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model registry export, one row per registered version."""
    return read_table(spark, data_dir, VERSIONS)


def latest_production_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per registered name, the newest version tagged exactly 'Production'."""
    return latest_production(versions(spark, data_dir)).select("name", "version", "has_production")


def validated_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request with its resolved production model and status."""
    return validate_requests(requests(spark, data_dir), latest_production(versions(spark, data_dir)))


def scoring_request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of every request against its resolved production model."""
    return validated_requests(spark, data_dir).select(
        "request_id", "received_at", "model_name", F.col("n_rows").cast("int").alias("n_rows"),
        "status")


def batch_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """One scored row per matrix row of every valid request."""
    return score_rows(validated_requests(spark, data_dir))


def vector_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per matrix row of every request, with its position and width."""
    r = requests(spark, data_dir)
    rows = r.select("request_id", "received_at", F.posexplode("features").alias("row_pos", "values"))
    return rows.select("request_id", "received_at", F.col("row_pos").cast("int").alias("row_pos"),
                       F.when(F.col("values").isNotNull(), F.size("values")).cast("int").alias("width"),
                       "values")


def top_risk_customers(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k customers with the highest scored churn probability (a top-k report).

    Per-customer maxima aggregate map-side (the monitoring probe is a hot
    key); the ordered limit plans as a top-k, not a global sort.
    """
    s = batch_score(spark, data_dir).where(F.col("customer_id").isNotNull())
    per = s.groupBy("customer_id").agg(F.max("probability").alias("probability"),
                                       F.count(F.lit(1)).alias("n_rows"))
    top = per.orderBy(F.desc("probability"), F.asc("customer_id")).limit(k)
    # At most k rows: the window runs over the top-k result only.
    w = Window.orderBy(F.desc("probability"), F.asc("customer_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "customer_id",
                      "probability", "n_rows")


def prediction_share_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily share of scored rows predicted to churn, per model and version."""
    s = batch_score(spark, data_dir)
    g = s.groupBy(utc_day("received_at").alias("day"), "model_name", "model_version").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("prediction") == 1.0, 1)).alias("n_churn"))
    return g.select("day", "model_name", "model_version", "n_rows", "n_churn",
                    (F.col("n_churn") / F.col("n_rows")).alias("share"))


def _served_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid matrix rows of both weeks' requests, tagged 'baseline' or 'current'.

    The weeks are plain bounds on the stored arrival time, so the scan skips the rest of the log.
    """
    def within(week: tuple[str, str]) -> Column:
        start, end = (F.lit(t).cast("timestamp") for t in week)
        return (F.col("received_at") >= start) & (F.col("received_at") < end)

    r = requests(spark, data_dir).where(within(BASELINE_WEEK) | within(CURRENT_WEEK))
    rows = r.select(F.when(within(BASELINE_WEEK), "baseline").otherwise("current").alias("week"),
                    F.explode("features").alias("row"))
    good = (F.col("row").isNotNull() & (F.size("row") == FEATURE_WIDTH)
            & all_finite("row"))
    return rows.where(good)


def served_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI per feature slot between the first and the last week of served rows."""
    rows = _served_rows(spark, data_dir)
    long = drift.slots_long(rows, "row", keep=("week",))
    base = long.where(F.col("week") == "baseline").drop("week")
    cur = long.where(F.col("week") == "current").drop("week")
    h = drift.aligned_histograms(base, cur, key="slot")
    every = spark.range(FEATURE_WIDTH).select(F.col("id").cast("int").alias("slot"))
    return drift.psi(h, key="slot", expected=every).select(
        F.col("slot").cast("int").alias("slot"), "n_baseline", "n_current", "n_out_of_range", "psi")


def pooled_feature_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """One PSI over all feature values of the first and the last week pooled together."""
    rows = _served_rows(spark, data_dir)
    vals = rows.select("week", F.lit("pooled").alias("feature"), F.explode("row").alias("value"))
    base = vals.where(F.col("week") == "baseline").drop("week")
    cur = vals.where(F.col("week") == "current").drop("week")
    h = drift.aligned_histograms(base, cur, key="feature")
    pooled = spark.createDataFrame([("pooled",)], "feature string")
    return drift.psi(h, key="feature", expected=pooled).select("n_baseline", "n_current", "psi")


def served_model_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC area of served probabilities against the churn seen in the latest extract."""
    snaps = snapshots(spark, data_dir)
    _, last = extract_bounds(snaps)
    labels = (one_extract(snaps, last).groupBy(F.col("customerID").alias("customer_id"))
              .agg(F.max(F.when(F.col("Churn") == "Yes", 1.0).otherwise(0.0)).alias("label")))
    # One label row per customer; a hot customer in the requests is spread by the lookup.
    s = lookup_join(batch_score(spark, data_dir), labels, ["customer_id"])
    a = score_areas(s, "probability", "label", group=("model_name", "model_version"))
    return a.select("model_name", "model_version", "n", "n_pos", "auc_roc")


def model_save_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every registry model in its own folder and load all of them back."""
    v = versions(spark, data_dir).where(F.col("coefficients").isNotNull())
    path = new_folder(spark, "model-store")
    store_models(v, path)
    loaded = load_models(spark, path)
    return loaded.select("name", "version", F.size("coefficients").cast("int").alias("n_coefficients"),
                         "coefficients", "intercept")
