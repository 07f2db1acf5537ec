"""Resolving the production model of each name, validating requests and scoring them.

A request carries a matrix of encoded feature rows. Each request is checked
against the coefficients of the newest Production version of its model and
fails as a whole if any row is bad, as the online service does; valid
requests explode into one scored row per matrix row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabml.functions.columns import all_finite
from tabml.operators.logreg import margin, prediction, probability
from tabml.session import broadcast_if_small

DEFAULT_MODEL = "churn_log_reg"
PRODUCTION = "Production"


def version_number(col: str | Column = "version") -> Column:
    """Registry versions are text; compare them as integers so 10 beats 9."""
    c = F.col(col) if isinstance(col, str) else col
    return c.try_cast("long")


def latest_production(versions: DataFrame, stage: str = PRODUCTION) -> DataFrame:
    """Per registered name, the highest version whose tag ``stage`` is exactly ``stage``.

    Output ``(name, version, has_production, coefficients, intercept)`` with one
    row per distinct name; version is null when the name has no such version.
    ``max_by`` aggregates map-side, so a name with many versions is no hot spot.
    """
    tagged = versions.where(F.try_element_at(F.col("tags"), F.lit("stage")) == F.lit(stage))
    best = (tagged.groupBy("name")
            .agg(F.max_by(F.struct("version", "coefficients", "intercept"),
                          version_number("version")).alias("m"))
            .select("name", "m.*"))
    names = versions.select("name").distinct()
    return (names.join(best, "name", "left")
            .select("name", "version", F.col("version").isNotNull().alias("has_production"),
                    "coefficients", "intercept"))


def _any_bad_value(rows: Column) -> Column:
    """Some value is null, NaN or infinite, given no row is null."""
    return ~all_finite(F.flatten(rows))


def request_status(features: Column, coefs: Column, version: Column) -> Column:
    """The first failing check of a request, or 'ok'."""
    return (F.when(features.isNull() | (F.size(features) == 0), F.lit("empty"))
            .when(version.isNull() | coefs.isNull(), F.lit("no_model"))
            .when(F.exists(features, lambda r: r.isNull() | (F.size(r) != F.size(coefs))),
                  F.lit("bad_width"))
            .when(_any_bad_value(features), F.lit("bad_value"))
            .otherwise(F.lit("ok")))


def validate_requests(requests: DataFrame, production: DataFrame,
                      default_model: str = DEFAULT_MODEL) -> DataFrame:
    """Attach the resolved model and a status to every request row.

    ``production`` is :func:`latest_production` output: one row per model
    name, broadcast after a size check. Names match exactly.
    Output: the request columns with ``model_name`` resolved, plus
    ``model_version, coefficients, intercept, n_rows, status``.
    """
    models = broadcast_if_small(production.select(
        F.col("name").alias("_name"), F.col("version").alias("model_version"),
        F.col("coefficients").alias("_coefs"), F.col("intercept").alias("_intercept")))
    req = requests.withColumn("model_name", F.coalesce(F.col("model_name"), F.lit(default_model)))
    j = req.join(models, req["model_name"] == models["_name"], "left").drop("_name")
    feats = F.col("features")
    return (j.withColumn("n_rows", F.when(feats.isNull(), F.lit(0)).otherwise(F.size(feats)))
            .withColumn("status", request_status(feats, F.col("_coefs"), F.col("model_version"))))


def score_rows(validated: DataFrame) -> DataFrame:
    """One scored row per matrix row of every 'ok' request.

    Output ``request_id, received_at, row_pos, customer_id, model_name,
    model_version, margin, probability, prediction``.
    """
    ok = validated.where(F.col("status") == "ok")
    rows = ok.select("request_id", "received_at", "customer_id", "model_name", "model_version",
                     "_coefs", "_intercept", F.posexplode("features").alias("row_pos", "row"))
    m = margin(F.col("row"), F.col("_coefs"), F.col("_intercept"))
    p = probability(F.col("margin"))
    return (rows.withColumn("margin", m).withColumn("probability", p)
            .select("request_id", "received_at", F.col("row_pos").cast("int").alias("row_pos"),
                    "customer_id", "model_name", "model_version", "margin", "probability",
                    prediction(F.col("probability")).alias("prediction")))


def request_predictions(validated: DataFrame) -> Column:
    """Per request: class of every row (margin above 0), null unless the request is ok."""
    preds = F.transform(
        F.col("features"),
        lambda r: F.when(margin(r, F.col("_coefs"), F.col("_intercept")) > 0, F.lit(1.0))
        .otherwise(F.lit(0.0)))
    return F.when(F.col("status") == "ok", preds)
