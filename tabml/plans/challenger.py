"""Training a new churn model against the one in production, and how far its customers are from the rows that clients send."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.functions.columns import all_finite
from tabml.operators.areas import score_areas
from tabml.operators.logreg import coefficients, fit_logistic, probability
from tabml.operators.prep import clean, head, split_column, with_total_charges
from tabml.operators.scoring import DEFAULT_MODEL, PRODUCTION, latest_production, validate_requests, version_number
from tabml.plans.common import extract_rows
from tabml.plans.jobs import MAX_ITER, Workspace, feature_table_psi, report_worst_slot, run_feature_job
from tabml.plans.production import StoredModel, all_margins, production_model
from tabml.schema import DEFAULT_SPEC
from tabml.sources.metrics import append_run_log, metrics_rows, param_rows
from tabml.sources.models import read_registry, register_model, save_classifier, store_encoding
from tabml.sources.sinks import write_table
from tabml.sources.tables import read_table

CHURNED = "Yes"
RESULT = "role string, version string, n_test bigint, auc_roc double, auc_pr double, promoted boolean"


@dataclass(frozen=True)
class Registry:
    """Where model versions and the encodings of their training runs are kept."""

    versions: str
    transforms: str

    @classmethod
    def copy_of(cls, spark: SparkSession, data_dir: str, ws: Workspace) -> Registry:
        """A registry in the workspace that starts with the exported versions and encodings of a data folder."""
        registry = cls(ws.registry, ws.path("transforms"))
        read_table(spark, data_dir, "model_versions").coalesce(1).write.parquet(registry.versions)
        read_table(spark, data_dir, "run_transforms").coalesce(1).write.parquet(registry.transforms)
        return registry


def compare_models(rows: DataFrame, models: list[StoredModel]) -> list[dict]:
    """ROC and PR areas of each model's churn probability over the raw extract rows that all of them can score."""
    margins = with_total_charges(rows).select((F.col("Churn") == CHURNED).cast("double").alias("label"), all_margins(models).alias("margins"))
    scored = (margins.where(all_finite("margins")).select("label", F.posexplode("margins").alias("model", "margin"))
              .withColumn("probability", probability(F.col("margin"))))
    found = {r["model"]: r.asDict() for r in score_areas(scored, "probability", "label", group=("model",)).collect()}
    return [found.get(k, {"n": 0, "auc_roc": None, "auc_pr": None}) for k in range(len(models))]


def challenge_production(spark: SparkSession, raw: DataFrame, registry: Registry, ws: Workspace, name: str = DEFAULT_MODEL) -> list[tuple]:
    """Train a model on an extract's train split and promote it if it ranks the test split better than the production model.

    Encoding, weights, five example train rows and five test predictions are
    stored as one new version, whose run id joins them. A promoted version is
    tagged as production at once, so the next scoring run loads it with its own
    encoding. Without a usable production model the new one is promoted.
    Returns a row for each role: role, version, test rows, both areas, promoted.
    """
    tables = run_feature_job(spark, raw, ws.train, ws.test, ws.transform, replace(DEFAULT_SPEC, positive_label=CHURNED))
    train = spark.read.parquet(ws.train)
    model = fit_logistic(train, label="Churn", max_iter=MAX_ITER)
    weights, intercept = coefficients(model)
    versions = read_registry(spark, registry.versions)
    top = versions.where(F.col("name") == name).agg(F.max(version_number())).first()[0]
    challenger = StoredModel(name, str((top or 0) + 1), weights, intercept, tables.encoder.parts())
    try:
        champion = production_model(versions, spark.read.parquet(registry.transforms), name)
    except ValueError:  # nothing in production that could score
        champion = None

    test = clean(raw).where(split_column("customerID") == "test")
    areas = compare_models(test, [challenger] if champion is None else [challenger, champion])
    own, other = areas[0], areas[1] if champion else None
    better = champion is None or (None not in (own["auc_roc"], other["auc_roc"]) and own["auc_roc"] > other["auc_roc"])

    save_classifier(model, ws.model)
    write_table(head(train, 5, ("customerID",)), f"{ws.examples}/train_rows")
    chances = test.select("customerID", probability(challenger.margin()).alias("probability"))
    write_table(head(chances, 5, ("customerID",)), f"{ws.examples}/test_predictions")
    metrics = spark.createDataFrame([(own["auc_roc"], own["auc_pr"])], "auc double, pr double")
    parameters = {"maxIter": MAX_ITER, "regParam": 0.0, "tol": 1e-6, "fitIntercept": True, "threshold": 0.5}
    append_run_log(metrics_rows(metrics, ws.run_id, ["auc", "pr"]).unionByName(param_rows(spark, ws.run_id, parameters)), ws.run_log)
    store_encoding(spark, registry.transforms, ws.run_id, challenger.transform)
    register_model(spark, registry.versions, name, weights, intercept, ws.run_id, ws.path(f"runs/{ws.run_id}"),
                   {"stage": PRODUCTION} if better else {})

    rows = [("challenger", challenger.version, own["n"], own["auc_roc"], own["auc_pr"], better)]
    if champion:
        rows.append(("champion", champion.version, other["n"], other["auc_roc"], other["auc_pr"], False))
    return rows


def champion_challenger_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """A model trained on the latest extract against the production model, on the same customers neither was fitted on here."""
    ws = Workspace.create(spark)
    _, raw = extract_rows(spark, data_dir)
    return spark.createDataFrame(challenge_production(spark, raw, Registry.copy_of(spark, data_dir, ws), ws), RESULT)


def training_serving_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI of every slot between current customers in the production model's encoding and the rows that clients send it.

    Both sides are written as feature tables and compared from there; the
    largest PSI goes into a drift report and the run log.
    """
    ws = Workspace.create(spark)
    versions, transforms, requests = (read_table(spark, data_dir, t) for t in ("model_versions", "run_transforms", "score_requests"))
    model = production_model(versions, transforms)
    _, raw = extract_rows(spark, data_dir)
    customers = with_total_charges(raw).select(model.features().alias("features")).where("features is not null")
    served = validate_requests(requests, latest_production(versions)).where((F.col("status") == "ok") & (F.col("model_name") == model.name))
    write_table(customers, ws.path("customers"))
    write_table(served.select(F.explode("features").alias("features")), ws.path("served"))
    slots = feature_table_psi(spark, ws.path("customers"), ws.path("served"))
    report_worst_slot(spark, slots, ws)
    names = spark.createDataFrame(list(enumerate(model.slot_columns())), "slot int, column_name string")
    return names.join(slots, "slot", "left").select("slot", "column_name", "n_baseline", "n_current", "n_out_of_range", "psi")
