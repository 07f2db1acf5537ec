"""The daily jobs: features, training, the combined workflow, drift and the gated retrain.

Each job exists twice: as a function of paths (what the command line runs,
see :mod:`tabml.cli`) and as a query of ``(spark, data_dir)`` that runs the
same code on one extract of the stored snapshots, writing its tables,
transform, model and run log into a fresh workspace under the session's
shared checkpoint folder.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.operators import drift
from tabml.operators.areas import score_areas
from tabml.operators.encoding import FittedEncoder, fit_encoder
from tabml.operators.logreg import coefficients, fit_logistic, score_with_model
from tabml.operators.prep import head, kept_condition, label_column, split_column, with_total_charges
from tabml.plans.common import baseline_and_latest, extract_rows
from tabml.schema import DEFAULT_SPEC, FeatureSpec
from tabml.session import new_folder
from tabml.sources.metrics import append_run_log, metrics_rows, param_rows, read_run_log
from tabml.sources.models import register_model, save_classifier
from tabml.sources.reports import write_report
from tabml.sources.sinks import write_table
from tabml.sources.snapshots import read_extract_csv

MODEL_NAME = "churn_log_reg"
TRANSFORM_NAME = "churn_features"
MAX_ITER = 10
DRIFT_THRESHOLD = 0.2
# A binary label has two values; anything near this bound is not a label.
MAX_LABELS = 1000


@dataclass
class Workspace:
    """Folders of one run: feature tables, transform, model, registry, run log, reports."""

    root: str
    run_id: str

    @classmethod
    def create(cls, spark: SparkSession, name: str = "churn") -> "Workspace":
        return cls(new_folder(spark, name), uuid.uuid4().hex)

    def path(self, part: str) -> str:
        return f"{self.root}/{part}"

    @property
    def train(self) -> str:
        return self.path(f"runs/{self.run_id}/train")

    @property
    def test(self) -> str:
        return self.path(f"runs/{self.run_id}/test")

    @property
    def transform(self) -> str:
        return self.path(f"runs/{self.run_id}/transform")

    @property
    def model(self) -> str:
        return self.path(f"runs/{self.run_id}/model")

    @property
    def examples(self) -> str:
        return self.path(f"runs/{self.run_id}/examples")

    @property
    def report(self) -> str:
        return self.path(f"runs/{self.run_id}/drift_report")

    @property
    def registry(self) -> str:
        return self.path("registry")

    @property
    def run_log(self) -> str:
        return self.path("run_log")


@dataclass
class FeatureTables:
    """Output of the feature job, still lazy: labelled, split and encoded rows."""

    rows: DataFrame          # customerID, split, Churn (numeric label), features
    encoder: FittedEncoder
    labels: list[str]
    counts: dict             # n_raw, n_kept, n_train, n_test

    @property
    def train(self) -> DataFrame:
        return self.rows.where(F.col("split") == "train").drop("split")

    @property
    def test(self) -> DataFrame:
        return self.rows.where(F.col("split") == "test").drop("split")


def _label_order(counts: dict[str, int]) -> list[str]:
    """Label values by descending count, ties by text: index 0 is the commonest."""
    return [v for v, _ in sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))]


def build_feature_tables(raw: DataFrame, spec: FeatureSpec = DEFAULT_SPEC,
                         test_ratio: float = 0.3, seed: int = 42) -> FeatureTables:
    """Clean, label (fitted on all kept rows), split, and encode with a train-only fit.

    One small aggregate over the extract yields the label levels and the raw,
    kept, train and test counts together; the encoder fit is the only other
    pass before the rows are written.
    """
    coerced = with_total_charges(raw)
    tagged = (coerced.withColumn("_kept", kept_condition(coerced, spec))
              .withColumn("split", split_column(spec.id_col, test_ratio, seed)))
    summary = (tagged.groupBy(spec.label, "_kept", "split").agg(F.count(F.lit(1)).alias("n"))
               .limit(4 * MAX_LABELS + 1).collect())
    if len(summary) > 4 * MAX_LABELS:
        raise ValueError(f"label {spec.label!r} has more than {MAX_LABELS} values")
    label_counts: dict[str, int] = {}
    counts = {"n_raw": 0, "n_kept": 0, "n_train": 0, "n_test": 0}
    for r in summary:
        counts["n_raw"] += r["n"]
        if r["_kept"]:
            counts["n_kept"] += r["n"]
            counts[f"n_{r['split']}"] += r["n"]
            if r[spec.label] is not None:
                label_counts[r[spec.label]] = label_counts.get(r[spec.label], 0) + r["n"]
    levels = _label_order(label_counts)
    kept = tagged.where(F.col("_kept")).drop("_kept")
    labelled = kept.withColumn("_label", label_column(spec.label, levels, spec.positive_label))
    # Fit on the input columns only: the label and split tags are not features.
    enc = fit_encoder(kept.where(F.col("split") == "train").drop("split"), spec)
    rows = enc.with_places(labelled).select(spec.id_col, "split", F.col("_label").alias(spec.label),
                           enc.feature_column().alias("features"))
    return FeatureTables(rows, enc, levels, counts)


def feature_tables(spark: SparkSession, data_dir: str, day=None) -> FeatureTables:
    """Feature tables (still lazy) of extract ``day``, the latest by default."""
    _, raw = extract_rows(spark, data_dir, day)
    return build_feature_tables(raw)


def churn_feature_job_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled, split and encoded rows of the latest extract."""
    return feature_tables(spark, data_dir).rows


def run_feature_job(spark: SparkSession, raw: DataFrame, train_path: str, test_path: str,
                    transform_path: str | None = None, spec: FeatureSpec = DEFAULT_SPEC) -> FeatureTables:
    """Write the train and test feature tables (replacing earlier output) and the transform.

    The encoded rows feed both writes, so they are kept (memory, then disk)
    for the two writes and released afterwards; a lost block is recomputed
    from its lineage.
    """
    ft = build_feature_tables(raw, spec)
    ft.rows = ft.rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_table(ft.train, train_path)
        write_table(ft.test, test_path)
    finally:
        ft.rows.unpersist()
    if transform_path:
        ft.encoder.save(spark, transform_path)
    return ft


def feature_job(spark: SparkSession, input_path: str, train_path: str, test_path: str,
                transform_path: str | None = None) -> FeatureTables:
    """The daily feature job on one extract CSV (header and inferred types)."""
    return run_feature_job(spark, read_extract_csv(spark, input_path), train_path, test_path,
                           transform_path)


def training_job(spark: SparkSession, train_path: str, test_path: str,
                 workspace: Workspace | None = None, max_iter: int = MAX_ITER,
                 model_name: str = MODEL_NAME) -> dict:
    """Fit on the train table, measure areas on the test table, log and register the model.

    Five scored test rows are stored with the model as an example of its input
    and output. Returns the one-row summary as a dict. Nothing is registered if
    a step fails.
    """
    ws = workspace or Workspace.create(spark)
    train = spark.read.parquet(train_path)
    test = spark.read.parquet(test_path)
    model = fit_logistic(train, label="Churn", max_iter=max_iter)
    scored = score_with_model(test, model)
    areas = score_areas(scored, "probability", "Churn").first()
    n_train = train.count()
    summary = {"n_train": n_train, "n_test": areas["n"] if areas else 0,
               "auc_roc": areas["auc_roc"] if areas else None,
               "auc_pr": areas["auc_pr"] if areas else None, "max_iter": max_iter}
    metrics = spark.createDataFrame([(summary["auc_roc"], summary["auc_pr"])], "auc double, pr double")
    params = {"maxIter": max_iter, "regParam": 0.0, "elasticNetParam": 0.0, "tol": 1e-6,
              "fitIntercept": True, "threshold": 0.5}
    append_run_log(metrics_rows(metrics, ws.run_id, ["auc", "pr"])
                   .unionByName(param_rows(spark, ws.run_id, params)), ws.run_log)
    save_classifier(model, ws.model)
    write_table(head(scored, 5, (DEFAULT_SPEC.id_col,)), ws.examples)
    coefs, intercept = coefficients(model)
    summary["version"] = register_model(spark, ws.registry, model_name, coefs, intercept,
                                        ws.run_id, ws.model)
    return summary


_TRAINING_SCHEMA = "n_train bigint, n_test bigint, auc_roc double, auc_pr double, max_iter int"


def churn_training_job_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature tables of the latest extract written, then the training job on them."""
    ws = Workspace.create(spark)
    _, raw = extract_rows(spark, data_dir)
    run_feature_job(spark, raw, ws.train, ws.test, ws.transform)
    s = training_job(spark, ws.train, ws.test, ws)
    return spark.createDataFrame([(s["n_train"], s["n_test"], s["auc_roc"], s["auc_pr"],
                                   s["max_iter"])], _TRAINING_SCHEMA)


def daily_training(spark: SparkSession, data_dir: str, day=None,
                   workspace: Workspace | None = None) -> dict:
    """Feature job then training job on one extract, in a run folder of its own."""
    ws = workspace or Workspace.create(spark)
    day, raw = extract_rows(spark, data_dir, day)
    ft = run_feature_job(spark, raw, ws.train, ws.test, ws.transform)
    # The transform is versioned too, so scoring can load the one a model was trained with.
    register_model(spark, ws.registry, TRANSFORM_NAME, [], 0.0, ws.run_id, ws.transform,
                   {"width": str(ft.encoder.width)})
    s = training_job(spark, ws.train, ws.test, ws)
    s.update({"extract_date": day, "n_raw": ft.counts["n_raw"], "n_kept": ft.counts["n_kept"]})
    return s


def daily_churn_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily training workflow on the latest extract: one summary row."""
    s = daily_training(spark, data_dir)
    return spark.createDataFrame(
        [(s["extract_date"], s["n_raw"], s["n_kept"], s["n_train"], s["n_test"], s["auc_roc"],
          s["auc_pr"])],
        "extract_date date, n_raw bigint, n_kept bigint, n_train bigint, n_test bigint, "
        "auc_roc double, auc_pr double")


def report_worst_slot(spark: SparkSession, slots: DataFrame, ws: Workspace) -> dict:
    """The largest slot PSI and its slot, after writing the report and the run log."""
    worst = (slots.where(F.col("psi").isNotNull() & ~F.isnan("psi"))
             .orderBy(F.desc("psi"), F.asc("slot")).select("slot", "psi").first())
    psi = worst["psi"] if worst else None
    report = spark.createDataFrame([(psi,)], "psi double")
    write_report(report, ws.report)
    append_run_log(metrics_rows(report, ws.run_id, ["psi"]), ws.run_log)
    return {"psi": psi, "worst_slot": worst["slot"] if worst else None}


def feature_table_width(features: DataFrame) -> int | None:
    """Slots of every row of a feature table, None if it has no rows; rows that differ in width are an error."""
    low, high = features.agg(F.min(F.size("features")), F.max(F.size("features"))).first()
    if low != high:
        raise ValueError(f"a feature table has rows of {low} and of {high} slots")
    return low


def feature_table_psi(spark: SparkSession, baseline_path: str, current_path: str) -> DataFrame:
    """PSI of every slot between two stored feature tables, with the values counted on each side.

    A feature table has an array column ``features``; rows without it are
    ignored. Tables of different widths are an error, since their slots do not
    mean the same. Row order and file layout do not matter.
    """
    base, cur = (spark.read.parquet(path).where(F.col("features").isNotNull()) for path in (baseline_path, current_path))
    widths = [w for w in (feature_table_width(base), feature_table_width(cur)) if w is not None]
    if len(set(widths)) > 1:
        raise ValueError(f"the baseline table has {widths[0]} slots, the current one {widths[1]}")
    every = spark.range(max(widths, default=0)).select(F.col("id").cast("int").alias("slot"))
    return drift.psi(drift.aligned_histograms(drift.slots_long(base), drift.slots_long(cur), key="slot"), key="slot", expected=every)


def feature_table_drift(spark: SparkSession, baseline_path: str, current_path: str,
                        workspace: Workspace | None = None) -> dict:
    """Largest per-slot PSI between two stored feature tables of the same width; writes the report."""
    slots = feature_table_psi(spark, baseline_path, current_path)
    return report_worst_slot(spark, slots, workspace or Workspace.create(spark))


def drift_check(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> dict:
    """Largest per-slot PSI of the latest extract against the earliest; writes the report."""
    from tabml.plans.customers import slot_drift
    ws = workspace or Workspace.create(spark)
    first, last, base, cur = baseline_and_latest(spark, data_dir)
    enc, p = slot_drift(base, cur)
    return {"baseline_date": first, "current_date": last, **report_worst_slot(spark, p, ws), "n_slots": enc.width}


def drift_detection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily drift check as one row: both days, the largest slot PSI and its slot."""
    r = drift_check(spark, data_dir)
    return spark.createDataFrame(
        [(r["baseline_date"], r["current_date"], r["psi"], r["worst_slot"], r["n_slots"])],
        "baseline_date date, current_date date, psi double, worst_slot int, n_slots int")


def retrain_decision(psi_value: float | None, threshold: float = DRIFT_THRESHOLD) -> bool:
    """Strictly above the threshold; NaN and null never retrain, +inf does."""
    return psi_value is not None and psi_value == psi_value and psi_value > threshold


def drift_gated_retrain(spark: SparkSession, data_dir: str,
                        threshold: float = DRIFT_THRESHOLD) -> DataFrame:
    """Run the drift check and the training workflow only if the decision is yes."""
    ws = Workspace.create(spark)
    r = drift_check(spark, data_dir, ws)
    retrain = retrain_decision(r["psi"], threshold)
    trained = False
    if retrain:
        daily_training(spark, data_dir, workspace=ws)
        trained = True
    return spark.createDataFrame(
        [(r["baseline_date"], r["current_date"], r["psi"], retrain, trained)],
        "baseline_date date, current_date date, psi double, retrain boolean, trained boolean")


def metrics_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run log of a training run and a drift check on the latest extract, read back."""
    ws = Workspace.create(spark)
    daily_training(spark, data_dir, workspace=ws)
    drift_check(spark, data_dir, ws)
    return read_run_log(spark, ws.run_log)
