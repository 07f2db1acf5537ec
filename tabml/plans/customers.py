"""Queries over the customer extracts: cleaning, encoding, drift and evaluation.

Every function takes ``(spark, data_dir)`` and returns a lazy DataFrame
built from the ``customer_snapshots`` table of that folder. Fitted state
(levels, statistics, coefficients) is the only thing collected on the way.
"""

from __future__ import annotations

import math
from dataclasses import replace

from pyspark.ml.feature import OneHotEncoder, StringIndexer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from tabml.functions.columns import coerce_double
from tabml.operators import drift
from tabml.operators.areas import score_areas
from tabml.operators.encoding import FittedEncoder, category_index, fit_encoder, numeric_statistics
from tabml.operators.logreg import coefficients, fit_logistic, fit_to_convergence, score_with_model
from tabml.operators.prep import (
    charges_missing, head, kept_condition, label_index, split_column, with_total_charges,
)
from tabml.plans.common import baseline_and_latest, kept_rows, snapshots
from tabml.schema import CSV_COLUMNS, DEFAULT_SPEC, TOTAL_CHARGES
from tabml.sources.snapshots import SNAPSHOT_COLUMNS, extract_bounds

# Numeric columns compared by the drift checks, under their reported names.
DRIFT_COLUMNS = ("tenure", "MonthlyCharges", TOTAL_CHARGES)
# The label value that means the customer left.
CHURNED = "Yes"


# -- cleaning ----------------------------------------------------------------

def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct TotalCharges text with its row count and coerced double."""
    df = snapshots(spark, data_dir)
    counts = df.groupBy("TotalCharges").agg(F.count(F.lit(1)).alias("n"))
    return counts.select("TotalCharges", "n", coerce_double("TotalCharges").alias(TOTAL_CHARGES))


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per extract day: rows, rows whose coerced charges are null or NaN, rows kept."""
    df = with_total_charges(snapshots(spark, data_dir))
    g = df.groupBy("extract_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(charges_missing(), F.lit(1))).alias("n_missing"))
    return g.select("extract_date", "n_rows", "n_missing",
                    (F.col("n_rows") - F.col("n_missing")).alias("n_kept"))


def extract_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per extract day: rows, customers, exact repeats, churners, kept rows, load times, files.

    A customer's rows of one day and file are copies of each other, so these
    three columns find the repeats.
    """
    df = with_total_charges(snapshots(spark, data_dir))
    grouped = df.groupBy("customerID", "extract_date", "source_file").agg(
        F.count(F.lit(1)).alias("_c"), F.first("Churn").alias("Churn"),
        F.first("loaded_at").alias("loaded_at"), F.first(kept_condition(df)).alias("_kept"))
    return grouped.groupBy("extract_date").agg(
        F.sum("_c").cast("long").alias("n_rows"),
        F.countDistinct("customerID").alias("n_customers"),
        F.sum(F.col("_c") - 1).cast("long").alias("n_repeated"),
        F.sum(F.when(F.col("Churn") == CHURNED, F.col("_c")).otherwise(0)).cast("long").alias("n_churn"),
        F.sum(F.when(F.col("_kept"), F.col("_c")).otherwise(0)).cast("long").alias("n_kept"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.countDistinct("source_file").alias("n_files"))


def category_cardinality_guard(spark: SparkSession, data_dir: str, limit: int = 1000,
                               rsd: float = 0.02) -> DataFrame:
    """Approximate distinct values of every CSV column in one pass; flags id-like columns.

    Columns are stacked into ``(column_name, value)`` rows so each column gets
    one HyperLogLog sketch per group; a single aggregate holding 21 sketches
    side by side is several times slower. Partial aggregation keeps the
    shuffle at one sketch per column and task.
    """
    df = snapshots(spark, data_dir)
    cols = [c for c in CSV_COLUMNS if c in df.columns]
    long = (df.select(*[F.col(c).cast("string").alias(c) for c in cols])
            .unpivot([], cols, "column_name", "value"))
    g = long.groupBy("column_name").agg(
        F.approx_count_distinct("value", rsd).cast("long").alias("approx_distinct"))
    return g.select("column_name", "approx_distinct",
                    (F.col("approx_distinct") > limit).alias("id_like"))


def project_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Role and feature order of every column, from the stored table's schema alone."""
    schema = snapshots(spark, data_dir).schema
    spec = DEFAULT_SPEC
    order = {c: i for i, c in enumerate(spec.feature_columns(schema))}
    rows = [(f.name, spec.role(f.name, schema), i, order.get(f.name))
            for i, f in enumerate(schema.fields)]
    out = StructType([StructField("column_name", StringType()), StructField("role", StringType()),
                      StructField("position", IntegerType()),
                      StructField("feature_order", IntegerType())])
    return spark.createDataFrame(rows, out)


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored extracts unchanged, after checking the columns the jobs need."""
    df = snapshots(spark, data_dir)
    return df.select(*[c for c, _ in SNAPSHOT_COLUMNS])


def head_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five cleaned rows of the latest extract, the model's input example."""
    _, kept = kept_rows(spark, data_dir)
    return head(kept.select("customerID", "tenure", "MonthlyCharges", TOTAL_CHARGES, "Churn"), 5,
                ("customerID", "tenure", "MonthlyCharges", TOTAL_CHARGES, "Churn"))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """70/30 split of the cleaned latest extract by a seeded hash of the customer id."""
    _, kept = kept_rows(spark, data_dir)
    return kept.select("customerID", split_column("customerID", 0.3, 42).alias("split"))


def label_index_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency rank of each churn label value over the cleaned latest extract."""
    _, kept = kept_rows(spark, data_dir)
    return label_index(kept, "Churn").select("Churn", "n", "label")


# -- encoding ----------------------------------------------------------------

def _categorical(kept: DataFrame) -> list[str]:
    return list(DEFAULT_SPEC.categorical_columns(kept.schema))


def category_index_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency-ranked index of every categorical column, fitted on the latest extract."""
    _, kept = kept_rows(spark, data_dir)
    return category_index(kept, _categorical(kept)).select("column_name", "value", "n", "idx")


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator slots (last level dropped) of each one-hot column's values."""
    _, kept = kept_rows(spark, data_dir)
    idx = category_index(kept, list(DEFAULT_SPEC.one_hot))
    k = F.count(F.lit(1)).over(Window.partitionBy("column_name"))
    with_k = idx.withColumn("k", k)
    slots = F.transform(F.sequence(F.lit(0), F.col("k") - 2),
                        lambda i: F.when(i.cast("double") == F.col("idx"), 1.0).otherwise(0.0))
    return with_k.select("column_name", "value", "idx",
                         F.when(F.col("k") > 1, slots)
                         .otherwise(F.array().cast("array<double>")).alias("slots"))


def assemble_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three numeric columns of each cleaned latest row as one array."""
    _, kept = kept_rows(spark, data_dir)
    return kept.select("customerID", F.array(*[F.col(c).cast("double") for c in
                                               DEFAULT_SPEC.numeric_sources()]).alias("numeric"))


def scaler_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample deviation of each numeric column over the cleaned latest extract."""
    _, kept = kept_rows(spark, data_dir)
    cols = dict(zip(DEFAULT_SPEC.numeric, DEFAULT_SPEC.numeric_sources()))
    return numeric_statistics(kept, cols)


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric columns centred and scaled by the statistics fitted on the same rows."""
    _, kept = kept_rows(spark, data_dir)
    sources = dict(zip(DEFAULT_SPEC.numeric, DEFAULT_SPEC.numeric_sources()))
    stats = {r["column_name"]: r for r in numeric_statistics(kept, sources).collect()}
    scaler = FittedEncoder({}, {}, [(n, src, stats[n]["mean"], stats[n]["std"]) for n, src in sources.items()])
    return kept.select("customerID", F.array(*scaler.scaled_slots()).alias("scaled"))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full feature vector of every cleaned latest row, fitted on the same rows."""
    _, kept = kept_rows(spark, data_dir)
    enc = fit_encoder(kept)
    return enc.with_places(kept).select("customerID", enc.feature_column().alias("features"))


def fit_apply_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest extract encoded by the layout fitted on the earliest extract only."""
    _, _, base, cur = baseline_and_latest(spark, data_dir)
    enc = fit_encoder(base)
    return enc.with_places(cur).select("customerID", enc.feature_column().alias("features"))


def feature_slot_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column, level and kind of every slot of the layout fitted on the latest extract."""
    _, kept = kept_rows(spark, data_dir)
    enc = fit_encoder(kept)
    schema = "slot int, column_name string, value string, kind string, name string"
    return spark.createDataFrame(enc.slot_names(), schema)


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per later extract day, categorical values the earliest extract never had."""
    df = snapshots(spark, data_dir)
    first, _ = extract_bounds(df)
    kept = df.transform(with_total_charges)
    kept = kept.where(kept_condition(kept))
    cols = _categorical(kept)
    text = kept.select("extract_date", *[F.col(c).cast("string").alias(c) for c in cols])
    long = text.unpivot(["extract_date"], cols, "column_name", "value").where(F.col("value").isNotNull())
    base = long.where(F.col("extract_date") == F.lit(first)).select("column_name", "value").distinct()
    later = (long.where(F.col("extract_date") > F.lit(first))
             .groupBy("extract_date", "column_name", "value").agg(F.count(F.lit(1)).alias("n")))
    return later.join(base, ["column_name", "value"], "left_anti").select(
        "extract_date", "column_name", "value", "n")


# -- drift -------------------------------------------------------------------

def _numeric_long(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    return drift.long_format(df, DRIFT_COLUMNS, keep=keep)


def _drift_columns(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(c,) for c in DRIFT_COLUMNS], "column_name string")


def aligned_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-bin histograms of the numeric columns: earliest extract's bins, both extracts' counts."""
    _, _, base, cur = baseline_and_latest(spark, data_dir)
    return drift.aligned_histograms(_numeric_long(base), _numeric_long(cur))


def psi_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI of each numeric column, earliest against latest extract, shares floored at 1e-6."""
    _, _, base, cur = baseline_and_latest(spark, data_dir)
    h = drift.aligned_histograms(_numeric_long(base), _numeric_long(cur))
    return drift.psi(h, expected=_drift_columns(spark)).select("column_name", "psi")


def psi_unsmoothed(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI without the floor: empty bins give +inf (one side) or NaN (both sides)."""
    _, _, base, cur = baseline_and_latest(spark, data_dir)
    h = drift.aligned_histograms(_numeric_long(base), _numeric_long(cur))
    return drift.psi(h, epsilon=None, expected=_drift_columns(spark)).select("column_name", "psi")


def daily_drift_series(spark: SparkSession, data_dir: str, threshold: float = 0.2) -> DataFrame:
    """PSI of every extract day against the earliest, with the retraining decision.

    All days are binned in one pass over the table: the day is a cohort of
    the current sample, not a separate job.
    """
    df = snapshots(spark, data_dir)
    first, _ = extract_bounds(df)
    kept = with_total_charges(df)
    kept = kept.where(kept_condition(kept))
    base = _numeric_long(kept.where(F.col("extract_date") == F.lit(first)))
    cur = _numeric_long(kept, keep=("extract_date",))
    h = drift.aligned_histograms(base, cur, cohort=("extract_date",))
    columns = F.explode(F.array(*[F.lit(c) for c in DRIFT_COLUMNS])).alias("column_name")
    every = df.select("extract_date").distinct().select("extract_date", columns)
    p = drift.psi(h, cohort=("extract_date",), expected=every)
    return p.select("extract_date", "column_name", "psi",
                    drift.drift_decision(F.col("psi"), threshold).alias("retrain"))


def slot_drift(base: DataFrame, cur: DataFrame, epsilon: float | None = drift.DEFAULT_EPSILON,
               pooled: bool = False):
    """PSI of two cleaned samples encoded by the layout fitted on ``base``.

    Per feature slot by default; ``pooled=True`` puts every value of every
    slot into one sample per side and returns a single PSI (slot -1).

    Scaling moves no value to another equal-width bin, so single slots are
    binned on the unscaled numbers: rounding of the fitted statistics, which
    depends on how the rows are stored, then cannot move values on an edge.
    """
    enc = fit_encoder(base)
    binned = enc if pooled else replace(enc, numeric=[
        (name, src, 0.0, 1.0) if mean is not None and std else (name, src, mean, std)
        for name, src, mean, std in enc.numeric])
    b = drift.slots_long(enc.with_places(base).select(binned.feature_column().alias("features")))
    c = drift.slots_long(enc.with_places(cur).select(binned.feature_column().alias("features")))
    if pooled:
        b = b.withColumn("slot", F.lit(-1))
        c = c.withColumn("slot", F.lit(-1))
    h = drift.aligned_histograms(b, c, key="slot")
    return enc, drift.psi(h, key="slot", epsilon=epsilon)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI per feature slot, latest extract against the earliest, both encoded by the earliest's fit."""
    _, _, base, cur = baseline_and_latest(spark, data_dir)
    enc, p = slot_drift(base, cur)
    names = spark.createDataFrame([(s, n) for s, _, _, _, n in enc.slot_names()],
                                  "slot int, name string")
    return (p.join(F.broadcast(names), "slot", "right")
            .select(F.col("slot").cast("int").alias("slot"), "name",
                    F.coalesce(F.col("n_out_of_range"), F.lit(0)).cast("long").alias("n_out_of_range"),
                    "psi"))


# -- evaluation --------------------------------------------------------------

def _churn_label() -> "F.Column":
    return F.when(F.col("Churn") == CHURNED, 1.0).otherwise(0.0)


def _stand_in_areas(spark: SparkSession, data_dir: str, exact: bool = True) -> DataFrame:
    _, kept = kept_rows(spark, data_dir)
    scored = kept.where(F.col("MonthlyCharges").isNotNull())
    return score_areas(scored, F.col("MonthlyCharges"), _churn_label(), exact=exact)


def area_under_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC area of MonthlyCharges as a stand-in churn score on the latest extract."""
    return _stand_in_areas(spark, data_dir).select("n", "n_pos", "auc_roc")


def area_under_pr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact precision-recall area of the same stand-in score."""
    return _stand_in_areas(spark, data_dir).select("n", "n_pos", "auc_pr")


def binned_area_under_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC area from a curve reduced to at most 1000 points."""
    return _stand_in_areas(spark, data_dir, exact=False).select("n", "n_pos", "auc_roc")


# -- model fits --------------------------------------------------------------

def _cells(kept: DataFrame) -> DataFrame:
    band = F.when(F.col("tenure") < 10, F.lit("_new")).otherwise(F.lit("_old"))
    return kept.withColumn("cell", F.concat(F.col("Contract"), band)).withColumn("label", _churn_label())


def _fit_cell_model(rows: DataFrame):
    """Logistic regression on the one-hot cell alone, run to convergence.

    The fit reads one weighted row per cell and label, not every customer.
    Returns ``(cell, probability)`` pairs for every cell level seen in
    ``rows``. Probabilities are rounded to 1e-6, well inside the fit's
    accuracy, so cells with equal churn rates (two cells without churners,
    whose maximum-likelihood probability is 0) score as ties rather than in
    an order made up by the optimiser's last iteration.
    """
    cells = rows.where("cell is not null").groupBy("cell", "label").agg(F.count(F.lit(1)).alias("n"))
    # Cells with both labels come last, so the level without a slot has a finite log-odds.
    indexer = StringIndexer(inputCol="cell", outputCol="index", stringOrderType="frequencyAsc").fit(cells)
    levels = indexer.labels
    if len(levels) == 1:
        # Intercept only: the maximum-likelihood probability is the churn rate itself.
        rate = cells.agg(F.sum(F.col("label") * F.col("n")) / F.sum("n")).first()[0]
        return [(levels[0], round(float(rate), 6))]
    if not levels:
        return []
    indexed = indexer.transform(cells)
    encoded = OneHotEncoder(inputCol="index", outputCol="features").fit(indexed).transform(indexed)
    model = fit_to_convergence(encoded, weight="n")
    coefs, intercept = coefficients(model)
    rows_out = []
    for i, v in enumerate(levels):
        m = intercept + (coefs[i] if i < len(levels) - 1 else 0.0)
        rows_out.append((v, round(1.0 / (1.0 + math.exp(-m)), 6)))
    return rows_out


def cell_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per contract-and-tenure cell: rows, churners and the fitted churn probability."""
    _, kept = kept_rows(spark, data_dir)
    rows = _cells(kept)
    probs = spark.createDataFrame(_fit_cell_model(rows), "cell string, probability double")
    counts = rows.groupBy("cell").agg(F.count(F.lit(1)).alias("n"),
                                      F.sum("label").cast("long").alias("n_churn"))
    return counts.join(F.broadcast(probs), "cell").select("cell", "n", "n_churn", "probability")


def cell_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell model fitted on the earliest extract, ROC and PR areas on the latest."""
    _, _, base, cur = baseline_and_latest(spark, data_dir)
    probs = spark.createDataFrame(_fit_cell_model(_cells(base)), "cell string, probability double")
    scored = _cells(cur).join(F.broadcast(probs), "cell")
    a = score_areas(scored, "probability", "label")
    return a.select(F.col("n").alias("n_scored"), "n_pos", "auc_roc", "auc_pr")


def _coefficient_frame(spark: SparkSession, coefs: list[float], intercept: float) -> DataFrame:
    rows = [(-1, float(intercept))] + [(i, float(c)) for i, c in enumerate(coefs)]
    return spark.createDataFrame(rows, "slot int, coefficient double")


def logreg_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the ten-iteration fit on the feature job's train split."""
    from tabml.plans.jobs import feature_tables
    ft = feature_tables(spark, data_dir)
    model = fit_logistic(ft.train, label="Churn", max_iter=10)
    coefs, intercept = coefficients(model)
    return _coefficient_frame(spark, coefs, intercept)


def named_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the daily ten-iteration model next to the name of their slot.

    The fit is the one of ``logreg_fit`` (train split of the latest extract);
    the names come from the layout fitted on the same train rows, so a
    coefficient can be read as "PaymentMethod=Electronic check" or "tenure".
    """
    from tabml.plans.jobs import feature_tables
    ft = feature_tables(spark, data_dir)
    model = fit_logistic(ft.train, label="Churn", max_iter=10)
    coefs, intercept = coefficients(model)
    names = {slot: (col, kind, name) for slot, col, _, kind, name in ft.encoder.slot_names()}
    rows = [(-1, None, "intercept", "intercept", float(intercept))] + [
        (i, names[i][0], names[i][1], names[i][2], float(c)) for i, c in enumerate(coefs)]
    return spark.createDataFrame(
        rows, "slot int, column_name string, kind string, name string, coefficient double")


def separating_slots(encoded: DataFrame, enc, label: str = "label") -> bool:
    """True when a single slot or one-hot level separates the labels.

    Then the likelihood has no finite maximiser. One aggregate pass computes,
    per slot, the value range of each class and, per one-hot level, its class
    counts.
    """
    aggs = []
    w = enc.width
    for i in range(w):
        x = F.col("features")[i]
        for cls in (0.0, 1.0):
            sel = F.col(label) == cls
            aggs += [F.max(F.when(sel, x)).alias(f"mx{i}_{int(cls)}"),
                     F.min(F.when(sel, x)).alias(f"mn{i}_{int(cls)}")]
    for c, levels in enc.one_hot.items():
        for j, v in enumerate(levels):
            sel = F.col(c).cast("string") == F.lit(v)
            aggs += [F.count(F.when(sel, 1)).alias(f"lv_{c}_{j}_n"),
                     F.sum(F.when(sel, F.col(label))).alias(f"lv_{c}_{j}_p")]
    r = encoded.agg(*aggs).first().asDict()
    for i in range(w):
        mx0, mn0, mx1, mn1 = r[f"mx{i}_0"], r[f"mn{i}_0"], r[f"mx{i}_1"], r[f"mn{i}_1"]
        if None in (mx0, mn0, mx1, mn1):
            return True
        if mx0 == mn0 == mx1 == mn1:  # a constant slot separates nothing
            continue
        if mx0 <= mn1 or mx1 <= mn0:
            return True
    for c, levels in enc.one_hot.items():
        for j in range(len(levels)):
            n, p = r[f"lv_{c}_{j}_n"], r[f"lv_{c}_{j}_p"] or 0.0
            if n and (p == 0 or p == n):
                return True
    return False


def logreg_converged_fit(spark: SparkSession, data_dir: str, max_iter: int = 500) -> DataFrame:
    """Maximum-likelihood coefficients on the latest extract, or no rows if none exists."""
    _, kept = kept_rows(spark, data_dir)
    enc = fit_encoder(kept)
    encoded = enc.with_places(kept).select(*enc.one_hot.keys(), enc.feature_column().alias("features"),
                          _churn_label().alias("label"))
    if separating_slots(encoded, enc):
        return spark.createDataFrame([], "slot int, coefficient double")
    model = fit_to_convergence(encoded, max_iter=max_iter)
    coefs, intercept = coefficients(model)
    return _coefficient_frame(spark, coefs, intercept)


def extract_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the earliest extract, store transform and model, reload them, score the latest."""
    from tabml.sources.models import load_classifier, save_classifier
    from tabml.session import new_folder
    _, _, base, cur = baseline_and_latest(spark, data_dir)
    enc = fit_encoder(base)
    model = fit_logistic(enc.with_places(base).select(enc.feature_column().alias("features"),
                                     _churn_label().alias("label")), max_iter=10)
    root = new_folder(spark, "extract-scoring")
    enc.save(spark, f"{root}/transform")
    save_classifier(model, f"{root}/model")
    enc2 = FittedEncoder.load(spark, f"{root}/transform")
    model2 = load_classifier(f"{root}/model")
    scored = score_with_model(enc2.with_places(cur).select("customerID", enc2.feature_column().alias("features")), model2)
    return scored.select("customerID", "probability", "prediction")


def parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows stored as one Parquet folder per extract day, then read back."""
    from tabml.sources.sinks import read_day_folders, write_day_folders
    from tabml.session import new_folder
    df = with_total_charges(snapshots(spark, data_dir))
    kept = df.where(~charges_missing()).select("customerID", "extract_date", "source_file", "Churn",
                                                 TOTAL_CHARGES)
    path = new_folder(spark, "cleaned-extracts")
    write_day_folders(kept, path)
    return read_day_folders(spark, path).select("customerID", "extract_date", "source_file", "Churn",
                                                TOTAL_CHARGES)
