"""Scoring raw customer extracts with the registered production model.

The model version decides which training run's encoding applies, so a newly
promoted version brings its own encoding along and nothing is fitted here.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabml.operators.areas import area_partitions, score_areas
from tabml.operators.effects import category_effects, model_margins, number_effects
from tabml.operators.encoding import FittedEncoder
from tabml.operators.logreg import literal_margin, prediction, probability
from tabml.operators.prep import with_total_charges
from tabml.operators.promotions import live_switches, switch_effects
from tabml.operators.scoring import DEFAULT_MODEL, latest_production
from tabml.plans.common import extract_rows, snapshots
from tabml.schema import TOTAL_CHARGES
from tabml.sources.tables import read_table


def source_column(column: str) -> str:
    """The extract's column behind a feature; charges to date are used as coerced."""
    return TOTAL_CHARGES if column == "TotalCharges" else column


def stored_slots(transform: list) -> tuple[list[Column], Column]:
    """Feature slots of a stored encoding in order, and whether a row has every value they need."""
    slots, complete = [], F.lit(True)
    for part in sorted(transform, key=lambda r: r["position"]):
        column = source_column(part["column_name"])
        complete = complete & F.col(column).isNotNull()
        if part["kind"] == "one_hot":
            slots += FittedEncoder({column: part["levels"]}, {}, []).one_hot_slots(column)
        elif part["kind"] == "ordinal":
            slots.append(FittedEncoder({}, {column: part["levels"]}, []).ordinal_slot(column))
        else:
            number = F.col(column).cast("double")
            complete = complete & ~F.isnan(number) & (F.abs(number) != float("inf"))
            slots += FittedEncoder({}, {}, [(column, column, part["mean"], part["std"])]).scaled_slots()
    return slots, complete


@dataclass(frozen=True)
class StoredModel:
    """A registered version with the encoding of the training run it comes from."""

    name: str
    version: str
    coefficients: list[float]
    intercept: float
    transform: list

    @property
    def width(self) -> int:
        """Slots that the encoding fills: one a column, and one less than its levels for a one-hot column."""
        return len(self.slot_columns())

    def features(self) -> Column:
        """Feature array of an extract row with coerced charges, null where a value is missing or not finite."""
        slots, complete = stored_slots(self.transform)
        return F.when(complete, F.array(*slots))

    def margin(self) -> Column:
        return literal_margin(self.features(), self.coefficients, self.intercept)

    def slot_columns(self) -> list[str]:
        """The extract column behind each slot."""
        return [p["column_name"] for p in sorted(self.transform, key=lambda r: r["position"])
                for _ in range(max(len(p["levels"]) - 1, 0) if p["kind"] == "one_hot" else 1)]


def registered_models(versions: DataFrame, transforms: DataFrame) -> list[StoredModel]:
    """All registered versions with weights and an encoding of the same width, by name and version."""
    parts: dict[str, list] = {}
    for row in transforms.collect():
        parts.setdefault(row["run_id"], []).append(row)
    weighted = versions.where(F.col("coefficients").isNotNull() & F.col("intercept").isNotNull()).orderBy("name", "version").collect()
    models = [StoredModel(r["name"], r["version"], list(r["coefficients"]), r["intercept"], parts.get(r["run_id"], [])) for r in weighted]
    return [m for m in models if m.transform and m.width == len(m.coefficients)]


def column_effects(models: list[StoredModel]) -> dict[str, Column]:
    """What each column of an extract row, with coerced charges, adds to the margin of each of ``models``, as an array."""
    parts: dict[str, dict[int, tuple]] = {}
    for k, model in enumerate(models):
        first = 0
        for part in sorted(model.transform, key=lambda r: r["position"]):
            width = max(len(part["levels"]) - 1, 0) if part["kind"] == "one_hot" else 1
            parts.setdefault(part["column_name"], {})[k] = part, model.coefficients[first : first + width]
            first += width
    effects = {}
    for column, of_model in parts.items():
        numeric = {part["kind"] == "scaled" for part, _ in of_model.values()}
        if len(numeric) > 1:
            raise ValueError(f"column {column} is a number to some models and a category to others")
        build = number_effects if numeric.pop() else category_effects
        effects[column] = build(source_column(column), [of_model.get(k) for k in range(len(models))])
    return effects


def all_margins(models: list[StoredModel]) -> Column:
    """Margin of an extract row, with coerced charges, under each of ``models``, each with its own encoding."""
    return model_margins([m.intercept for m in models], list(column_effects(models).values()))


def production_model(versions: DataFrame, transforms: DataFrame, name: str = DEFAULT_MODEL) -> StoredModel:
    """The newest production version of ``name`` with its run's encoding.

    Raises if the model or its encoding is missing or their widths differ.
    """
    model = latest_production(versions.where(F.col("name") == name)).first()
    if model is None or model["version"] is None or model["coefficients"] is None or model["intercept"] is None:
        raise ValueError(f"{name} has no production version with coefficients")
    run = versions.where((F.col("name") == name) & (F.col("version") == model["version"])).select("run_id").first()["run_id"]
    stored = StoredModel(name, model["version"], list(model["coefficients"]), model["intercept"],
                         transforms.where(F.col("run_id") == run).collect())
    if stored.width != len(stored.coefficients):
        raise ValueError(f"the encoding of run {run} fills {stored.width} slots, the model has {len(stored.coefficients)}")
    return stored


def score_extract(rows: DataFrame, versions: DataFrame, transforms: DataFrame, name: str = DEFAULT_MODEL) -> DataFrame:
    """Score raw extract rows with the newest production version of ``name`` and its run's encoding.

    Every row is kept; one with a null or non-finite feature has null results.
    Raises if the model or its encoding is missing or their widths differ.
    """
    model = production_model(versions, transforms, name)
    scored = with_total_charges(rows).select("customerID", F.lit(model.version).alias("model_version"), model.margin().alias("margin"))
    chance = probability(F.col("margin"))
    return scored.select("*", chance.alias("probability"), F.when(F.col("margin").isNotNull(), prediction(chance)).alias("prediction"))


def production_extract_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn probability of every row of the latest extract by the production model."""
    _, rows = extract_rows(spark, data_dir)
    return score_extract(rows, read_table(spark, data_dir, "model_versions"), read_table(spark, data_dir, "run_transforms"))


def promotion_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every switch of a model's live version with the predictions it flips over all logged request rows."""
    changes, versions, requests = (read_table(spark, data_dir, t) for t in ("stage_changes", "model_versions", "score_requests"))
    switches = live_switches(changes)
    return switch_effects(switches, versions, requests).select(
        "name", "switched_at", "old_version", "new_version", "n_rows", "n_to_churn", "n_from_churn", "mean_change")


def leavers_ahead(snapshots: DataFrame, days: int = 7) -> DataFrame:
    """Customers who have not left, by extract day, with ``leaves``: whether a later extract within ``days`` says they have.

    A customer's row loaded last stands for the day. Days whose next ``days``
    are not all covered by the extracts are left out. Only the days of one
    customer are looked at together.
    """
    last = snapshots.agg(F.max("extract_date")).first()[0]
    rest = [c for c in snapshots.columns if c not in ("customerID", "extract_date", "loaded_at", "source_file")]
    left = F.col("Churn") == "Yes"
    by_day = snapshots.groupBy("customerID", "extract_date").agg(
        F.max_by(F.struct(*rest), F.struct("loaded_at", "source_file")).alias("row"), F.max(left).alias("left"))
    ahead = Window.partitionBy("customerID").orderBy(F.unix_date("extract_date")).rangeBetween(1, days)
    return (by_day.withColumn("leaves", F.coalesce(F.max("left").over(ahead), F.lit(False)))
            .where(F.col("extract_date") <= F.date_sub(F.lit(last), days)).where("row.Churn <> 'Yes'")
            .select("customerID", "extract_date", "leaves", "row.*"))


def churn_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every registered model and extract day, how well it ranks the customers who leave within the next week.

    One projection scores a customer with all models, each with its own encoding.
    Customers are dealt to tasks by how many scores that makes.
    """
    snaps = snapshots(spark, data_dir)
    models = registered_models(read_table(spark, data_dir, "model_versions"), read_table(spark, data_dir, "run_transforms"))
    names = spark.createDataFrame([(k, m.name, m.version) for k, m in enumerate(models)], "model int, name string, version string")
    partitions = area_partitions(spark, snaps.count() * len(models))
    customers = with_total_charges(leavers_ahead(snaps.repartition(partitions, "customerID")))
    scored = customers.select("extract_date", F.col("leaves").cast("double").alias("label"), F.posexplode(all_margins(models)).alias("model", "margin"))
    areas = score_areas(scored, "margin", "label", group=("model", "extract_date"), partitions=partitions)
    last = F.date_sub(F.lit(snaps.agg(F.max("extract_date")).first()[0]), 7)
    days = snaps.select("extract_date").where(F.col("extract_date") <= last).distinct()
    every = days.withColumn("model", F.explode(F.array(*[F.lit(k) for k in range(len(models))]).cast("array<int>")))
    return (every.join(areas, ["model", "extract_date"], "left").join(F.broadcast(names), "model").fillna(0, ["n", "n_pos"])
            .select("name", "version", "extract_date", "n", "n_pos", "auc_roc"))
