"""What drives the production model's scores, and which customer groups it serves badly."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.operators.areas import area_partitions, score_areas
from tabml.operators.logreg import probability
from tabml.operators.prep import with_total_charges
from tabml.plans.common import extract_rows
from tabml.plans.production import column_effects, production_model, source_column
from tabml.schema import DEFAULT_SPEC
from tabml.sources.tables import read_table

SEGMENT = "of int, value_1 string, value_2 string"


def _production(spark: SparkSession, data_dir: str):
    return production_model(read_table(spark, data_dir, "model_versions"), read_table(spark, data_dir, "run_transforms"))


def churn_reasons(spark: SparkSession, data_dir: str, most: int = 3) -> DataFrame:
    """For every current customer, the columns that raise the production model's score most above the average customer's.

    A customer's row loaded last stands for the customer. The averages are one
    row; all else happens within a customer's row.
    """
    model = _production(spark, data_dir)
    _, raw = extract_rows(spark, data_dir)
    columns = [p["column_name"] for p in sorted(model.transform, key=lambda r: r["position"])]
    rows = with_total_charges(raw)
    last = rows.groupBy("customerID").agg(F.max_by(F.struct(*{source_column(c) for c in columns}), F.struct("loaded_at", "source_file")).alias("row"))
    effects = column_effects([model])
    scored = (last.select("customerID", "row.*")
              .select("customerID", *[F.col(source_column(c)).cast("string").alias(f"value_{k}") for k, c in enumerate(columns)],
                      *[effects[c][0].alias(f"effect_{k}") for k, c in enumerate(columns)])
              .dropna(subset=[f"effect_{k}" for k in range(len(columns))]))
    means = scored.agg(*[F.avg(f"effect_{k}") for k in range(len(columns))]).first()
    reasons = F.array(*[F.struct((F.lit(means[k] or 0.0) - F.col(f"effect_{k}")).alias("below"), F.lit(k).alias("position"),
                                 F.lit(c).alias("column_name"), F.col(f"value_{k}").alias("value")) for k, c in enumerate(columns)])
    strongest = F.slice(F.sort_array(F.filter(reasons, lambda r: r["below"] < -1e-9)), 1, most)
    return scored.select("customerID", F.posexplode(strongest).alias("place", "r")).select(
        "customerID", (F.col("place") + 1).cast("int").alias("rank"), "r.column_name", "r.value", (-F.col("r.below")).alias("effect"))


def segment_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranking quality and mean predicted churn of the production model for every category value and pair of values.

    A row takes part in the segment of all rows, one for each category column
    and one for each pair of them. Rows are dealt to tasks before they are
    repeated for their segments, by how many that makes.
    """
    model = _production(spark, data_dir)
    _, raw = extract_rows(spark, data_dir)
    columns = DEFAULT_SPEC.categorical_columns(raw.schema)
    text = {c: F.col(c).cast("string") for c in columns}

    kinds = [(), *[(c,) for c in columns], *combinations(columns, 2)]
    # Each repeated row carries the number of its columns instead of their names.
    segments = F.array(*[F.to_json(F.struct(F.lit(k).alias("of"), *[text[c].alias(f"value_{i}") for i, c in enumerate(of, 1)]))
                         for k, of in enumerate(kinds)])
    partitions = area_partitions(spark, raw.count() * len(kinds))
    rows = (with_total_charges(raw).withColumn("margin", model.margin()).where("margin is not null").repartition(partitions)
            .select("margin", (F.col("Churn") == "Yes").cast("double").alias("label"), F.explode(segments).alias("segment")))
    means = rows.groupBy("segment").agg(F.avg(probability(F.col("margin"))).alias("mean_probability"))
    areas = score_areas(rows, "margin", "label", group=("segment",), partitions=partitions)
    named = [F.array(*[F.lit(of[i] if len(of) > i else None).cast("string") for of in kinds])[F.col("s.of")].alias(f"column_{i + 1}")
             for i in range(2)]
    return (areas.join(means, "segment").withColumn("s", F.from_json("segment", SEGMENT))
            .select(named[0], "s.value_1", named[1], "s.value_2", "n", "n_pos", "mean_probability", "auc_roc"))
