import pytest
from pyspark.sql import functions as F

from tabml.plans.challenger import Registry, challenge_production
from tabml.plans.common import extract_rows
from tabml.plans.jobs import Workspace, feature_table_psi
from tabml.plans.production import score_extract
from tabml.sources.metrics import read_run_log
from tabml.sources.models import load_classifier, read_registry


def test_better_challenger_scores_the_next_run(spark, sf001):
    ws = Workspace.create(spark)
    registry = Registry.copy_of(spark, sf001, ws)
    _, raw = extract_rows(spark, sf001)
    before = read_registry(spark, registry.versions).count()
    challenger, champion = challenge_production(spark, raw, registry, ws)
    assert challenger[:2] == ("challenger", "13") and champion[:2] == ("champion", "10")
    assert challenger[2] == champion[2] > 50 and champion[5] is False
    assert challenger[5] == (challenger[3] > champion[3])

    versions, transforms = read_registry(spark, registry.versions), spark.read.parquet(registry.transforms)
    assert versions.count() == before + 1
    used = {r.model_version for r in score_extract(raw, versions, transforms).select("model_version").distinct().collect()}
    assert used == {"13" if challenger[5] else "10"}
    promoted = versions.withColumn("tags", F.when(F.col("version") == "13", F.create_map(F.lit("stage"), F.lit("Production"))))
    scored = {r.customerID: r.probability for r in score_extract(raw, promoted, transforms).where("probability is not null").collect()}
    examples = spark.read.parquet(f"{ws.examples}/test_predictions").collect()
    assert len(examples) == 5 and all(abs(scored[r.customerID] - r.probability) < 1e-12 for r in examples)
    assert spark.read.parquet(f"{ws.examples}/train_rows").count() == 5
    row = versions.where("version = '13'").first()
    assert load_classifier(ws.model).coefficients.toArray().tolist() == list(row.coefficients) and row.run_id == ws.run_id
    log = {r.key: r.value for r in read_run_log(spark, ws.run_log).collect()}
    assert (log["auc"], log["pr"], log["maxIter"]) == (challenger[3], challenger[4], 10.0)


def test_first_model_is_promoted(spark, sf001):
    ws = Workspace.create(spark)
    registry = Registry.copy_of(spark, sf001, ws)
    _, raw = extract_rows(spark, sf001)
    rows = challenge_production(spark, raw, registry, ws, name="new_model")
    assert [(r[0], r[1], r[5]) for r in rows] == [("challenger", "1", True)]


def test_feature_tables_must_fit_together(spark, tmp_dir):
    rows = [(k, [float(k), float(k % 3), 1.0]) for k in range(50)]
    tables = {"a": rows, "b": rows[::-1] + [(99, None)], "narrow": [(1, [1.0])], "mixed": [*rows, (1, [1.0])], "none": []}
    for name, data in tables.items():
        spark.createDataFrame(data, "k int, features array<double>").repartition(3).write.parquet(f"{tmp_dir}/{name}")
    same = feature_table_psi(spark, f"{tmp_dir}/a", f"{tmp_dir}/b").collect()
    assert sorted((r.slot, r.psi, r.n_baseline, r.n_current) for r in same) == [(k, 0.0, 50, 50) for k in range(3)]
    assert [r.psi for r in feature_table_psi(spark, f"{tmp_dir}/a", f"{tmp_dir}/none").collect()] == [None] * 3
    for other in ("narrow", "mixed"):
        with pytest.raises(ValueError):
            feature_table_psi(spark, f"{tmp_dir}/a", f"{tmp_dir}/{other}")
