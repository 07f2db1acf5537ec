from pyspark.sql import functions as F

from tabml.plans import customers, jobs
from tabml.plans.common import extract_rows, snapshots
from tabml.sources.models import read_registry
from tabml.sources.metrics import read_run_log


def test_feature_job_from_csv(spark, sf001, tmp_dir):
    day, raw = extract_rows(spark, sf001)
    csv_cols = [c for c in raw.columns if c not in ("extract_date", "loaded_at", "source_file")]
    (raw.select(*csv_cols).coalesce(1).write.option("header", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(f"{tmp_dir}/extract"))
    ft = jobs.feature_job(spark, f"{tmp_dir}/extract", f"{tmp_dir}/train", f"{tmp_dir}/test",
                          f"{tmp_dir}/transform")
    train = spark.read.parquet(f"{tmp_dir}/train")
    test = spark.read.parquet(f"{tmp_dir}/test")
    assert {"features", "Churn"} <= set(train.columns)
    _, kept = customers.kept_rows(spark, sf001)
    assert train.count() + test.count() == kept.count()
    # The CSV read and the stored table give the same encoding.
    from_table = jobs.feature_tables(spark, sf001).rows
    a = sorted((r.customerID, r.split, r.Churn, tuple(r.features)) for r in from_table.collect())
    b = sorted((r.customerID, "train", r.Churn, tuple(r.features)) for r in train.collect()) + \
        sorted((r.customerID, "test", r.Churn, tuple(r.features)) for r in test.collect())
    assert a == sorted(b)
    assert ft.encoder.width == len(a[0][3])


def test_daily_training_and_registry(spark, sf001):
    ws = jobs.Workspace.create(spark)
    s = jobs.daily_training(spark, sf001, workspace=ws)
    assert s["n_train"] + s["n_test"] == s["n_kept"] <= s["n_raw"]
    assert 0.0 <= s["auc_roc"] <= 1.0 and 0.0 <= s["auc_pr"] <= 1.0
    reg = read_registry(spark, ws.registry).collect()
    assert sorted((r.name, r.version) for r in reg) == [("churn_features", "1"), ("churn_log_reg", "1")]
    keys = {(r.kind, r.key) for r in read_run_log(spark, ws.run_log).collect()}
    assert {("metric", "auc"), ("metric", "pr"), ("param", "maxIter")} <= keys
    examples = spark.read.parquet(ws.examples)
    assert examples.count() == 5 and {"features", "probability", "prediction"} <= set(examples.columns)
    # A second training run in the same workspace registers the next version.
    import uuid
    jobs.training_job(spark, ws.train, ws.test, jobs.Workspace(ws.root, uuid.uuid4().hex))
    versions = read_registry(spark, ws.registry).where("name = 'churn_log_reg'").collect()
    assert sorted(r.version for r in versions) == ["1", "2"]


def test_gate_both_ways(spark, sf001):
    assert not jobs.retrain_decision(0.2) and jobs.retrain_decision(float("inf"))
    assert not jobs.retrain_decision(float("nan")) and not jobs.retrain_decision(None)
    no = jobs.drift_gated_retrain(spark, sf001, threshold=1e9).first()
    assert no.retrain is False and no.trained is False
    yes = jobs.drift_gated_retrain(spark, sf001, threshold=0.0).first()
    assert yes.retrain is True and yes.trained is True


def test_extract_scoring_is_learned(spark, data_root):
    d = f"{data_root}/sf0.1"
    scored = customers.extract_scoring(spark, d)
    from tabml.operators.areas import score_areas
    _, _, _, cur = customers.baseline_and_latest(spark, d)
    labels = cur.select("customerID", F.when(F.col("Churn") == "Yes", 1.0).otherwise(0.0).alias("y"))
    assert scored.count() == cur.count()
    # One label per customer and day, so joining on the id is enough.
    j = scored.join(labels.dropDuplicates(["customerID"]), "customerID")
    assert score_areas(j, "probability", "y").first().auc_roc >= 0.70


def test_parquet_scan_names_missing_column(spark, tmp_dir, sf001):
    snapshots(spark, sf001).drop("Contract").write.parquet(f"{tmp_dir}/bad")
    from tabml.sources.snapshots import SchemaMismatch, read_snapshots
    try:
        read_snapshots(spark, f"{tmp_dir}/bad")
        raise AssertionError("expected a schema error")
    except SchemaMismatch as e:
        assert "Contract" in str(e)


def test_command_line(spark, sf001, tmp_dir, capsys):
    from tabml import cli
    _, raw = extract_rows(spark, sf001)
    csv_cols = [c for c in raw.columns if c not in ("extract_date", "loaded_at", "source_file")]
    (raw.select(*csv_cols).coalesce(1).write.option("header", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(f"{tmp_dir}/in"))
    assert cli.main(["features", f"{tmp_dir}/in", f"{tmp_dir}/train", f"{tmp_dir}/test"]) == 0
    assert cli.main(["train", f"{tmp_dir}/train", f"{tmp_dir}/test",
                     "--workspace", f"{tmp_dir}/ws"]) == 0
    out = capsys.readouterr().out
    assert '"version": "1"' in out
    assert read_registry(spark, f"{tmp_dir}/ws/registry").count() == 1


def test_stored_models_load_back_exactly(spark, sf001):
    from tabml.plans.serving import model_save_load, versions
    stored = {(r.name, r.version): (list(r.coefficients), r.intercept)
              for r in versions(spark, sf001).where("coefficients is not null").collect()}
    loaded = {(r.name, r.version): (list(r.coefficients), r.intercept)
              for r in model_save_load(spark, sf001).collect()}
    assert loaded == stored


def test_test_rows_do_not_change_the_fit(spark, sf001):
    from tabml.operators.prep import split_column
    _, raw = extract_rows(spark, sf001)
    a = jobs.build_feature_tables(raw)
    # Made-up change to the test rows only: every test customer's charges are doubled.
    is_test = split_column("customerID") == "test"
    changed = raw.withColumn("MonthlyCharges",
                             F.when(is_test, F.col("MonthlyCharges") * 2).otherwise(F.col("MonthlyCharges")))
    b = jobs.build_feature_tables(changed)
    assert a.encoder == b.encoder


def test_named_coefficients_cover_every_slot(spark, sf001):
    rows = customers.named_coefficients(spark, sf001).collect()
    width = jobs.feature_tables(spark, sf001).encoder.width
    assert sorted(r.slot for r in rows) == list(range(-1, width))
    assert all(r.name for r in rows)


def test_training_job_learns_churn(spark, data_root):
    assert jobs.churn_training_job_query(spark, f"{data_root}/sf0.1").first().auc_roc >= 0.70


def test_drift_between_two_feature_tables(spark, tmp_dir, capsys):
    import json
    from tabml import cli
    old = [([float(i % 10), 1.0],) for i in range(100)]
    new = [([float(i % 5), 1.0],) for i in range(100)]
    for name, rows in (("old", old), ("new", new)):
        spark.createDataFrame(rows, "features array<double>").write.parquet(f"{tmp_dir}/{name}")
    assert cli.main(["drift-tables", f"{tmp_dir}/old", f"{tmp_dir}/new", "--workspace", f"{tmp_dir}/ws"]) == 0
    got = json.loads(capsys.readouterr().out.splitlines()[-1])
    # Five bins go from a tenth to a fifth, five from a tenth to nothing (floored).
    import math
    want = 5 * 0.1 * math.log(2) + 5 * (0.1 - 1e-6) * math.log(0.1 / 1e-6)
    assert got["worst_slot"] == 0 and abs(got["psi"] - want) < 1e-9


def test_extract_csv_with_known_schema(spark, sf001, tmp_dir):
    from tabml.sources.snapshots import csv_schema, read_extract_csv
    _, raw = extract_rows(spark, sf001)
    csv_cols = [c for c in raw.columns if c not in ("extract_date", "loaded_at", "source_file")]
    (raw.select(*csv_cols).coalesce(1).write.option("header", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(f"{tmp_dir}/x"))
    inferred = read_extract_csv(spark, f"{tmp_dir}/x")
    given = read_extract_csv(spark, f"{tmp_dir}/x", csv_schema())
    assert inferred.schema.simpleString() == given.schema.simpleString()
    assert sorted(map(tuple, inferred.collect())) == sorted(map(tuple, given.collect()))


def test_command_line_drift_and_gate(spark, sf001, tmp_dir, capsys):
    import json
    from tabml import cli
    assert cli.main(["drift", sf001, "--workspace", f"{tmp_dir}/ws"]) == 0
    report = spark.read.schema("psi double").json(f"{tmp_dir}/ws/runs/*/drift_report").first()
    assert cli.main(["gate", sf001, "--threshold", "1e9"]) == 0
    lines = [json.loads(line) for line in capsys.readouterr().out.splitlines() if line.startswith("{")]
    assert abs(lines[0]["psi"] - report.psi) < 1e-12
    assert lines[1]["retrain"] is False and lines[1]["trained"] is False
