import math

import pytest
from pyspark.sql import functions as F

from tabml.plans.production import production_extract_scoring, score_extract
from tabml.sources.tables import read_table


def _by_hand(row, charges, parts, coefs, intercept):
    slots = []
    for p in parts:
        value = charges if p["column_name"] == "TotalCharges" else row[p["column_name"]]
        if value is None or (p["kind"] == "scaled" and not math.isfinite(value)):
            return None
        text = str(value)
        if p["kind"] == "one_hot":
            slots += [float(text == level) for level in p["levels"][:-1]]
        elif p["kind"] == "ordinal":
            slots.append(float(p["levels"].index(text) if text in p["levels"] else len(p["levels"])))
        else:
            slots.append((value - p["mean"]) / p["std"] if p["std"] else 0.0)
    return intercept + sum(c * s for c, s in zip(coefs, slots, strict=True))


def test_extract_is_scored_with_the_stored_encoding(spark, sf001):
    got = production_extract_scoring(spark, sf001)
    model = got.select("model_version").distinct().collect()
    assert len(model) == 1
    version = read_table(spark, sf001, "model_versions").where(
        (F.col("name") == "churn_log_reg") & (F.col("version") == model[0][0])).first()
    parts = read_table(spark, sf001, "run_transforms").where(F.col("run_id") == version["run_id"]).orderBy("position").collect()
    snaps = read_table(spark, sf001, "customer_snapshots")
    last = snaps.agg(F.max("extract_date")).first()[0]
    rows = snaps.where(F.col("extract_date") == last).collect()

    def number(text):
        try:
            return float((text or "").strip())
        except ValueError:
            return None

    plain = [r for r in rows if "," not in (r["TotalCharges"] or "")]
    want = sorted((r["customerID"], _by_hand(r, number(r["TotalCharges"]), parts, version["coefficients"], version["intercept"]))
                  for r in plain if number(r["TotalCharges"]) is not None)
    ids = {c for c, _ in want}
    have = sorted((r["customerID"], r["margin"]) for r in got.collect() if r["customerID"] in ids)
    assert got.count() == len(rows)
    assert [c for c, _ in have] == [c for c, _ in want]
    assert all((a is None) == (b is None) and (a is None or abs(a - b) < 1e-9)
               for (_, a), (_, b) in zip(have, want, strict=True))


def test_promoted_version_is_used_and_a_missing_one_fails(spark, sf001):
    versions, transforms = (read_table(spark, sf001, t) for t in ("model_versions", "run_transforms"))
    rows = read_table(spark, sf001, "customer_snapshots").limit(5)
    own = versions.where("name = 'churn_log_reg' and size(coefficients) = 23")
    for version in sorted(r["version"] for r in own.collect())[:2]:
        stage = F.when(F.col("version") == version, "Production").otherwise("Archived")
        promoted = own.withColumn("tags", F.create_map(F.lit("stage"), stage))
        assert {r["model_version"] for r in score_extract(rows, promoted, transforms).collect()} == {version}
    with pytest.raises(ValueError):
        score_extract(rows, own.where("false"), transforms)
