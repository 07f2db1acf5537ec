import math

import numpy as np
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from tabml.operators import drift


def _long(spark, values, key="f"):
    return spark.createDataFrame([(key, None if v is None else float(v)) for v in values],
                                 "column_name string, value double")


def _hist(spark, base, cur):
    h = drift.aligned_histograms(_long(spark, base), _long(spark, cur))
    return sorted(h.collect(), key=lambda r: r.bin)


def test_on_edge_values_go_up(spark):
    rows = _hist(spark, [0.0, 0.3, 1.0], [0.0, 0.3, 1.0])
    counts = [r.n_baseline for r in rows]
    assert counts[0] == 1 and counts[2] == 1 and counts[9] == 1 and sum(counts) == 3


def test_constant_baseline_widens(spark):
    rows = _hist(spark, [2.0, 2.0], [2.0])
    assert rows[0].lower == 1.5 and rows[9].upper == 2.5
    assert rows[5].n_baseline == 2 and rows[5].n_current == 1


def test_out_of_range_and_nan_not_counted(spark):
    rows = _hist(spark, [0.0, 1.0], [-1.0, 0.5, 2.0, float("nan"), None])
    assert sum(r.n_current for r in rows) == 1
    assert rows[0].n_out_of_range == 2


def test_counts_match_numpy(spark):
    rng = np.random.default_rng(7)
    base = np.round(rng.normal(50, 20, 2000), 1)
    cur = np.round(rng.normal(55, 25, 1500), 1)
    rows = _hist(spark, base.tolist(), cur.tolist())
    nb, edges = np.histogram(base, bins=10)
    inside = cur[(cur >= edges[0]) & (cur <= edges[-1])]
    nc, _ = np.histogram(inside, bins=edges)
    assert [r.n_baseline for r in rows] == nb.tolist()
    assert [r.n_current for r in rows] == nc.tolist()
    assert [r.lower for r in rows] == edges[:-1].tolist()


def _psi_from_counts(spark, e_counts, a_counts, epsilon):
    hist = spark.createDataFrame(
        [("f", i, float(e), float(a), sum(e_counts), sum(a_counts), 0)
         for i, (e, a) in enumerate(zip(e_counts, a_counts))],
        "column_name string, bin int, ne double, na double, te long, ta long, n_out_of_range long")
    hist = hist.select("column_name", "bin", F.col("ne").alias("n_baseline"),
                       F.col("na").alias("n_current"),
                       (F.col("ne") / F.col("te")).alias("share_baseline"),
                       (F.col("na") / F.col("ta")).alias("share_current"), "n_out_of_range")
    return drift.psi(hist, epsilon=epsilon).first().psi


def test_psi_golden(spark):
    assert round(_psi_from_counts(spark, [5, 5], [6, 4], 1e-6), 6) == 0.040547
    assert round(_psi_from_counts(spark, [5, 5], [8, 2], 1e-6), 6) == 0.415888
    assert round(_psi_from_counts(spark, [5, 5], [10, 0], 1e-6), 6) == 6.907742
    assert _psi_from_counts(spark, [5, 5], [10, 0], None) == math.inf
    assert _psi_from_counts(spark, [5, 0, 5], [5, 0, 5], 1e-6) == 0.0
    assert math.isnan(_psi_from_counts(spark, [5, 0, 5], [5, 0, 5], None))


def test_psi_null_when_a_side_is_empty(spark):
    h = drift.aligned_histograms(_long(spark, [1.0, 2.0]), _long(spark, [5.0]))
    assert drift.psi(h).first().psi is None


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(-50, 50), min_size=2, max_size=40))
def test_psi_of_a_sample_against_itself_is_zero(spark, values):
    h = drift.aligned_histograms(_long(spark, values), _long(spark, values))
    assert drift.psi(h).first().psi == 0.0


def test_decision(spark):
    df = spark.createDataFrame([(0.2,), (0.2000001,), (float("inf"),), (float("nan"),), (None,)],
                               "psi double")
    got = [r[0] for r in df.select(drift.drift_decision(F.col("psi"))).collect()]
    assert got == [False, True, True, False, False]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.floats(-1e6, 1e6), min_size=2, max_size=40),
       st.lists(st.floats(-1e6, 1e6), min_size=1, max_size=40))
def test_psi_is_never_negative(spark, base, cur):
    h = drift.aligned_histograms(_long(spark, base), _long(spark, cur))
    p = drift.psi(h).first().psi
    assert p is None or p >= 0.0


def test_pooled_slot_drift(spark, sf001):
    from tabml.plans.customers import baseline_and_latest, slot_drift
    _, _, base, cur = baseline_and_latest(spark, sf001)
    enc, p = slot_drift(base, cur, pooled=True)
    rows = p.collect()
    assert len(rows) == 1 and rows[0].slot == -1 and rows[0].psi >= 0.0


def test_expected_features_without_values_have_null_psi(spark):
    from tabml.operators import drift
    rows = spark.createDataFrame([("a", 1.0), ("a", 2.0)], "column_name string, value double")
    expected = spark.createDataFrame([("a",), ("b",)], "column_name string")
    got = {r.column_name: r.psi for r in drift.psi(drift.aligned_histograms(rows, rows), expected=expected).collect()}
    assert got == {"a": 0.0, "b": None}


def test_slot_drift_does_not_depend_on_the_files(spark, sf001, tmp_dir):
    from tabml.plans import customers
    snaps = spark.read.parquet(f"{sf001}/customer_snapshots.parquet")
    want = {r.column_name: r.psi for r in customers.psi_query(spark, sf001).collect()}
    for files in (1, 7):
        snaps.repartition(files).write.parquet(f"{tmp_dir}/{files}/customer_snapshots.parquet")
        got = {r.name: r.psi for r in customers.feature_drift(spark, f"{tmp_dir}/{files}").collect()}
        assert abs(got["tenure"] - want["tenure"]) < 1e-12


def test_served_drift_reports_every_slot_and_reads_two_weeks(spark, sf001, tmp_dir):
    from tabml.plans import serving
    plan = serving._served_rows(spark, sf001)._jdf.queryExecution().toString()
    assert "GreaterThanOrEqual(received_at" in plan
    late = serving.requests(spark, sf001).where("received_at >= '2026-03-20'")
    late.write.parquet(f"{tmp_dir}/score_requests.parquet")
    rows = serving.served_feature_drift(spark, tmp_dir).collect()
    assert sorted(r.slot for r in rows) == list(range(23)) and all(r.psi is None for r in rows)
    assert [r.psi for r in serving.pooled_feature_psi(spark, tmp_dir).collect()] == [None]
