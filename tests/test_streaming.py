import os
import uuid

from pyspark.sql import functions as F

from tabml.operators.scoring import latest_production, score_rows, validate_requests
from tabml.sources.models import promote_version
from tabml.sources.tables import table_path
from tabml.streaming import windows
from tabml.streaming.scoring import SCORED_SCHEMA, ProductionModels, start_scoring
from tabml.streaming.sinks import latest_per_key, read_batches


def _land(spark, sf001, landing, lo, hi):
    reqs = spark.read.parquet(table_path(sf001, "score_requests"))
    day = F.dayofmonth("received_at")
    reqs.where((day >= lo) & (day < hi)).write.mode("append").parquet(landing)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_equals_batch_across_restart(spark, sf001, tmp_dir):
    landing, sink, ckpt = f"{tmp_dir}/landing", f"{tmp_dir}/sink", f"{tmp_dir}/ckpt"
    registry = table_path(sf001, "model_versions")
    _land(spark, sf001, landing, 1, 8)
    _land(spark, sf001, landing, 8, 15)
    start_scoring(spark, landing, registry, sink, ckpt, max_files_per_trigger=1).awaitTermination()
    # Stop, more files land, restart from the same checkpoint.
    _land(spark, sf001, landing, 15, 32)
    start_scoring(spark, landing, registry, sink, ckpt, max_files_per_trigger=1).awaitTermination()
    cols = [c.split()[0] for c in SCORED_SCHEMA.split(", ")]
    streamed = read_batches(spark, sink, SCORED_SCHEMA)
    assert streamed.select("batch_id").distinct().count() >= 3
    reqs = spark.read.parquet(table_path(sf001, "score_requests"))
    batch = score_rows(validate_requests(reqs, latest_production(spark.read.parquet(registry))))
    assert _rows(streamed.select(*cols)) == _rows(batch.select(*cols))


def test_failed_reload_keeps_models(spark, sf001, tmp_dir):
    models = ProductionModels(spark, table_path(sf001, "model_versions"))
    assert models.refresh()
    before = models.frame().collect()
    models.registry_path = f"{tmp_dir}/missing"
    assert not models.refresh()
    assert models.frame().collect() == before
    fresh = ProductionModels(spark, f"{tmp_dir}/missing")
    try:
        fresh.refresh()
        raised = False
    except Exception:
        raised = True
    assert raised


def test_request_rate_stream_equals_batch(spark, sf001, tmp_dir):
    landing = f"{tmp_dir}/landing"
    _land(spark, sf001, landing, 1, 15)
    _land(spark, sf001, landing, 15, 32)
    q = windows.start_windowed(spark, landing, windows.request_rate, f"{tmp_dir}/sink",
                               f"{tmp_dir}/ckpt")
    q.awaitTermination()
    got = latest_per_key(read_batches(spark, f"{tmp_dir}/sink"), ["window_start", "client_id"])
    reqs = spark.read.parquet(table_path(sf001, "score_requests"))
    rows = F.when(F.col("features").isNull(), 0).otherwise(F.size("features"))
    want = (reqs.groupBy(F.window("received_at", "5 minutes").start.alias("window_start"), "client_id")
            .agg(F.count(F.lit(1)).alias("n_requests"), F.sum(rows).cast("long").alias("n_rows")))
    cols = ["window_start", "client_id", "n_requests", "n_rows"]
    assert _rows(got.select(*cols)) == _rows(want.select(*cols))


def test_watermark_drops_rows_that_arrive_too_late(spark, tmp_dir):
    import datetime as dt
    landing = f"{tmp_dir}/landing"
    schema = ("request_id long, sent_at timestamp, received_at timestamp, client_id string, "
              "model_name string, customer_id string, features array<array<double>>")
    t0 = dt.datetime(2026, 3, 1, 12, 0, 0)
    # Made-up requests: a first file advances the watermark to 12:00 - 1h.
    first = [(1, t0, t0, "c", None, None, None), (2, t0 - dt.timedelta(minutes=30), t0, "c", None,
                                                   None, None)]
    # Second file: one row within the hour, one sent two hours before the watermark.
    second = [(3, t0 - dt.timedelta(minutes=50), t0, "c", None, None, None),
              (4, t0 - dt.timedelta(hours=3), t0, "c", None, None, None)]
    spark.createDataFrame(first, schema).coalesce(1).write.mode("append").parquet(landing)
    q = windows.start_windowed(spark, landing, windows.send_time_counts, f"{tmp_dir}/sink",
                               f"{tmp_dir}/ckpt")
    q.awaitTermination()
    spark.createDataFrame(second, schema).coalesce(1).write.mode("append").parquet(landing)
    q = windows.start_windowed(spark, landing, windows.send_time_counts, f"{tmp_dir}/sink",
                               f"{tmp_dir}/ckpt")
    q.awaitTermination()
    got = latest_per_key(read_batches(spark, f"{tmp_dir}/sink"), ["window_start"])
    counts = {r.window_start: r.n_requests for r in got.collect()}
    assert counts.get(t0 - dt.timedelta(hours=3)) is None
    assert counts[t0 - dt.timedelta(minutes=50)] == 1
    assert sum(counts.values()) == 3


def test_stream_location_for_file_and_folder(spark, sf001, tmp_dir):
    from tabml.streaming.scoring import stream_location
    folder, glob = stream_location(spark, table_path(sf001, "score_requests"))
    assert glob == "score_requests.parquet" and folder.endswith("sf0.01")
    spark.read.parquet(table_path(sf001, "model_versions")).write.parquet(f"{tmp_dir}/t.parquet")
    folder, glob = stream_location(spark, f"{tmp_dir}/t.parquet")
    assert glob is None and folder == f"{tmp_dir}/t.parquet"


def test_service_responses_match_expected_sql(spark, data_root):
    from compare import diff, duck
    from tabml.plans.oracles import sql
    from tabml.plans.streams import production_scoring_service
    for scale in ("sf0.01", "odd"):
        d = f"{data_root}/{scale}"
        got = production_scoring_service(spark, d).drop("scored_at")
        problem = diff([tuple(r) for r in got.collect()], duck(d, sql("production_responses")))
        assert problem is None, problem


def test_append_mode_emits_each_complete_window_once(spark, sf001, tmp_dir):
    landing = f"{tmp_dir}/landing"
    for lo, hi in ((1, 8), (8, 15), (15, 22), (22, 32)):
        _land(spark, sf001, landing, lo, hi)
    q = windows.start_windowed(spark, landing, lambda s: windows.request_rate(s, "0 seconds"),
                               f"{tmp_dir}/sink", f"{tmp_dir}/ckpt", output_mode="append")
    q.awaitTermination()
    emitted = read_batches(spark, f"{tmp_dir}/sink")
    keys = emitted.groupBy("window_start", "client_id").count()
    assert keys.where("count > 1").count() == 0
    reqs = spark.read.parquet(table_path(sf001, "score_requests"))
    rows = F.when(F.col("features").isNull(), 0).otherwise(F.size("features"))
    want = (reqs.groupBy(F.window("received_at", "5 minutes").start.alias("window_start"), "client_id")
            .agg(F.count(F.lit(1)).alias("n_requests"), F.sum(rows).cast("long").alias("n_rows")))
    cols = ["window_start", "client_id", "n_requests", "n_rows"]
    got = _rows(emitted.select(*cols))
    # Every emitted window is complete and right; only windows the watermark
    # has not passed yet (the last ones) are still held back.
    assert set(got) <= set(_rows(want.select(*cols)))
    assert 0 < len(got) < want.count()


def test_refresh_picks_up_a_promotion(spark, sf001, tmp_dir):
    registry = f"{tmp_dir}/registry"
    spark.read.parquet(table_path(sf001, "model_versions")).write.parquet(registry)
    models = ProductionModels(spark, registry)
    assert models.refresh()
    before = {r[0]: r[1] for r in models.frame().collect()}
    new_version = promote_version(spark, registry, "churn_log_reg", "11")
    assert models.refresh()
    after = {r[0]: r[1] for r in models.frame().collect()}
    assert after["churn_log_reg"] == new_version != before["churn_log_reg"]
    assert after["churn_log_reg_eu"] == before["churn_log_reg_eu"]


def test_request_rate_counts_files_out_of_time_order(spark, sf001, tmp_dir):
    reqs = spark.read.parquet(table_path(sf001, "score_requests"))
    for k in (3, 0, 2, 1):  # every file spans other weeks than the one before
        reqs.where(F.floor(F.dayofmonth("received_at") / 8) == k).coalesce(1).write.mode("append").parquet(f"{tmp_dir}/landing")
    windows.start_windowed(spark, f"{tmp_dir}/landing", windows.request_rate, f"{tmp_dir}/sink", f"{tmp_dir}/ckpt",
                           max_files_per_trigger=1).awaitTermination()
    out = latest_per_key(read_batches(spark, f"{tmp_dir}/sink"), ["window_start", "client_id"])
    assert out.agg(F.sum("n_requests")).first()[0] == reqs.count()


def test_many_refreshes_leave_one_stored_table(spark, sf001, tmp_dir, monkeypatch):
    registry = f"{tmp_dir}/registry"
    spark.read.parquet(table_path(sf001, "model_versions")).write.parquet(registry)
    monkeypatch.setattr("tabml.streaming.scoring.new_folder", lambda _, name: f"{tmp_dir}/loaded/{uuid.uuid4().hex}")
    models = ProductionModels(spark, registry)
    for batch in range(100):
        if batch in (30, 60):
            promote_version(spark, registry, "churn_log_reg", "11")
        assert models.refresh()
        assert len(os.listdir(f"{tmp_dir}/loaded")) == 1
    assert {r.version for r in models.frame().where("name = 'churn_log_reg'").collect()} == {"14"}
