"""Physical plan checks: no Python in the hot path, filters reach the scan."""

from tabml.plans import customers, serving


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udfs(spark, sf001):
    for q in (customers.assemble_features, customers.psi_query, customers.daily_drift_series,
              serving.batch_score, serving.served_feature_drift, customers.area_under_roc):
        plan = _plan(q(spark, sf001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, q.__name__


def test_extract_filter_pushed_to_scan(spark, sf001):
    plan = _plan(customers.assemble_numeric(spark, sf001))
    assert "PushedFilters: [IsNotNull(extract_date), EqualTo(extract_date" in plan


def test_scan_prunes_columns(spark, sf001):
    plan = _plan(customers.assemble_numeric(spark, sf001))
    scan = [l for l in plan.splitlines() if "FileScan parquet" in l][0]
    assert "loaded_at" not in scan and "source_file" not in scan


# Read-only queries: building their plans runs only small fitting jobs.
PLAN_QUERIES = [
    customers.coerce_numeric, customers.drop_missing, customers.extract_summary,
    customers.category_cardinality_guard, customers.parquet_scan, customers.head_sample,
    customers.train_test_split, customers.label_index_query, customers.category_index_query,
    customers.one_hot, customers.assemble_numeric, customers.scaler_statistics,
    customers.standard_scale, customers.assemble_features, customers.fit_apply_features,
    customers.unseen_categories, customers.aligned_histograms, customers.psi_query,
    customers.psi_unsmoothed, customers.daily_drift_series, customers.feature_drift,
    customers.area_under_roc, customers.area_under_pr, customers.binned_area_under_roc,
    customers.cell_model_fit, customers.cell_model_evaluation,
    serving.latest_production_query, serving.scoring_request_validation, serving.batch_score,
    serving.vector_array, serving.top_risk_customers, serving.prediction_share_by_day,
    serving.served_feature_drift, serving.pooled_feature_psi, serving.served_model_auc,
]


def test_no_pairwise_joins_or_python_anywhere(spark, sf001):
    from tabml.plans import reports, uploads
    for q in PLAN_QUERIES + [reports.drift_report_json, reports.daily_report_gate,
                             uploads.csv_scan, uploads.upload_quarantine,
                             uploads.csv_inferred_schema, uploads.upload_file_summary]:
        plan = _plan(q(spark, sf001))
        for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
                    "ArrowEvalPython"):
            assert bad not in plan, (q.__name__, bad)
