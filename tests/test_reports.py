import math


from tabml.sources.reports import psi_from_body, read_reports, write_report


def test_body_rules(spark):
    # Made-up report bodies for the test, several deliberately broken.
    bodies = ['{"psi": 0.3}', '{"psi": NaN}', '{"psi": Infinity}', '{}', 'null', '{"psi": "0.25"}',
              '{"psi": 0.1, "bins": 10}', '{"psi": 0.07', '{"psi": null}', '{"psi": true}',
              '{"psi": -Infinity}']
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    got = [r[0] for r in df.select(psi_from_body("body")).collect()]
    assert got[0] == 0.3 and math.isnan(got[1]) and got[2] == math.inf and got[3] == 0.0
    assert got[4] is None and got[5] == 0.25 and got[6] == 0.1 and got[7] is None
    assert got[8] is None and got[9] is None and got[10] == -math.inf


def test_write_read_keeps_non_finite(spark, tmp_dir):
    for v in (0.25, float("nan"), float("inf")):
        path = f"{tmp_dir}/r{v}"
        write_report(spark.createDataFrame([(v,)], "psi double"), path)
        back = read_reports(spark, path).first().psi
        assert (math.isnan(back) and math.isnan(v)) or back == v


def _expected_psi(body):
    """The gate's rules applied with Python's own JSON parser."""
    import json
    try:
        doc = json.loads(body)
    except ValueError:
        return None
    if not isinstance(doc, dict):
        return None
    if "psi" not in doc:
        return 0.0
    v = doc["psi"]
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str):
        try:
            return float(v.strip())
        except ValueError:
            return None
    return None


def test_stored_reports_match_python_json(spark, data_root):
    import pyarrow.parquet as pq
    from tabml.plans.reports import drift_report_json
    for scale in ("sf0.01", "odd", "sf0.1"):
        d = f"{data_root}/{scale}"
        bodies = dict(zip(*[pq.read_table(f"{d}/drift_reports.parquet").column(c).to_pylist()
                            for c in ("report_path", "body")]))
        got = {r.report_path: (r.psi, r.retrain) for r in drift_report_json(spark, d).collect()}
        assert set(got) == set(bodies)
        for path, body in bodies.items():
            want = _expected_psi(body)
            psi, retrain = got[path]
            if want is None:
                assert psi is None, (body, psi)
            elif math.isnan(want):
                assert math.isnan(psi), body
            else:
                assert psi == want, (body, psi)
            assert retrain == (want is not None and not math.isnan(want) and want > 0.2)


def test_bodies_that_are_not_one_json_object_have_no_value(spark):
    # Made-up report bodies, all but the last broken on purpose.
    bodies = ["{'psi': 0.3}", '{"psi": 0.3} x', '{"psi": 0.3},{"psi": 0.3}', '{"psi": 0.3}]', '{"psi": 0.3}] junk', '[{"psi": 0.3}]', "", "7", '{"psi": 0.3} ']
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    assert [r[0] for r in df.select(psi_from_body("body")).collect()] == [None] * 8 + [0.3]
