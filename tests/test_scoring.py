from pyspark.sql import functions as F

from tabml.operators.scoring import latest_production, score_rows, validate_requests

VERSIONS = ("name string, version string, tags map<string,string>, coefficients array<double>, "
            "intercept double")


def _versions(spark):
    # Made-up registry rows for the test.
    return spark.createDataFrame([
        ("a", "9", {"stage": "Production"}, [1.0, 2.0], 0.5),
        ("a", "10", {"stage": "Production"}, [1.0, -1.0], 0.0),
        ("a", "11", {"stage": "Staging"}, [0.0, 0.0], 0.0),
        ("a", "12", None, [0.0, 0.0], 0.0),
        ("a", "13", {"stage": "production"}, [0.0, 0.0], 0.0),
        ("b", "1", {"stage": "Staging"}, [1.0, 1.0], 0.0),
        ("c", "2", {"stage": "Production"}, None, None),
    ], VERSIONS)


def test_latest_production_compares_versions_as_numbers(spark):
    got = {r.name: r.version for r in latest_production(_versions(spark)).collect()}
    assert got == {"a": "10", "b": None, "c": "2"}


def test_validation_and_scores(spark):
    reqs = spark.createDataFrame([
        (1, "a", [[1.0, 2.0], [0.0, 1.0]]),
        (2, None, [[1.0, 2.0]]),
        (3, "a", []),
        (4, "b", [[1.0, 1.0]]),
        (5, "a", [[1.0, 2.0], [1.0]]),
        (6, "a", [[1.0, float("nan")]]),
        (7, "c", [[1.0, 1.0]]),
        (8, "A", [[1.0, 1.0]]),
        (9, "a", [None]),
        (10, "a", [[1.0, 2.0], [float("inf"), 1.0]]),
        (11, "a", [[1.0, None]]),
        (12, "a", [[1.0, float("-inf")]]),
        (13, "a", [[None, 1.0], None]),
    ], "request_id long, model_name string, features array<array<double>>").withColumn(
        "received_at", F.current_timestamp()).withColumn("customer_id", F.lit(None).cast("string"))
    v = validate_requests(reqs, latest_production(_versions(spark)), default_model="a")
    status = {r.request_id: r.status for r in v.collect()}
    assert status == {1: "ok", 2: "ok", 3: "empty", 4: "no_model", 5: "bad_width", 6: "bad_value",
                      7: "no_model", 8: "no_model", 9: "bad_width", 10: "bad_value", 11: "bad_value",
                      12: "bad_value", 13: "bad_width"}
    rows = {(r.request_id, r.row_pos): r for r in score_rows(v).collect()}
    assert set(rows) == {(1, 0), (1, 1), (2, 0)}
    assert rows[(1, 0)].margin == -1.0 and rows[(1, 1)].margin == -1.0
    assert rows[(2, 0)].model_version == "10" and rows[(2, 0)].prediction == 0.0
