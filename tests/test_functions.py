import math

from pyspark.sql import functions as F

from tabml.functions.columns import coerce_double, finite, is_int_text, utc_day
from tabml.operators.prep import charges_missing, split_column


def test_coerce_golden(spark):
    texts = [" ", " 1.5 ", "NaN", "abc", "1e3", "N/A", "1,234.50", "-Inf", "infinity", "1d", ".5",
             "7.", "+2E-2", None, ""]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(coerce_double("t")).collect()]
    want = [None, 1.5, float("nan"), None, 1000.0, None, None, float("-inf"), float("inf"), None,
            0.5, 7.0, 0.02, None, None]
    for g, w in zip(got, want):
        if w is None:
            assert g is None
        elif math.isnan(w):
            assert math.isnan(g)
        else:
            assert g == w


def test_drop_missing_keeps_infinity(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,), (float("inf"),)], "total_charges double")
    kept = [r[0] for r in df.where(~charges_missing()).collect()]
    assert kept == [1.0, float("inf")]


def test_finite_and_int_text(spark):
    df = spark.createDataFrame([("12", 1.0), ("2147483648", float("nan")), ("-5", float("inf")),
                                (" 5", None)], "s string, x double")
    rows = df.select(is_int_text("s").alias("i"), finite("x").alias("f")).collect()
    assert [r.i for r in rows] == [True, False, True, False]
    assert [r.f for r in rows] == [True, False, False, False]


def test_utc_day_ignores_session_zone(spark):
    df = spark.createDataFrame([("2026-03-01 23:30:00",)], "s string").select(
        F.to_timestamp("s").alias("ts"))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        shifted = df.select(F.to_timestamp(F.lit("2026-03-01 23:30:00")).alias("ts"))
        day = shifted.select(utc_day("ts")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    # 23:30 in New York is 04:30 UTC the next day.
    assert str(day) == "2026-03-02"


def test_split_is_stable_disjoint_and_exhaustive(spark):
    ids = [f"{i:04d}-ABCDE" for i in range(3000)]
    df = spark.createDataFrame([(i,) for i in ids], "customerID string")
    a = {r[0]: r[1] for r in df.select("customerID", split_column("customerID")).collect()}
    b = {r[0]: r[1] for r in df.repartition(7).select("customerID", split_column("customerID")).collect()}
    assert a == b and set(a) == set(ids)
    share = sum(v == "test" for v in a.values()) / len(a)
    assert abs(share - 0.3) <= 3 * math.sqrt(0.21 / len(a))


def test_all_finite(spark):
    from tabml.functions.columns import all_finite
    rows = [([1.0, 2.0],), ([1.0, float("nan")],), ([float("inf")],), ([-float("inf"), 0.0],),
            ([1.0, None],), ([],)]
    df = spark.createDataFrame(rows, "a array<double>")
    assert [r[0] for r in df.select(all_finite("a")).collect()] == [True, False, False, False,
                                                                     False, True]
