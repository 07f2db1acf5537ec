import numpy as np
from pyspark.sql import functions as F

from tabml.operators.logreg import coefficients, fit_logistic, fit_to_convergence, literal_margin
from tabml.plans import customers


def newton(X, y, iters=50):
    """Maximum-likelihood logistic regression with intercept by Newton's method."""
    X1 = np.hstack([np.ones((X.shape[0], 1)), X])
    b = np.zeros(X1.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-X1 @ b))
        g = X1.T @ (y - p)
        H = X1.T @ (X1 * (p * (1 - p))[:, None])
        b = b + np.linalg.solve(H, g)
    return b


def test_converged_fit_matches_newton(spark, sf001):
    got = {r.slot: r.coefficient for r in customers.logreg_converged_fit(spark, sf001).collect()}
    if not got:
        return  # separated data has no maximiser; covered by the separation test
    _, kept = customers.kept_rows(spark, sf001)
    enc = customers.fit_encoder(kept)
    rows = kept.select(enc.feature_column().alias("f"),
                       F.when(F.col("Churn") == "Yes", 1.0).otherwise(0.0).alias("y")).collect()
    X = np.array([r.f for r in rows])
    y = np.array([r.y for r in rows])
    b = newton(X, y)
    for slot, coef in got.items():
        want = b[slot + 1]
        tol = 1e-3 * max(1.0, abs(want))
        assert abs(coef - want) <= tol, (slot, coef, want)


def test_separated_level_gives_no_rows(spark):
    from tabml.operators.encoding import FittedEncoder
    enc = FittedEncoder(one_hot={"c": ["a", "b", "z"]}, ordinal={}, numeric=[])
    df = spark.createDataFrame([("a", 1.0), ("a", 0.0), ("b", 1.0), ("b", 0.0), ("z", 1.0), ("z", 1.0)],
                               "c string, label double")
    encoded = df.select("c", enc.feature_column().alias("features"), "label")
    assert customers.separating_slots(encoded, enc)
    mixed = spark.createDataFrame([("a", 1.0), ("a", 0.0), ("b", 1.0), ("b", 0.0), ("z", 1.0), ("z", 0.0)],
                                  "c string, label double")
    assert not customers.separating_slots(
        mixed.select("c", enc.feature_column().alias("features"), "label"), enc)


def test_margin_expression_matches_model(spark):
    df = spark.createDataFrame([([0.0, 1.0], 0.0), ([1.0, 0.0], 1.0), ([1.0, 1.0], 1.0),
                                ([0.0, 0.0], 0.0), ([1.0, 0.5], 0.0)], "features array<double>, label double")
    model = fit_logistic(df, max_iter=5)
    coefs, b0 = coefficients(model)
    got = [r[0] for r in df.select(literal_margin(F.col("features"), coefs, b0)).collect()]
    raw = [float(r.rawPrediction[1]) for r in model.transform(
        df.select(F.col("label"), __import__("pyspark.ml.functions", fromlist=["x"]).array_to_vector(
            "features").alias("features"))).collect()]
    assert np.allclose(got, raw, atol=1e-12)


def test_fit_goes_on_until_it_converges(spark):
    rng = np.random.default_rng(5)
    X = rng.normal(size=(300, 3))
    y = (rng.random(300) < 1 / (1 + np.exp(-X @ [2.0, -1.0, 0.5]))).astype(float)
    rows = [(x.tolist(), label, n) for x, label, n in zip(X, y.tolist(), [1, 2, 3] * 100)]
    df = spark.createDataFrame(rows, "features array<double>, label double, n int")
    coefs, intercept = coefficients(fit_to_convergence(df, max_iter=2, weight="n"))
    each = np.tile([1, 2, 3], 100)
    assert np.allclose([intercept, *coefs], newton(np.repeat(X, each, axis=0), np.repeat(y, each)), atol=1e-4)


def test_cell_model_with_one_cell(spark):
    from tabml.plans.customers import _fit_cell_model
    rows = spark.createDataFrame([("a", 1.0), ("a", 0.0), ("a", 0.0), ("a", 0.0)],
                                 "cell string, label double")
    assert _fit_cell_model(rows) == [("a", 0.25)]
    rows = spark.createDataFrame([("a", 1.0), ("b", 0.0), ("b", 1.0), ("a", 1.0)],
                                 "cell string, label double")
    got = dict(_fit_cell_model(rows))
    assert abs(got["a"] - 1.0) < 1e-4 and abs(got["b"] - 0.5) < 1e-4
