"""Binary logistic regression on array feature columns, fitted with MLlib.

Fitting uses MLlib's distributed L-BFGS (one tree aggregation per
iteration); only the coefficient vector returns to the driver. Scoring from
stored coefficients is a built-in ``zip_with``/``aggregate`` expression, so
models held as plain arrays (a registry table) score without Python.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_logistic(df: DataFrame, features: str = "features", label: str = "label",
                 max_iter: int = 10, tol: float = 1e-6, weight: str | None = None) -> LogisticRegressionModel:
    """Unregularised binary logistic regression with intercept.

    ``features`` holds arrays or MLlib vectors; ``weight`` names a column that
    says how many equal rows a row stands for. Ten iterations (the daily job's
    setting) need not converge; see :func:`fit_to_convergence`.
    """
    vector = F.col(features)
    if not isinstance(df.schema[features].dataType, VectorUDT):
        vector = array_to_vector(vector)
    data = df.select(vector.alias("features"), F.col(label).cast("double").alias("label"),
                     (F.col(weight).cast("double") if weight else F.lit(1.0)).alias("weight"))
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter,
                            regParam=0.0, elasticNetParam=0.0, tol=tol, family="binomial",
                            fitIntercept=True, standardization=True, threshold=0.5)
    return (lr.setWeightCol("weight") if weight else lr).fit(data)


def fit_to_convergence(df: DataFrame, features: str = "features", label: str = "label",
                       max_iter: int = 100, weight: str | None = None) -> LogisticRegressionModel:
    """Maximum-likelihood fit: a run that uses up its iterations is repeated with twice as many."""
    while True:
        model = fit_logistic(df, features, label, max_iter, tol=1e-12, weight=weight)
        if model.summary.totalIterations < max_iter:
            return model
        max_iter *= 2


def coefficients(model: LogisticRegressionModel) -> tuple[list[float], float]:
    """Weights (slot order) and intercept of a fitted model, as plain floats."""
    return [float(x) for x in model.coefficients.toArray()], float(model.intercept)


def margin(features: Column, coefs: Column, intercept: Column) -> Column:
    """``intercept + sum_i coefs[i] * features[i]`` in slot order."""
    prods = F.zip_with(features, coefs, lambda x, c: x * c)
    return intercept + F.aggregate(prods, F.lit(0.0), lambda acc, v: acc + v)


def literal_margin(features: Column, coefs: list[float], intercept: float) -> Column:
    """Margin with a model held on the driver, its weights inlined as literals."""
    return margin(features, F.array(*[F.lit(float(c)) for c in coefs]), F.lit(float(intercept)))


def probability(m: Column) -> Column:
    """Logistic function of a margin: the churn probability."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-m))


def prediction(p: Column, threshold: float = 0.5) -> Column:
    """Class 1.0 when the probability is strictly above the threshold, else 0.0."""
    return F.when(p > F.lit(threshold), F.lit(1.0)).otherwise(F.lit(0.0))


def score_with_model(df: DataFrame, model: LogisticRegressionModel, features: str = "features",
                     out_probability: str = "probability", out_prediction: str = "prediction") -> DataFrame:
    """Score with a fitted MLlib model, returning the churn probability as a double."""
    vec = df.withColumn("__vec", array_to_vector(F.col(features)))
    model = model.copy()
    model.setFeaturesCol("__vec").setProbabilityCol("__prob").setPredictionCol("__pred") \
         .setRawPredictionCol("__raw")
    out = model.transform(vec)
    return (out.withColumn(out_probability, vector_to_array(F.col("__prob"))[1])
            .withColumn(out_prediction, F.col("__pred"))
            .drop("__vec", "__prob", "__pred", "__raw"))
