"""Cleaning, labelling and splitting of customer rows."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabml.functions.columns import coerce_double
from tabml.schema import DEFAULT_SPEC, TOTAL_CHARGES, FeatureSpec


def with_total_charges(df: DataFrame, source: str = "TotalCharges",
                       target: str = TOTAL_CHARGES) -> DataFrame:
    """Add the coerced charges; unparsable text becomes null instead of failing."""
    return df.withColumn(target, coerce_double(source))


def charges_missing(col: str = TOTAL_CHARGES) -> Column:
    """A coerced value is missing when it is null or NaN; infinities count as present."""
    return F.col(col).isNull() | F.isnan(F.col(col))


def kept_condition(df: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> Column:
    """Row filter of the daily feature job, given coerced charges are present.

    Charges must be a number that is not NaN and every other feature column
    must be non-null, since the encoder cannot place a null.
    """
    cond = ~charges_missing(TOTAL_CHARGES)
    for c in spec.feature_columns(df.schema):
        if c in spec.renamed:
            continue
        cond = cond & F.col(c).isNotNull()
    return cond


def clean(df: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Coerce the charges and keep only rows the feature job can encode."""
    df = with_total_charges(df)
    return df.where(kept_condition(df, spec))


def split_column(key: Column | str, test_ratio: float = 0.3, seed: int = 42) -> Column:
    """'train' or 'test' from a seeded hash of the row key.

    A row is train when the first 8 hex digits of ``md5(seed:key)`` fall below
    ``floor((1 - test_ratio) * 2**32)``. Unlike ``randomSplit`` this does not
    depend on partitioning or row order, so reruns and appends agree.
    """
    key = F.col(key) if isinstance(key, str) else key
    threshold = format(math.floor((1.0 - test_ratio) * 2 ** 32), "08x")
    digest = F.substring(F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string"))), 1, 8)
    return F.when(digest < F.lit(threshold), F.lit("train")).otherwise(F.lit("test"))


def split(df: DataFrame, key: str = "customerID", test_ratio: float = 0.3,
          seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Disjoint, exhaustive train and test sets."""
    tagged = df.withColumn("split", split_column(key, test_ratio, seed))
    return (tagged.where(F.col("split") == "train").drop("split"),
            tagged.where(F.col("split") == "test").drop("split"))


def head(df: DataFrame, n: int = 5, order_by: tuple[str, ...] = ("customerID",)) -> DataFrame:
    """A few example rows; ordering first makes the sample repeatable and plans as top-k."""
    return df.orderBy(*order_by).limit(n)


def label_index(df: DataFrame, label: str = "Churn") -> DataFrame:
    """Frequency rank of each label value: the commonest gets 0.0, ties by text.

    Output ``(label, n, label_idx)`` with one row per distinct non-null value.
    The aggregate is one row per class, so the window over it is tiny.
    """
    counts = df.where(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    w = Window.orderBy(F.desc("n"), F.asc(label))
    return counts.withColumn("label", (F.row_number().over(w) - 1).cast("double"))


def label_levels(df: DataFrame, label: str = "Churn", max_levels: int = 1000) -> list[str]:
    """Label values in index order, collected with a hard bound on their number."""
    rows = label_index(df, label).orderBy("label").limit(max_levels + 1).collect()
    if len(rows) > max_levels:
        raise ValueError(f"label {label!r} has more than {max_levels} values")
    return [r[label] for r in rows]


def label_column(label: str, levels: list[str], positive: str | None = None) -> Column:
    """Numeric label: 1.0 for a named positive class, else the frequency rank."""
    c = F.col(label)
    if positive is not None:
        return F.when(c == F.lit(positive), 1.0).otherwise(0.0)
    expr = F.lit(None).cast("double")
    for i, v in reversed(list(enumerate(levels))):
        expr = F.when(c == F.lit(v), F.lit(float(i))).otherwise(expr)
    return expr
