"""Aligned equal-width histograms and the Population Stability Index.

Bin edges come from the baseline's range only. Edge i is
``lo + i * ((hi - lo) / bins)`` in doubles and the last edge is exactly ``hi``;
bins are half-open except the last, which also holds ``hi``; a value on an
inner edge falls in the upper bin. Current values outside ``[lo, hi]`` are not
counted (they are reported as ``n_out_of_range``). Null and non-finite values
are ignored on both sides.

Work at scale: the baseline is scanned once for its range and once for its
counts, the current sample once. The range is one row per feature; each value
is joined with its feature's edges by a broadcast, so its bin is a handful of
comparisons inside generated code. Counts are aggregated map-side
before the shuffle, so a hot feature or bin costs nothing extra. Everything
after the counts is a table of ``features x bins`` rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabml.functions.columns import finite

DEFAULT_BINS = 10
DEFAULT_EPSILON = 1e-6


def long_format(df: DataFrame, columns, key: str = "column_name", value: str = "value",
                keep: tuple[str, ...] = ()) -> DataFrame:
    """Stack numeric columns into ``(keep..., key, value)`` rows of doubles."""
    cols = list(columns)
    wide = df.select(*keep, *[F.col(c).cast("double").alias(c) for c in cols])
    return wide.unpivot(list(keep), cols, key, value)


def slots_long(df: DataFrame, array_col: str = "features", key: str = "slot",
               value: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """One ``(keep..., slot, value)`` row per element of an array column."""
    return df.select(*keep, F.posexplode(array_col).alias(key, value))


def baseline_ranges(baseline: DataFrame, key: str, value: str = "value") -> DataFrame:
    """Per feature: ``lo`` and ``hi`` of the finite baseline values, widened by 0.5 when equal."""
    r = (baseline.where(finite(value)).groupBy(key)
         .agg(F.min(value).alias("_min"), F.max(value).alias("_max")))
    same = F.col("_min") == F.col("_max")
    return r.select(key,
                    F.when(same, F.col("_min") - 0.5).otherwise(F.col("_min")).alias("lo"),
                    F.when(same, F.col("_max") + 0.5).otherwise(F.col("_max")).alias("hi"))


def bin_edges(lo: float, hi: float, bins: int = DEFAULT_BINS) -> list[float]:
    """All ``bins + 1`` edges: ``lo + i * ((hi - lo) / bins)``, the last exactly ``hi``.

    Python floats are IEEE doubles, so these equal the same sums done by Spark.
    """
    width = (hi - lo) / bins
    return [lo + i * width for i in range(bins)] + [hi]


def _bin_of(value: str, bins: int) -> Column:
    """Zero-based bin of a value under ``_edges``, -1 outside of them.

    One comparison for each inner edge (the bin count is fixed when the plan is
    built), so no lambda runs per value.
    """
    above = " + ".join(["0", *(f"if({value} >= _edges[{i}], 1, 0)" for i in range(1, bins))])
    return F.expr(f"if({value} between _edges[0] and _edges[{bins}], {above}, -1)")


def aligned_histograms(baseline: DataFrame, current: DataFrame, key: str = "column_name",
                       value: str = "value", cohort: tuple[str, ...] = (),
                       bins: int = DEFAULT_BINS) -> DataFrame:
    """Counts of both samples on the baseline's bins, with shares.

    ``baseline`` holds ``(key, value)`` rows; ``current`` holds
    ``(cohort..., key, value)`` rows, so one call can compare many current
    samples (for example every extract day) with one baseline.

    The baseline range is one row per feature, so its edges are broadcast. The
    baseline is read twice in all, the current sample once.

    Output: ``cohort..., key, bin, lower, upper, n_baseline, n_current,
    share_baseline, share_current, n_out_of_range`` with all bins present.
    Features absent from the baseline have no range and no rows.
    """
    cohort = tuple(cohort)
    spark = baseline.sparkSession
    rows = baseline_ranges(baseline, key, value).collect()
    edges = {r[key]: bin_edges(r["lo"], r["hi"], bins) for r in rows}
    key_type = baseline.schema[key].dataType.simpleString()
    # Bin -1 carries the current values outside the baseline range; every
    # join below is on (key, bin), so none degenerates to a cross product
    # when there is a single feature.
    grid_rows = [(k, b, e[b], e[b + 1]) for k, e in edges.items() for b in range(bins)]
    grid_rows += [(k, -1, None, None) for k in edges]
    grid = spark.createDataFrame(grid_rows, f"{key} {key_type}, bin int, lower double, upper double")
    out_cols = [("n_baseline", "long"), ("n_current", "long"), ("share_baseline", "double"),
                ("share_current", "double"), ("n_out_of_range", "long")]
    if not edges:
        return grid.select(*[F.lit(None).alias(c) for c in cohort], key, "bin", "lower", "upper",
                           *[F.lit(None).cast(t).alias(c) for c, t in out_cols])

    # One row a feature: each value meets the edges of its feature once, without a shuffle.
    by_feature = F.broadcast(spark.createDataFrame(list(edges.items()), f"{key} {key_type}, _edges array<double>"))

    def with_edges(df: DataFrame) -> DataFrame:
        if len(edges) > 1:
            return df.join(by_feature, key)
        (only, its_edges), = edges.items()  # a join on a constant key would become a nested loop
        return df.where(F.col(key) == F.lit(only)).withColumn("_edges", F.array(*map(F.lit, its_edges)))

    def binned(df: DataFrame, keep: tuple[str, ...]) -> DataFrame:
        return with_edges(df.where(finite(value))).select(*keep, key, _bin_of(value, bins).alias("bin"))

    b_counts = (binned(baseline, ()).groupBy(key, "bin")
                .agg(F.count(F.lit(1)).alias("n_baseline")))
    c_counts = (binned(current, cohort).groupBy(*cohort, key, "bin")
                .agg(F.count(F.lit(1)).alias("n_current")))
    if cohort:
        cells = (c_counts.select(*cohort, key).distinct()
                 .withColumn("bin", F.explode(F.sequence(F.lit(-1), F.lit(bins - 1))))
                 .join(F.broadcast(grid), [key, "bin"], "left"))
    else:
        cells = grid
    h = (cells.join(b_counts, [key, "bin"], "left")
         .join(c_counts, [*cohort, key, "bin"], "left")
         .fillna(0, subset=["n_baseline", "n_current"]))
    part = Window.partitionBy(*cohort, key)
    inside = F.col("bin") >= 0
    h = h.select("*",
                 F.sum(F.when(inside, F.col("n_baseline")).otherwise(0)).over(part).alias("_tb"),
                 F.sum(F.when(inside, F.col("n_current")).otherwise(0)).over(part).alias("_tc"),
                 F.sum(F.when(~inside, F.col("n_current")).otherwise(0)).over(part).alias("_out"))
    return h.where(inside).select(
        *cohort, key, F.col("bin").cast("int").alias("bin"), "lower", "upper",
        F.col("n_baseline").cast("long").alias("n_baseline"),
        F.col("n_current").cast("long").alias("n_current"),
        F.when(F.col("_tb") > 0, F.col("n_baseline") / F.col("_tb")).alias("share_baseline"),
        F.when(F.col("_tc") > 0, F.col("n_current") / F.col("_tc")).alias("share_current"),
        F.col("_out").cast("long").alias("n_out_of_range"))


def psi_term(e: Column, a: Column, epsilon: float | None) -> Column:
    """One bin's ``(e - a) * ln(e / a)``.

    With a floor, both shares are raised to ``epsilon`` (no renormalising).
    Without it, a bin empty on one side is +inf and empty on both is NaN,
    spelled out because Spark's ``ln(0)`` is null and ``x / 0`` raises.
    """
    if epsilon is not None:
        e = F.greatest(e, F.lit(float(epsilon)))
        a = F.greatest(a, F.lit(float(epsilon)))
        return (e - a) * F.ln(e / a)
    return (F.when((e == 0) & (a == 0), F.lit(float("nan")))
            .when((e == 0) | (a == 0), F.lit(float("inf")))
            .otherwise((e - a) * F.ln(e / a)))


def psi(hist: DataFrame, key: str = "column_name", cohort: tuple[str, ...] = (),
        epsilon: float | None = DEFAULT_EPSILON, expected: DataFrame | None = None) -> DataFrame:
    """PSI per feature (and cohort) from :func:`aligned_histograms` output.

    Null when either side counted no value. ``expected`` lists the features
    (and cohorts) to report even if nothing was counted for them. Unsmoothed, NaN wins over +inf
    because the sum of NaN and +inf is NaN.
    """
    cohort = tuple(cohort)
    g = hist.groupBy(*cohort, key).agg(
        F.sum(psi_term(F.col("share_baseline"), F.col("share_current"), epsilon)).alias("_psi"),
        F.sum("n_baseline").alias("_nb"), F.sum("n_current").alias("_nc"),
        F.first("n_out_of_range").alias("n_out_of_range"))
    if expected is not None:
        g = expected.join(g, [*cohort, key], "left").fillna(0, ["_nb", "_nc", "n_out_of_range"])
    return g.select(*cohort, key, "n_out_of_range", F.col("_nb").alias("n_baseline"),
                    F.col("_nc").alias("n_current"),
                    F.when((F.col("_nb") > 0) & (F.col("_nc") > 0), F.col("_psi")).alias("psi"))


def drift_decision(psi_col: Column, threshold: float = 0.2) -> Column:
    """Retrain when PSI is strictly above the threshold; NaN and null never retrain.

    NaN is removed explicitly because Spark orders NaN above every number.
    """
    return F.coalesce(~F.isnan(psi_col) & (psi_col > F.lit(threshold)), F.lit(False))
