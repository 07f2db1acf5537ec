"""Exact and binned areas under the ROC and precision-recall curves.

Both curves walk distinct scores from high to low with ties as one point.
ROC area is ``sum_s n_s * (tp_before_s + p_s / 2) / (P * N)``; the PR curve
starts at recall 0 with the first point's precision and joins points with
straight lines (so this is not average precision).

Distributed plan: rows collapse to one row per distinct score (map-side
partial aggregation, so heavy ties cost nothing), checkpointed once. Distinct
scores are then cut into score-range buckets at approximate quantiles; a
cumulative sum over the (few) bucket totals gives each bucket's offset, and
a window partitioned by bucket finishes the running sums. No step holds all
scores in one task.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabml.session import ensure_checkpoint_dir

_INF = float("inf")
TASK_ROWS = 1_000_000


def area_partitions(spark: SparkSession, n_rows: int) -> int:
    """Partitions that leave at most about ``TASK_ROWS`` of ``n_rows`` scored rows to a task."""
    return max(-(-n_rows // TASK_ROWS), int(spark.conf.get("spark.sql.shuffle.partitions", "8")), 1)


def _bucketize(df: DataFrame, bounds: list[float], col: str = "s") -> DataFrame:
    inner = sorted({b for b in bounds if b == b and abs(b) != _INF}) or [0.0]
    splits = [-_INF, *inner, _INF]
    return Bucketizer(splits=splits, inputCol=col, outputCol="bucket",
                      handleInvalid="keep").transform(df)


def _finish(points: DataFrame, group: tuple[str, ...]) -> DataFrame:
    """Areas from per-point ``p, n, tp, fp, prev_prec`` rows."""
    prec = F.col("tp") / (F.col("tp") + F.col("fp"))
    pts = points.withColumn("prec", prec)
    pts = pts.withColumn("prev", F.coalesce(F.col("prev_prec"), F.col("prec")))
    g = pts.groupBy(*group).agg(
        F.sum("p").alias("P"), F.sum("n").alias("N"),
        F.sum(F.col("n") * (F.col("tp") - F.col("p") / 2.0)).alias("_roc"),
        F.sum(F.col("p") * (F.col("prec") + F.col("prev")) / 2.0).alias("_pr"))
    ok = (F.col("P") > 0) & (F.col("N") > 0)
    return g.select(
        *group,
        F.coalesce(F.col("P") + F.col("N"), F.lit(0)).cast("long").alias("n"),
        F.coalesce("P", F.lit(0)).cast("long").alias("n_pos"),
        F.when(ok, F.col("_roc") / (F.col("P") * F.col("N"))).alias("auc_roc"),
        F.when(ok, F.col("_pr") / F.col("P")).alias("auc_pr"))


def score_areas(df: DataFrame, score: str | Column = "score", label: str | Column = "label",
                group: tuple[str, ...] = (), exact: bool = True, max_points: int = 1000,
                buckets: int | None = None, relative_error: float = 1e-4,
                materialize: bool = True, partitions: int | None = None) -> DataFrame:
    """ROC and PR areas of ``score`` against a 0/1 ``label`` per ``group``.

    Output ``(group..., n, n_pos, auc_roc, auc_pr)``; areas are null when a
    class is absent. Rows with a null score are ignored.

    ``exact=False`` reduces each curve to at most ``max_points`` points by
    merging runs of consecutive scores at approximate quantiles of the rows,
    the evaluator's default trade of exactness for a bounded curve.

    ``materialize`` checkpoints the per-score counts so the input is
    computed once; turn it off for cheap inputs read straight from a table.

    ``partitions`` (see :func:`area_partitions`) is for rows that far outnumber
    those stored, as when each counts in many groups, and seldom share a score:
    they are dealt to that many tasks before they are counted, so the memory of
    a task does not grow with the input.
    """
    group = tuple(group)
    s = F.col(score) if isinstance(score, str) else score
    y = F.col(label) if isinstance(label, str) else label
    rows = (df.select(*group, s.cast("double").alias("s"), y.cast("double").alias("y"))
            .where(F.col("s").isNotNull()))
    spark = df.sparkSession

    if not exact:
        probs = [i / max_points for i in range(1, max_points)]
        bounds = rows.approxQuantile("s", probs, relative_error)
        pts = (_bucketize(rows, bounds).groupBy(*group, "bucket")
               .agg(F.sum("y").alias("p"), (F.count(F.lit(1)) - F.sum("y")).alias("n")))
        w = Window.partitionBy(*group).orderBy(F.desc("bucket"))
        run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        pts = (pts.withColumn("tp", F.sum("p").over(run)).withColumn("fp", F.sum("n").over(run)))
        pts = pts.withColumn("prev_prec", F.lag(F.col("tp") / (F.col("tp") + F.col("fp"))).over(w))
        return _finish(pts, group)

    if partitions:
        rows = rows.repartition(partitions, *group, "s")
    g = rows.groupBy(*group, "s").agg(F.sum("y").alias("p"),
                                     (F.count(F.lit(1)) - F.sum("y")).alias("n"))
    if materialize:
        # The bounds and both branches below read the per-score table; a
        # reliable checkpoint in the shared folder computes the (possibly
        # costly) scored input once and cuts its lineage.
        ensure_checkpoint_dir(spark)
        g = g.checkpoint(eager=True)
    k = buckets or partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions", "8")), 1)
    # Equal-count buckets of distinct scores bound the rows each window task sorts.
    bounds = g.approxQuantile("s", [i / k for i in range(1, k)], relative_error) if k > 1 else []
    gb = _bucketize(g, bounds)

    totals = gb.groupBy(*group, "bucket").agg(F.sum("p").alias("bp"), F.sum("n").alias("bn"))
    before = (Window.partitionBy(*group).orderBy(F.desc("bucket"))
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(*group, "bucket",
                            F.coalesce(F.sum("bp").over(before), F.lit(0.0)).alias("tp0"),
                            F.coalesce(F.sum("bn").over(before), F.lit(0.0)).alias("fp0"))
    # Joined on the window's own partitioning keys, so the shuffle is shared.
    spread = gb.repartition(partitions, *group, "bucket") if partitions else gb
    pts = spread.join(offsets, [*group, "bucket"])
    w = Window.partitionBy(*group, "bucket").orderBy(F.desc("s"))
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    pts = (pts.withColumn("tp", F.col("tp0") + F.sum("p").over(run))
           .withColumn("fp", F.col("fp0") + F.sum("n").over(run)))
    carried = F.when(F.col("tp0") + F.col("fp0") > 0, F.col("tp0") / (F.col("tp0") + F.col("fp0")))
    pts = pts.withColumn(
        "prev_prec",
        F.coalesce(F.lag(F.col("tp") / (F.col("tp") + F.col("fp"))).over(w), carried))
    return _finish(pts, group)
