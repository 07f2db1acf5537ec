"""Which version of a model was live when, and what a change of version does to predictions.

The registry's log has one row for each change of a version's stage. A name's
live version at a moment is the highest one in production then.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabml.operators.scoring import DEFAULT_MODEL, PRODUCTION, version_number


def live_versions(changes: DataFrame, stage: str = PRODUCTION) -> DataFrame:
    """``name, changed_at, version``: the live version from each moment of change on, null where there is none.

    ``changes`` has ``name, version, changed_at, stage``. Stages match exactly
    and versions compare as integers. Each stay of a version in production is
    met with the changes of its name during that stay only.
    """
    of_version = Window.partitionBy("name", "version").orderBy("changed_at")
    stays = (changes.withColumn("until", F.lead("changed_at").over(of_version)).where(F.col("stage") == stage)
             .select(F.col("name").alias("of"), "version", F.col("changed_at").alias("since"), "until"))
    during = "of = name and changed_at >= since and (until is null or changed_at < until)"
    return (changes.select("name", "changed_at").distinct().join(stays, F.expr(during), "left")
            .groupBy("name", "changed_at").agg(F.max_by("version", version_number()).alias("version")))


def live_switches(changes: DataFrame, stage: str = PRODUCTION) -> DataFrame:
    """``name, switched_at, old_version, new_version`` for every passage from one live version to another.

    Going from or to no live version is no switch.
    """
    before = F.lag("version").over(Window.partitionBy("name").orderBy("changed_at"))
    return (live_versions(changes, stage).withColumn("old_version", before).where(F.col("old_version") != F.col("version"))
            .select("name", F.col("changed_at").alias("switched_at"), "old_version", F.col("version").alias("new_version")))


def _effects(names: pa.Array, rows: pa.ListArray, switches: list[tuple]) -> np.ndarray:
    """Per switch: request rows, changes to churn, changes from churn and the summed change of probability."""
    values, bounds = rows.flatten().fill_null(float("nan")).to_numpy(zero_copy_only=False), rows.offsets.to_numpy()
    starts, widths = bounds[:-1] - bounds[0], np.diff(bounds)
    out = np.zeros((len(switches), 4))
    for name in set(names.to_pylist()):
        of_name = pc.equal(names, name).to_numpy(zero_copy_only=False)
        for width in {len(s[1]) for s in switches if s[0] == name}:
            matrix = values[starts[of_name & (widths == width)][:, None] + np.arange(width)]
            matrix = matrix[np.isfinite(matrix).all(1)]
            for k, (model, old, new, old_intercept, new_intercept) in enumerate(switches):
                if model == name and len(old) == width:
                    was, became = (1 / (1 + np.exp(-(matrix @ w + b))) for w, b in ((old, old_intercept), (new, new_intercept)))
                    out[k] += len(matrix), np.sum((was <= 0.5) & (became > 0.5)), np.sum((was > 0.5) & (became <= 0.5)), np.sum(became - was)
    return out


def switch_effects(switches: DataFrame, versions: DataFrame, requests: DataFrame, default_model: str = DEFAULT_MODEL) -> DataFrame:
    """Every switch with the predictions it flips over all logged request rows of its model.

    Output: the switch, ``n_rows``, ``n_to_churn``, ``n_from_churn`` and
    ``mean_change`` of the churn probability. A request row counts if its values
    are finite and it has the width of both versions. The log is read once:
    each batch is multiplied with the weights of all versions in NumPy, many
    times faster than a lambda for each slot, and a task returns one row a switch.
    """
    weighted = versions.where(F.col("coefficients").isNotNull() & F.col("intercept").isNotNull())
    old, new = (weighted.select("name", F.col("version").alias(f"{side}_version"), F.col("coefficients").alias(f"{side}_weights"),
                                F.col("intercept").alias(f"{side}_intercept")) for side in ("old", "new"))
    compared = (switches.join(old, ["name", "old_version"]).join(new, ["name", "new_version"])
                .where(F.size("old_weights") == F.size("new_weights")).withColumn("at", F.unix_micros("switched_at")).collect())
    spark = switches.sparkSession
    models = spark.sparkContext.broadcast([(s["name"], np.array(s["old_weights"]), np.array(s["new_weights"]), s["old_intercept"], s["new_intercept"])
                                           for s in compared])

    def run(batches):
        total = np.zeros((len(models.value), 4))
        for batch in batches:
            total += _effects(batch.column("name"), batch.column("row"), models.value)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), *map(pa.array, total.T)], names=["switch", "n", "to", "from", "change"])

    rows = requests.select(F.coalesce("model_name", F.lit(default_model)).alias("name"), F.explode("features").alias("row")).where("row is not null")
    totals = (rows.mapInArrow(run, "switch int, n double, to double, from double, change double").groupBy("switch")
              .agg(*[F.sum(c).alias(c) for c in ("n", "to", "from", "change")]))
    known = spark.createDataFrame([(k, s["name"], s["at"]) for k, s in enumerate(compared)], "switch int, name string, at long")
    effects = known.join(totals, "switch").select(
        "name", F.timestamp_micros("at").alias("switched_at"), F.col("n").cast("long").alias("n_rows"), F.col("to").cast("long").alias("n_to_churn"),
        F.col("from").cast("long").alias("n_from_churn"), F.when(F.col("n") > 0, F.col("change") / F.col("n")).alias("mean_change"))
    return switches.join(effects, ["name", "switched_at"], "left").fillna(0, ["n_rows", "n_to_churn", "n_from_churn"])
