"""Feature encoding: frequency-ranked indices, one-hot blocks, scaling and assembly.

Fitting runs two distributed aggregations (value counts of every categorical
column in one pass, and mean/deviation of the numeric columns). Short level
lists and three statistics reach the driver and apply as a single projection of
built-in expressions, inside whole-stage code generation. An ordinal column with
more levels keeps them in a stored dictionary, and rows get their index by a join.

Slot layout: the one-hot blocks (k - 1 slots each, last level all zeros),
then one index per ordinal column, then the scaled numeric columns.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.operators.joins import lookup_join
from tabml.operators.ranking import ranked
from tabml.schema import DEFAULT_SPEC, FeatureSpec
from tabml.session import ensure_checkpoint_dir, new_folder


def value_counts(df: DataFrame, columns: list[str] | tuple[str, ...]) -> DataFrame:
    """Rows per non-null value of every listed column, in one pass: ``(column_name, value, n)``.

    Values are compared as text. The columns are stacked into one long
    column and counted with a map-side partial aggregate, so a value holding
    most of the rows costs nothing extra.
    """
    as_text = df.select(*[F.col(c).cast("string").alias(c) for c in columns])
    long = as_text.unpivot([], list(columns), "column_name", "value")
    return (long.where(F.col("value").isNotNull())
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))


def category_index(df: DataFrame, columns: list[str] | tuple[str, ...]) -> DataFrame:
    """Frequency rank of every value of every listed column, in one pass.

    Output ``(column_name, value, n, idx)``: idx 0 is the commonest value, ties
    by ascending text (code point order). Values are compared as text, so the
    integers 1, 10, 2 rank as text. Nulls are not values.
    """
    counts = ranked(value_counts(df, columns), "column_name", [F.desc("n"), F.asc("value")])
    return counts.withColumn("idx", F.col("idx").cast("double"))


def rank_levels(counts: list[tuple[str, str, int]]) -> dict[str, list[str]]:
    """Levels per column in index order: most rows first, ties by code point order.

    Python compares text by code point, which is the order Spark's byte-wise
    UTF-8 comparison gives.
    """
    out: dict[str, list[tuple[int, str]]] = {}
    for column, value, n in counts:
        out.setdefault(column, []).append((-n, value))
    return {c: [v for _, v in sorted(vals)] for c, vals in out.items()}


def numeric_statistics(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Count, mean and sample deviation (n - 1) of each numeric column in one pass.

    ``columns`` maps the reported name to the column holding the values.
    Output ``(column_name, n, mean, std)``; std is null below two values.
    """
    aggs = []
    for name, src in columns.items():
        aggs += [F.count(src).alias(f"{name}__n"), F.avg(src).alias(f"{name}__mean"),
                 F.stddev_samp(src).alias(f"{name}__std")]
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(name).alias("column_name"), F.col(f"{name}__n").alias("n"),
                     F.col(f"{name}__mean").alias("mean"),
                     F.when(F.col(f"{name}__n") >= 2, F.col(f"{name}__std")).alias("std"))
            for name in columns]
    return wide.select(F.explode(F.array(*rows)).alias("s")).select("s.*")


def _lookup(value: Column, levels: list[str], default: float) -> Column:
    """Index of ``value`` in ``levels``, ``default`` when unseen or null."""
    if not levels:
        return F.lit(default)
    places = F.from_json(F.lit(json.dumps({v: i for i, v in enumerate(levels)})), "map<string,double>")  # one constant in the plan
    return F.coalesce(F.try_element_at(places, value), F.lit(default))


@dataclass(frozen=True)
class StoredLevels:
    """Levels of one column in a stored dictionary (``column_name, value, idx``), for columns with too many to list."""

    path: str
    column: str
    size: int

    def __len__(self) -> int:
        return self.size

    def add_place(self, df: DataFrame) -> DataFrame:
        """``df`` with the index of the column's value, null for unseen ones."""
        places = (df.sparkSession.read.parquet(self.path).where(F.col("column_name") == self.column)
                  .select(F.col("value").alias("_value"), F.col("idx").alias(self.place)))
        return lookup_join(df.withColumn("_value", F.col(self.column).cast("string")), places, ["_value"], "left").drop("_value")

    @property
    def place(self) -> str:
        return f"_place_{self.column}"


@dataclass
class FittedEncoder:
    """Fitted state of the feature layout; applies as plain column expressions."""

    one_hot: dict[str, list[str]]       # column -> levels in index order
    ordinal: dict[str, list[str] | StoredLevels]  # column -> levels in index order
    numeric: list[tuple[str, str, float | None, float | None]]  # (name, source, mean, std)
    output: str = "features"

    @property
    def width(self) -> int:
        return (sum(max(len(v) - 1, 0) for v in self.one_hot.values())
                + len(self.ordinal) + len(self.numeric))

    def one_hot_slots(self, column: str) -> list[Column]:
        levels = self.one_hot[column]
        text = F.col(column).cast("string")
        return [F.when(text == F.lit(v), F.lit(1.0)).otherwise(F.lit(0.0)) for v in levels[:-1]]

    def ordinal_slot(self, column: str) -> Column:
        levels = self.ordinal[column]
        if isinstance(levels, StoredLevels):
            return F.coalesce(F.col(levels.place), F.lit(float(len(levels))))
        return _lookup(F.col(column).cast("string"), levels, float(len(levels)))

    def scaled_slots(self) -> list[Column]:
        out = []
        for _, src, mean, std in self.numeric:
            if mean is None or std is None or std == 0.0 or std != std:
                out.append(F.lit(0.0))
            else:
                out.append((F.col(src).cast("double") - F.lit(mean)) / F.lit(std))
        return out

    def with_places(self, df: DataFrame) -> DataFrame:
        """``df`` with what :meth:`feature_column` reads besides its columns: indices from stored dictionaries."""
        for levels in self.ordinal.values():
            if isinstance(levels, StoredLevels):
                df = levels.add_place(df)
        return df

    def feature_column(self) -> Column:
        """The whole feature vector as ``array<double>`` in slot order, for rows from :meth:`with_places`."""
        slots: list[Column] = []
        for c in self.one_hot:
            slots += self.one_hot_slots(c)
        slots += [self.ordinal_slot(c) for c in self.ordinal]
        slots += self.scaled_slots()
        return F.array(*slots) if slots else F.array().cast("array<double>")

    def transform(self, df: DataFrame) -> DataFrame:
        return self.with_places(df).select(*df.columns, self.feature_column().alias(self.output))

    def slot_names(self) -> list[tuple[int, str, str | None, str, str]]:
        """``(slot, column_name, value, kind, name)`` for every slot."""
        out = []
        for c, levels in self.one_hot.items():
            for v in levels[:-1]:
                out.append((len(out), c, v, "one_hot", f"{c}={v}"))
        for c in self.ordinal:
            out.append((len(out), c, None, "ordinal", c))
        for name, _, _, _ in self.numeric:
            out.append((len(out), name, None, "scaled", name))
        return out

    def parts(self) -> list[dict]:
        """One entry a column in layout order, as a registry keeps the encoding of a training run.

        A registry lists all levels, so columns with a stored dictionary do not fit into one.
        """
        if any(isinstance(v, StoredLevels) for v in self.ordinal.values()):
            raise ValueError("an encoding with a stored dictionary cannot be listed in a registry")
        columns = [(c, "one_hot", v, 0.0, 1.0) for c, v in self.one_hot.items()]
        columns += [(c, "ordinal", v, 0.0, 1.0) for c, v in self.ordinal.items()]
        columns += [(c, "scaled", [], mean or 0.0, std if std and std == std else 0.0) for c, _, mean, std in self.numeric]
        return [dict(zip(("position", "column_name", "kind", "levels", "mean", "std"), (k, *c), strict=True)) for k, c in enumerate(columns)]

    # -- storage ---------------------------------------------------------
    def to_json(self) -> str:
        ordinal = {c: asdict(v) if isinstance(v, StoredLevels) else v for c, v in self.ordinal.items()}
        return json.dumps({"one_hot": self.one_hot, "ordinal": ordinal,
                           "numeric": self.numeric, "output": self.output})

    @classmethod
    def from_json(cls, text: str) -> "FittedEncoder":
        d = json.loads(text)
        return cls(one_hot={k: list(v) for k, v in d["one_hot"].items()},
                   ordinal={k: StoredLevels(**v) if isinstance(v, dict) else list(v) for k, v in d["ordinal"].items()},
                   numeric=[tuple(x) for x in d["numeric"]], output=d.get("output", "features"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Store the fitted state as a one-row text table at a new ``path`` (any Hadoop URI)."""
        (spark.createDataFrame([(self.to_json(),)], "state string")
         .coalesce(1).write.mode("errorifexists").text(path))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FittedEncoder":
        row = spark.read.text(path).first()
        if row is None:
            raise FileNotFoundError(f"no fitted encoder at {path}")
        return cls.from_json(row[0])


def _store_levels(counts: DataFrame, columns: dict[str, int]) -> dict[str, StoredLevels]:
    """Write the ranked levels of the given columns (with their numbers of levels) as one dictionary table."""
    path = new_folder(counts.sparkSession, "levels")
    places = ranked(counts.where(F.col("column_name").isin(list(columns))), "column_name", [F.desc("n"), F.asc("value")])
    places.select("column_name", "value", F.col("idx").cast("double").alias("idx")).write.partitionBy("column_name").parquet(path)
    return {c: StoredLevels(path, c, n) for c, n in columns.items()}


def fit_encoder(df: DataFrame, spec: FeatureSpec = DEFAULT_SPEC,
                listed_levels: int = 10_000, output: str = "features") -> FittedEncoder:
    """Learn the layout from cleaned rows ``df`` (which hold the coerced numeric columns).

    If the categorical columns together have more than ``listed_levels``
    distinct values, the longest ordinal ones are kept in a stored dictionary
    instead of on the driver; the features are the same. One-hot columns are
    always listed, since each level is a slot of every row.
    """
    one_hot = list(spec.one_hot)
    ordinal = list(spec.ordinal_columns(df.schema))
    numeric_src = dict(zip(spec.numeric, spec.numeric_sources()))
    counts = value_counts(df, one_hot + ordinal)
    # Both fits in one job: the value counts, collected only up to the bound, and the three statistics.
    dictionary = (counts.limit(listed_levels + 1)
                  .select(F.lit("level").alias("kind"), "column_name", "value",
                          F.col("n").cast("double").alias("n"),
                          F.lit(None).cast("double").alias("mean"),
                          F.lit(None).cast("double").alias("std")))
    stats = numeric_statistics(df, numeric_src).select(
        F.lit("numeric").alias("kind"), "column_name", F.lit(None).cast("string").alias("value"),
        F.lit(None).cast("double").alias("n"), "mean", "std")
    rows = dictionary.unionByName(stats).collect()
    level_rows, stored = [r for r in rows if r["kind"] == "level"], {}
    if len(level_rows) > listed_levels:
        ensure_checkpoint_dir(df.sparkSession)
        counts = counts.checkpoint()
        sizes = {r["column_name"]: r["count"] for r in counts.groupBy("column_name").count().collect()}
        many = {c: sizes[c] for c in ordinal if sizes.get(c, 0) > listed_levels // len(sizes)}
        stored = _store_levels(counts, many) if many else {}
        level_rows = counts.where(~F.col("column_name").isin(list(many))).collect()
    ranks = rank_levels([(r["column_name"], r["value"], int(r["n"])) for r in level_rows])
    ordered = {c: ranks.get(c, []) for c in one_hot + ordinal} | stored
    stat = {r["column_name"]: r for r in rows if r["kind"] == "numeric"}
    numeric = [(name, src, stat[name]["mean"], stat[name]["std"])
               for name, src in numeric_src.items()]
    return FittedEncoder(one_hot={c: ordered[c] for c in one_hot},
                         ordinal={c: ordered[c] for c in ordinal},
                         numeric=numeric, output=output)
