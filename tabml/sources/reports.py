"""Drift reports: JSON files holding the key ``psi``.

Reports are written by Spark, so non-finite values survive (they are
written as the strings ``"NaN"`` and ``"Infinity"``) and read back with a
fixed schema. Report bodies written by other tools are parsed leniently:
bare ``NaN``/``Infinity`` tokens count as numbers, a number held in a string
counts, a missing key means 0.0 and anything else means no value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabml.functions.columns import strip_space

REPORT_SCHEMA = "psi double"


def write_report(df: DataFrame, path: str) -> None:
    """Write the ``psi`` column of a (one-row) DataFrame as a JSON report at a new path."""
    df.select(F.col("psi").cast("double").alias("psi")).coalesce(1).write.mode("errorifexists").json(path)


def read_reports(spark: SparkSession, path: str) -> DataFrame:
    """Read reports back with a fixed schema, so a NaN stays a double."""
    return spark.read.schema(REPORT_SCHEMA).json(path)


def psi_from_body(body: Column | str) -> Column:
    """The psi value of one report's JSON text, by the gate's rules."""
    b = F.col(body) if isinstance(body, str) else body
    # In an array before a marker, text behind the object does not go unnoticed: it hides the marker or adds an element.
    listed = F.from_json(F.concat(F.lit("["), b, F.lit(', {"last": "1"}]')), "array<map<string,string>>",
                         {"allowNonNumericNumbers": "true", "allowSingleQuotes": "false"})
    parsed = F.when((F.size(listed) == 2) & (F.get(listed, 1)["last"] == "1"), listed[0])
    raw = strip_space(F.try_element_at(parsed, F.lit("psi")))
    # Bare NaN/Infinity tokens come back as quoted text; so does a string value.
    t = F.regexp_replace(raw, r'^"(.*)"$', "$1")
    number = (F.when(t.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"),
                     t.try_cast("double"))
              .when(t == "NaN", F.lit(float("nan")))
              .when(t.isin("Infinity", "+Infinity", "INF", "+INF"), F.lit(float("inf")))
              .when(t.isin("-Infinity", "-INF"), F.lit(float("-inf"))))
    return (F.when(parsed.isNull(), F.lit(None).cast("double"))
            .when(~F.map_contains_key(parsed, F.lit("psi")), F.lit(0.0))
            .otherwise(number))
