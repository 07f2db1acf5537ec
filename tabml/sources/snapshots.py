"""Customer extracts: schema-checked Parquet reads, CSV reads and extract days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabml.schema import CSV_COLUMNS, CSV_TYPES, LOAD_COLUMNS

# Columns the jobs cannot run without, with the Spark type each must have.
REQUIRED_COLUMNS = {
    "customerID": "string", "tenure": "int", "MonthlyCharges": "double",
    "TotalCharges": "string", "PaymentMethod": "string", "Contract": "string",
    "InternetService": "string", "Churn": "string", "extract_date": "date",
}

# Stored extract columns in table order, with their types.
SNAPSHOT_COLUMNS = tuple(
    (c, CSV_TYPES.get(c, "string")) for c in CSV_COLUMNS
) + (("extract_date", "date"), ("loaded_at", "timestamp"), ("source_file", "string"))


class SchemaMismatch(ValueError):
    """A column the jobs need is missing or has another type."""


def check_columns(schema: StructType, required: dict[str, str]) -> None:
    """Raise :class:`SchemaMismatch` naming the first missing or mistyped column."""
    types = {f.name: f.dataType.simpleString() for f in schema.fields}
    for name, want in required.items():
        if name not in types:
            raise SchemaMismatch(f"column {name!r} is missing")
        if types[name] != want:
            raise SchemaMismatch(f"column {name!r} has type {types[name]}, expected {want}")


def read_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Read stored extracts as they are, failing fast on a schema the jobs cannot use."""
    df = spark.read.parquet(path)
    check_columns(df.schema, REQUIRED_COLUMNS)
    return df


def read_extract_csv(spark: SparkSession, path: str, schema: str | StructType | None = None) -> DataFrame:
    """Read a daily extract CSV with its header and inferred types.

    Leading and trailing spaces are kept, so a blank ``TotalCharges`` cell
    stays a one-space string and is dropped by cleaning rather than read as
    a number. Inference costs a pass over the file; for large extracts whose
    layout is known, pass ``schema`` (for example :func:`csv_schema`) instead.
    """
    reader = (spark.read.option("header", True)
              .option("ignoreLeadingWhiteSpace", False)
              .option("ignoreTrailingWhiteSpace", False))
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def csv_schema() -> str:
    """The 21 extract columns with the types inference gives them."""
    return ", ".join(f"{c} {CSV_TYPES.get(c, 'string')}" for c in CSV_COLUMNS)


def extract_bounds(df: DataFrame, day_col: str = "extract_date") -> tuple[dt.date, dt.date]:
    """Earliest and latest extract day; one aggregate row reaches the driver."""
    row = df.agg(F.min(day_col).alias("lo"), F.max(day_col).alias("hi")).first()
    if row is None or row["lo"] is None:
        raise ValueError("the table holds no extract")
    return row["lo"], row["hi"]


def one_extract(df: DataFrame, day, day_col: str = "extract_date") -> DataFrame:
    """Rows of one extract day; a literal day lets the scan skip other days."""
    return df.where(F.col(day_col) == F.lit(day))


def csv_projection(df: DataFrame) -> DataFrame:
    """The 21 CSV columns, then any load columns present."""
    cols = [c for c in CSV_COLUMNS if c in df.columns] + [c for c in LOAD_COLUMNS if c in df.columns]
    return df.select(*cols)
