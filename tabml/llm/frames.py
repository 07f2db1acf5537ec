"""DataFrame helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def add_text_columns(df: DataFrame, text: str, fields: str,
                     compute: Callable[[pa.Array], Sequence[pa.Array]]) -> DataFrame:
    """``df`` with columns computed from its text column, one Arrow batch at a time.

    ``fields`` declares the new columns as DDL; an input column of the same
    name is replaced. Every row is kept, in its partition.
    """
    added = StructType.fromDDL(fields)
    kept = [c for c in df.columns if c not in added.names]
    schema = StructType([df.schema[c] for c in kept] + added.fields)

    def run(batches):
        for batch in batches:
            arrays = [batch.column(c) for c in kept] + list(compute(batch.column(text)))
            yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    return df.mapInArrow(run, schema)


def held_out(key: str, folds: int, fold: int) -> Column:
    """True for the rows kept out of learning: crc32 of the key as text falls in ``fold``."""
    return F.crc32(F.col(key).cast("string")) % folds == fold


def bounded_sample(df: DataFrame, key: str, label: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of every label value (all, if there are fewer), chosen by a hash of the key.

    The choice depends on the rows only, not on their partitions. The size is
    binomial, so it stays within a few per cent of the bound.
    """
    counts = df.groupBy(label).count().collect()
    share = F.lit(0.0)
    for row in counts:
        share = F.when(F.col(label) == F.lit(row[label]), min(1.0, per_label / row["count"])).otherwise(share)
    return df.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1_000_000)) < share * 1_000_000)
