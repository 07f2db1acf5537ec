"""Many-to-one lookups that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(big: DataFrame, small: DataFrame, keys: list[str], how: str = "inner",
                max_broadcast_rows: int = 1_000_000, salt_buckets: int = 32) -> DataFrame:
    """Join ``big`` to ``small``, which holds at most one row per key.

    When a row count proves ``small`` has at most ``max_broadcast_rows`` rows
    it is broadcast and ``big`` is not shuffled at all. Otherwise the rows of
    ``big`` get a salt in ``[0, salt_buckets)`` and every row of ``small`` is
    repeated once per salt, so the rows of one hot key are spread over
    ``salt_buckets`` tasks instead of one. Each row of ``big`` meets exactly
    one copy of its match. The salt is a hash of the row, so a task that runs
    again deals its rows as before.
    """
    if how not in ("inner", "left"):
        raise ValueError("lookup_join supports inner and left joins")
    n = small.limit(max_broadcast_rows + 1).count()
    if n <= max_broadcast_rows:
        return big.join(F.broadcast(small), keys, how)
    hashed = [f.name for f in big.schema.fields if "map<" not in f.dataType.simpleString()]
    salted_big = big.withColumn("_salt", F.pmod(F.xxhash64(*hashed), F.lit(salt_buckets)).cast("int"))
    salted_small = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
    return salted_big.join(salted_small, [*keys, "_salt"], how).drop("_salt")
