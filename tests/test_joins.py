from pyspark.sql import functions as F

from tabml.operators.joins import lookup_join


def test_salted_and_broadcast_paths_agree(spark):
    # Made-up rows: key 0 holds most of the big side.
    big = spark.range(5000).select(F.when(F.col("id") % 10 < 7, 0).otherwise(F.col("id") % 50).alias("k"),
                                   F.col("id").alias("v"))
    small = spark.range(40).select(F.col("id").alias("k"), (F.col("id") * 10).alias("w"))
    a = sorted(tuple(r) for r in lookup_join(big, small, ["k"]).collect())
    b = sorted(tuple(r) for r in lookup_join(big, small, ["k"], max_broadcast_rows=1).collect())
    c = sorted(tuple(r) for r in big.join(small, "k").collect())
    assert a == b == c
    left = lookup_join(big, small, ["k"], how="left", max_broadcast_rows=1)
    assert left.count() == big.count()
