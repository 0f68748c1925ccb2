"""The hot-key join gives the plain join's rows."""

from pyspark.sql import functions as F

from hiregrid.operators.skew import join_splitting_hot_keys


def test_hot_key_join_equals_plain_join(spark):
    # Made-up rows: key "hot" holds half of them.
    big = spark.range(4000).select(
        F.when(F.col("id") % 2 == 0, F.lit("hot")).otherwise(F.concat(F.lit("k"), (F.col("id") % 97).cast("string"))).alias("key"),
        F.col("id").alias("v"))
    per_key = big.select("key").distinct().withColumn("w", F.length("key"))
    counts = big.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    got = sorted(map(tuple, join_splitting_hot_keys(big, per_key, "key", counts, max_hot=10).collect()))
    want = sorted(map(tuple, big.join(per_key, "key").collect()))
    assert got == want and len(got) == 4000
