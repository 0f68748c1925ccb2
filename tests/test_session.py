"""What intermediate results leave behind on disk."""

import glob
import os
import time
from contextlib import nullcontext

import pytest
from pyspark.sql import functions as F

from hiregrid.llm import jaccard_join
from hiregrid.session import SHUFFLE_CLEANUP, materialize, staged


def _shuffled(spark) -> dict[str, int]:
    """The shuffle files that the session holds, with their sizes."""
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    return {f: os.path.getsize(f) for d in folders for f in glob.glob(f"{d}/*/shuffle_*.data") if os.path.exists(f)}


def _left(spark, before: dict[str, int], most: int) -> int:
    """Bytes in new shuffle files, once they are at most so many or after some seconds."""
    for _ in range(50):
        left = sum(size for f, size in _shuffled(spark).items() if f not in before)
        if left <= most:
            break
        time.sleep(0.1)
    return left


@pytest.mark.parametrize("store", [lambda df: nullcontext(materialize(df)), lambda df: staged(df, "numbers")])
def test_stored_results_free_their_shuffles(spark, store):
    before = _shuffled(spark)
    sums = spark.range(100_000).groupBy((F.col("id") % 50_000).alias("key")).agg(F.sum("id").alias("total"))
    with store(sums) as stored:
        assert stored.count() == 50_000
    assert _left(spark, before, 10_000) <= 10_000
    assert spark.conf.get(SHUFFLE_CLEANUP) == "false"


def test_near_duplicates_free_their_shuffles(spark):
    """Made-up texts whose shingles take far more room than the few links between them."""
    rows = [(i, " ".join(f"w{i // 2}x{k}" for k in range(300))) for i in range(400)]
    before = _shuffled(spark)
    found = jaccard_join.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert _left(spark, before, 100_000) <= 100_000
    assert {r.component_id for r in found.collect()} == set(range(0, 400, 2))
