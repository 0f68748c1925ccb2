"""Joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_HOT_KEYS = 1000


def join_splitting_hot_keys(big: DataFrame, per_key: DataFrame, key: str, counts: DataFrame,
                            max_hot: int = MAX_HOT_KEYS) -> DataFrame:
    """Inner join of ``big`` (many rows per key) with ``per_key`` (one row
    per key), where ``counts`` holds ``key`` and ``n``, the rows of ``big``
    per key.

    A key is hot when it holds more than 1/``max_hot`` of all rows, so there
    are fewer than ``max_hot`` hot keys whatever the data: their ``per_key``
    rows are broadcast and joined without a shuffle.  All other keys go
    through an ordinary shuffle join, which then meets no hot key.
    """
    total = counts.agg(F.sum("n")).scalar()
    hot = F.broadcast(counts.filter(F.col("n") * F.lit(max_hot) > total).select(key))
    hot_rows = F.broadcast(per_key.join(hot, key, "left_semi"))
    from_hot = big.join(hot, key, "left_semi").join(hot_rows, key)
    from_cold = big.join(hot, key, "left_anti").join(per_key.join(hot, key, "left_anti"), key)
    return from_hot.unionByName(from_cold)
