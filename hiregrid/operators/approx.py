"""Bounded-memory estimates for very large groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .quality import valid_salary

ID = "posting_id"


def approx_salary_quantiles(postings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """p10, p50 and p90 of the upper salary per city and bucket.

    ``percentile_approx`` keeps a Greenwald-Khanna summary per group, so a
    group of any size costs O(accuracy) memory; each answer is a value of the
    group whose rank is within n/accuracy of the exact rank.
    """
    pay = valid_salary("salary_max")
    q = F.percentile_approx(pay, F.array(F.lit(0.1), F.lit(0.5), F.lit(0.9)), accuracy)
    return (postings.groupBy("city_query", "title_bucket")
            .agg(F.count(pay).alias("n"), q.alias("_q"))
            .select("city_query", "title_bucket", "n", F.col("_q")[0].alias("p10"),
                    F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90")))


def approx_distinct_companies(postings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct companies per query city (HyperLogLog++, exact
    for small counts) and the exact number of rows."""
    return postings.groupBy("city_query").agg(
        F.count(F.lit(1)).alias("postings"),
        F.approx_count_distinct("company", rsd).alias("companies"))


def approx_top_skills(pairs: DataFrame, k: int = 20) -> DataFrame:
    """Up to k heaviest skills over the pair rows (repeats count).

    Counting is a hash aggregate combined map-side, whose memory per task
    is bounded by the distinct skills it meets and spills beyond that; the
    final top-k keeps k rows.  Counts are exact, which satisfies any error
    bound, and every skill holding more than 1/k of the rows is among the k.
    """
    counts = pairs.groupBy("skill").agg(F.count(F.lit(1)).alias("count"))
    return counts.orderBy(F.desc("count"), F.asc("skill")).limit(k)
