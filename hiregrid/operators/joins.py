"""Joins between postings and skill pairs, and the search grid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .arrivals import POSTING_COLUMNS

ID = "posting_id"


def postings_with_skills(postings: DataFrame, pairs: DataFrame) -> DataFrame:
    """Left join: every postings row, once per matching pair or once with a
    NULL skill."""
    return postings.select(*POSTING_COLUMNS).join(pairs.select(ID, "skill"), ID, "left")


def skills_with_postings(pairs: DataFrame, postings: DataFrame) -> DataFrame:
    """Inner join giving each pair its posting's attributes."""
    attrs = postings.select(ID, "title_bucket", "city_query", "company", "salary_min",
                            "salary_max", "pulled_at")
    return (pairs.select(ID, "skill").join(attrs, ID, "inner")
            .select(ID, "skill", "title_bucket", "city_query", "company", "salary_min",
                    "salary_max", "pulled_at"))


def query_grid(manifest: DataFrame) -> DataFrame:
    """One row per (title_bucket, city_query) with its ranks, combo_idx,
    1-based priority (title order, then city order) and number of runs.

    The grid has one row per combination searched, orders of magnitude
    smaller than the postings, so numbering it in one ordered window is
    cheap.
    """
    grid = manifest.groupBy("title_bucket", "city_query").agg(
        F.min("title_rank").alias("title_rank"),
        F.min("city_rank").alias("city_rank"),
        F.min("combo_idx").alias("combo_idx"),
        F.countDistinct("run_id").alias("runs"),
    )
    order = Window.orderBy("title_rank", "city_rank", "combo_idx", "title_bucket", "city_query")
    return grid.select("title_bucket", "city_query", "title_rank", "city_rank", "combo_idx",
                       F.row_number().over(order).cast("bigint").alias("priority"), "runs")
