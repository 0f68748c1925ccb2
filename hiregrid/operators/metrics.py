"""Run-log counters per combination and per run, and API-budget views.

Counters come from the classified arrivals (one row per arrival slot) and
the manifest.  A failed combination adds one to ``malformed_skipped`` and
nothing to fetched or calls, so per run
``fetched = new + duplicates + malformed_skipped - failed``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timefmt import month_start
from .arrivals import with_page_cap

RUN_LOG_COLUMNS = ["run_timestamp", "combinations_queried", "postings_fetched", "new_inserts",
                   "skipped_duplicates", "malformed_skipped", "actual_api_calls",
                   "pagination_warnings"]


def combo_metrics(manifest: DataFrame, statuses: DataFrame) -> DataFrame:
    """Per manifest row: arrivals fetched, new, duplicate and malformed, the
    failed flag and truncation.  Combinations without arrivals show zeros."""
    counts = statuses.groupBy("run_id", "combo_idx").agg(
        F.count(F.lit(1)).alias("fetched"),
        F.count_if(F.col("status") == "new").alias("new"),
        F.count_if(F.col("status") == "duplicate").alias("duplicate"),
        F.count_if(F.col("status") == "malformed").alias("malformed"),
    )
    capped = with_page_cap(manifest).select("run_id", "combo_idx", "title_bucket", "city_query",
                                            "failed", "truncated", "calls", "pulled_at")
    joined = capped.join(counts, ["run_id", "combo_idx"], "left")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "run_id", "combo_idx", "title_bucket", "city_query",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("fetched", "new", "duplicate", "malformed")],
        "failed", "truncated", "calls", "pulled_at")


def run_metrics(combos: DataFrame) -> DataFrame:
    """One run-log row per run from :func:`combo_metrics` output."""
    failed = F.count_if(F.col("failed"))
    return combos.groupBy("run_id").agg(
        F.min("pulled_at").alias("run_timestamp"),
        F.count(F.lit(1)).alias("combinations_queried"),
        F.sum("fetched").alias("postings_fetched"),
        F.sum("new").alias("new_inserts"),
        F.sum("duplicate").alias("skipped_duplicates"),
        (F.sum("malformed") + failed).alias("malformed_skipped"),
        F.sum("calls").cast("bigint").alias("actual_api_calls"),
        F.count_if(F.col("truncated")).alias("pagination_warnings"),
        failed.alias("failed_combinations"),
    )


def run_health(manifest: DataFrame, flags: DataFrame) -> DataFrame:
    """Per run the counters that a health check needs.  They do not depend on
    other runs, so ``manifest`` and ``flags`` may hold one run alone."""
    labelled = flags.withColumn("status", F.when(F.col("malformed"), F.lit("malformed")))
    return run_metrics(combo_metrics(manifest, labelled)).select(
        "run_id", "run_timestamp", "malformed_skipped", "actual_api_calls", "pagination_warnings")


def truncation_gap(manifest: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Hits left unfetched by the page cap, for live truncated-sized searches."""
    fetched = arrivals.groupBy("run_id", "combo_idx").agg(F.count(F.lit(1)).alias("fetched"))
    big = manifest.filter(~F.col("failed") & (F.col("total_count") > 100)).select(
        "run_id", "combo_idx", "total_count")
    out = big.join(fetched, ["run_id", "combo_idx"], "left").withColumn(
        "fetched", F.coalesce(F.col("fetched"), F.lit(0).cast("bigint")))
    missed = F.greatest(F.col("total_count") - F.col("fetched"), F.lit(0).cast("bigint"))
    return out.select("run_id", "combo_idx", "total_count", "fetched", missed.alias("missed"),
                      (missed / F.col("total_count")).alias("missed_share"))


def monthly_api_calls(manifest: DataFrame, budget: int = 1000) -> DataFrame:
    """API calls per calendar month (UTC) against a monthly budget."""
    capped = with_page_cap(manifest).withColumn("month", month_start(F.col("pulled_at")))
    return capped.groupBy("month").agg(
        F.countDistinct("run_id").alias("runs"),
        F.sum("calls").cast("bigint").alias("calls"),
    ).withColumn("over_budget", F.col("calls") > F.lit(budget))


def run_times(manifest: DataFrame) -> DataFrame:
    """One row per run: run_id, pulled_at, landed_at."""
    return manifest.groupBy("run_id").agg(F.min("pulled_at").alias("pulled_at"),
                                          F.min("landed_at").alias("landed_at"))


def late_landed_runs(manifest: DataFrame) -> DataFrame:
    """Runs overtaken in landing order by a later run.

    Works on the per-run table (one row per weekly run, a few thousand rows
    over decades), so one ordered window that lists later runs' landing
    times is small.
    """
    runs = run_times(manifest)
    later = Window.orderBy(F.desc("pulled_at"), F.desc("run_id")).rowsBetween(
        Window.unboundedPreceding, -1)
    with_later = runs.withColumn("_later_landed", F.collect_list("landed_at").over(later))
    overtaken = F.size(F.filter(F.col("_later_landed"), lambda x: x < F.col("landed_at")))
    delay = (F.unix_micros(F.col("landed_at")) - F.unix_micros(F.col("pulled_at"))).cast("bigint")
    return (with_later.withColumn("overtaken_by", overtaken.cast("bigint"))
            .filter(F.col("overtaken_by") > 0)
            .select("run_id", "pulled_at", "landed_at", "overtaken_by",
                    F.floor(delay / F.lit(1_000_000)).cast("bigint").alias("delay")))


def run_yield(runs: DataFrame) -> DataFrame:
    """Per run: what the API budget bought.  New postings per call and the
    share of fetched records that were repeats, from run-log rows."""
    calls = F.col("actual_api_calls")
    fetched = F.col("postings_fetched")
    return runs.select(
        "run_id", "run_timestamp", "actual_api_calls", "postings_fetched", "new_inserts",
        F.when(calls > 0, F.col("new_inserts") / calls).alias("new_per_call"),
        F.when(fetched > 0, F.col("skipped_duplicates") / fetched).alias("duplicate_share"))
