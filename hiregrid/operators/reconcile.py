"""Checks that insert-only loading balances: growth equals inserts, a replay
adds nothing, and a dictionary change is accounted for skill by skill."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ID = "posting_id"


def dedup_reconciliation(stored: DataFrame, added: DataFrame, valid: DataFrame,
                         runs: DataFrame) -> DataFrame:
    """Per run in pulled_at order: table size before and after, logged new
    inserts, whether they balance, and what a second application would add.

    Table sizes come from the insert-only load itself (``added``: which run's
    arrival won each added id); ``new_inserts`` comes from the run log's
    classification, so ``balanced`` compares two independent derivations.
    """
    added = added.select(ID, F.col("pulled_at").alias("_won_at"), F.col("run_id").alias("_won_by"))
    per_run = added.groupBy(F.col("_won_by").alias("run_id")).agg(F.count(F.lit(1)).alias("_added"))
    base = stored.agg(F.count(F.lit(1))).scalar()
    # The run table has one row per run; a running total over it is small.
    order = Window.orderBy("run_timestamp", "run_id").rowsBetween(Window.unboundedPreceding,
                                                                  Window.currentRow)
    sized = (runs.select("run_id", "run_timestamp", "new_inserts")
             .join(per_run, "run_id", "left")
             .withColumn("_added", F.coalesce(F.col("_added"), F.lit(0).cast("bigint")))
             .withColumn("rows_after", base + F.sum("_added").over(order)))
    # A replay of run r adds the ids of r that are neither stored nor won by
    # a run up to r.
    run_ids = valid.select("run_id", "pulled_at", ID).distinct().join(stored.select(ID), ID, "left_anti")
    pending = (run_ids.join(added, ID, "left")
               .filter(F.col("_won_at").isNull() | (F.col("_won_at") > F.col("pulled_at")))
               .groupBy("run_id").agg(F.count(F.lit(1)).alias("replay_adds")))
    out = sized.join(pending, "run_id", "left")
    return out.select(
        "run_id", (F.col("rows_after") - F.col("_added")).cast("bigint").alias("rows_before"),
        F.col("rows_after").cast("bigint"), "new_inserts",
        ((F.col("rows_after") - (F.col("rows_after") - F.col("_added"))) == F.col("new_inserts"))
        .alias("balanced"),
        F.coalesce(F.col("replay_adds"), F.lit(0).cast("bigint")).alias("replay_adds"))


def replay_copy(landed: DataFrame, manifest: DataFrame, suffix: str = "_replay",
                delay_seconds: int = 1) -> tuple[DataFrame, DataFrame]:
    """The latest run's manifest and landed rows under a new run id, pulled
    ``delay_seconds`` later."""
    latest = manifest.agg(F.max("pulled_at")).scalar()
    latest_id = manifest.filter(F.col("pulled_at") == latest).agg(F.max("run_id")).scalar()
    copy_manifest = (manifest.filter(F.col("run_id") == latest_id)
                     .withColumn("run_id", F.concat(F.col("run_id"), F.lit(suffix)))
                     .withColumn("pulled_at", F.col("pulled_at")
                                 + F.expr(f"INTERVAL {int(delay_seconds)} SECONDS")))
    copy_landed = (landed.join(manifest.filter(F.col("run_id") == latest_id)
                               .select("run_id").distinct(), "run_id", "left_semi")
                   .withColumn("run_id", F.concat(F.col("run_id"), F.lit(suffix))))
    return copy_landed, copy_manifest


def replay_idempotence(copy_flags: DataFrame, copy_manifest: DataFrame, prior_valid: DataFrame,
                       stored: DataFrame) -> DataFrame:
    """Run-log counters of a replayed copy loaded after every real run.

    Every real run precedes the copy, so a copy arrival is new only when it
    is the first arrival of an id that is neither stored nor valid in any
    real run: one anti join instead of re-classifying all runs.
    """
    valid = copy_flags.filter(~F.col("malformed"))
    fresh_ids = (valid.select(ID).distinct()
                 .join(stored.select(ID), ID, "left_anti")
                 .join(prior_valid.select(ID).distinct(), ID, "left_anti"))
    failed = copy_manifest.agg(F.count_if(F.col("failed"))).scalar()
    counts = copy_flags.agg(F.count(F.lit(1)).alias("fetched"),
                            F.count_if(F.col("malformed")).alias("_bad"))
    new = fresh_ids.agg(F.count(F.lit(1))).scalar()
    return counts.select(
        "fetched", new.alias("new"),
        (F.col("fetched") - F.col("_bad") - new).alias("duplicate"),
        (F.col("_bad") + failed).alias("malformed"))


def dictionary_change_impact(old_pairs: DataFrame, new_pairs: DataFrame,
                             dictionary_skills: list[str]) -> DataFrame:
    """Per skill: stored and retagged posting counts, ids added and removed,
    and whether the dictionary still names the skill."""
    old = old_pairs.select(ID, "skill").distinct().withColumn("_old", F.lit(True))
    new = new_pairs.select(ID, "skill").distinct().withColumn("_new", F.lit(True))
    both = old.join(new, [ID, "skill"], "full_outer")
    in_old = F.coalesce(F.col("_old"), F.lit(False))
    in_new = F.coalesce(F.col("_new"), F.lit(False))
    return both.groupBy("skill").agg(
        F.count_if(in_old).alias("stored"), F.count_if(in_new).alias("retagged"),
        F.count_if(in_new & ~in_old).alias("added"), F.count_if(in_old & ~in_new).alias("removed"),
    ).withColumn("in_dictionary", F.col("skill").isin(dictionary_skills))
