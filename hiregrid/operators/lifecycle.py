"""How postings live across runs: first and last sighting, re-listing,
copies that insert-only loading discards, and rejected records.

All of these work on arrivals, where one featured posting can recur in every
run and city.  Per-posting figures are grouped aggregates (combined
map-side); comparisons with the first copy join on posting_id with hot ids
split off and broadcast, so a hot id never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import records as R
from .arrivals import ARRIVAL_ORDER, SLOT_KEY, with_page_cap
from .skew import join_splitting_hot_keys

ID = "posting_id"
MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def posting_lifetime(valid: DataFrame) -> DataFrame:
    """First and last run a posting was fetched in, runs, combinations and
    whole weeks listed (whole days between first and last sighting // 7)."""
    per = valid.groupBy(ID).agg(
        F.min("pulled_at").alias("first_seen"), F.max("pulled_at").alias("last_seen"),
        F.countDistinct("run_id").alias("runs"), F.countDistinct("combo_idx").alias("combos"))
    days = F.floor((F.unix_micros("last_seen") - F.unix_micros("first_seen")) / F.lit(MICROS_PER_DAY))
    return per.withColumn("weeks_listed", F.floor(days / F.lit(7)).cast("bigint"))


def cross_bucket_overlap(valid: DataFrame) -> DataFrame:
    """Postings found under several title buckets or cities, with the tags
    first-wins gave them."""
    order = F.struct(*[F.col(c) for c in ARRIVAL_ORDER], F.col("title_bucket"), F.col("city_query"))
    per = valid.groupBy(ID).agg(
        F.array_sort(F.collect_set("title_bucket")).alias("buckets"),
        F.array_sort(F.collect_set("city_query")).alias("cities"),
        F.min(order).alias("_first"))
    return (per.filter((F.size("buckets") >= 2) | (F.size("cities") >= 2))
            .select(ID, "buckets", "cities", F.col("_first.title_bucket").alias("winner_bucket"),
                    F.col("_first.city_query").alias("winner_city")))


COMPARED = ["salary_min", "salary_max", "title", "description"]


def discarded_copy_changes(normalized: DataFrame) -> DataFrame:
    """Later arrivals whose pay or text differ from the first copy kept.

    ``normalized`` holds one row per arrival slot.  The first copy is found
    by a grouped minimum; later copies are compared with it by a join on
    posting_id that handles hot ids (a featured posting in every run and
    city) by broadcast and the rest by a shuffle.
    """
    first_cols = [*SLOT_KEY, *COMPARED]
    per_id = normalized.groupBy(ID).agg(
        F.min(F.struct(*[F.col(c) for c in ARRIVAL_ORDER],
                       *[F.col(c) for c in COMPARED])).alias("_w"),
        F.count(F.lit(1)).alias("n"))
    firsts = per_id.select(ID, *[F.col("_w").getField(c).alias("_w_" + c) for c in first_cols])
    joined = join_splitting_hot_keys(normalized, firsts, ID, per_id.select(ID, "n"))
    is_first = F.lit(True)
    for c in SLOT_KEY:
        is_first = is_first & (F.col(c) == F.col("_w_" + c))
    changed = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col("_w_" + c)), F.lit(c)) for c in COMPARED]))
    return (joined.filter(~is_first).withColumn("changed", changed)
            .filter(F.size("changed") > 0)
            .select(*SLOT_KEY, ID, "changed"))


def salary_change_detection(normalized: DataFrame) -> DataFrame:
    """Per posting with two or more priced arrivals: first and last advertised
    upper salary, distinct values and whether it moved."""
    priced = normalized.filter(F.col("salary_max").isNotNull())
    order = [F.col(c) for c in ARRIVAL_ORDER]
    per = priced.groupBy(ID).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(F.struct(*order, F.col("salary_max"))).alias("_first"),
        F.max(F.struct(*order, F.col("salary_max"))).alias("_last"),
        F.countDistinct("salary_max").alias("distinct_max"))
    return (per.filter(F.col("_n") >= 2)
            .select(ID, F.col("_first.salary_max").alias("first_max"),
                    F.col("_last.salary_max").alias("last_max"), "distinct_max",
                    (F.col("_first.salary_max") != F.col("_last.salary_max")).alias("changed")))


def _falsy_present(v: Column, path: str) -> Column:
    return R.json_type(v, path).isNotNull() & ~R.is_truthy(v, path)


def malformed_reasons(flagged: DataFrame) -> DataFrame:
    """Rejected records per run and first failing reason: bad_record,
    id_missing, id_falsy, title_missing, title_falsy.  ``flagged`` comes from
    with_validity and may hold page copies, which are removed on the narrow
    (slot, reason) rows."""
    v = F.col("_v")
    reason = (F.when(~R.is_object(v, F.col("record")), F.lit("bad_record"))
              .when(R.json_type(v, "$.id").isNull(), F.lit("id_missing"))
              .when(_falsy_present(v, "$.id"), F.lit("id_falsy"))
              .when(R.json_type(v, "$.title").isNull(), F.lit("title_missing"))
              .otherwise(F.lit("title_falsy")))
    # Reasons are computed for every slot (NULL when valid) and page copies
    # dropped by slot first, so the filter on the reason sits above that
    # aggregate and the record is parsed once.
    reasons = (flagged.select(*SLOT_KEY, F.when(F.col("malformed"), reason).alias("reason"))
               .groupBy(*SLOT_KEY).agg(F.first("reason").alias("reason")))
    return (reasons.filter(F.col("reason").isNotNull())
            .groupBy("run_id", "reason").agg(F.count(F.lit(1)).alias("records")))


def expired_postings(valid: DataFrame, manifest: DataFrame) -> DataFrame:
    """Postings absent from the latest run: their last sighting and the
    number of runs since."""
    runs = manifest.groupBy("run_id").agg(F.min("pulled_at").alias("pulled_at"))
    latest = runs.agg(F.max("pulled_at")).scalar()
    per = valid.groupBy(ID).agg(
        F.max("pulled_at").alias("last_seen"),
        F.max(F.col("pulled_at") == latest).alias("_in_latest"))
    gone = per.filter(~F.col("_in_latest"))
    # Runs after a posting's last sighting: the runs table has one row per
    # run, so it is numbered once and joined on the sighting's timestamp.
    total = runs.agg(F.count(F.lit(1))).scalar()
    upto = runs.select(F.col("pulled_at").alias("last_seen"),
                       F.count(F.lit(1)).over(
                           Window.orderBy("pulled_at").rowsBetween(Window.unboundedPreceding,
                                                                   Window.currentRow)).alias("_upto"))
    return (gone.join(upto, "last_seen", "left")
            .select(ID, "last_seen", (total - F.coalesce(F.col("_upto"), F.lit(0))).cast("bigint")
                    .alias("runs_since")))


ISO_SECONDS_Z = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$"


def capture_lag(firsts: DataFrame) -> DataFrame:
    """Hours from a posting's creation to its first capture (toward zero)."""
    text = F.col("created_date")
    created = F.when(text.rlike(ISO_SECONDS_Z),
                     F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss'Z'")))
    lag = (F.unix_micros("pulled_at") - F.unix_micros("created_at"))
    hours = F.when(lag >= 0, F.floor(lag / F.lit(MICROS_PER_HOUR))).otherwise(
        F.ceil(lag / F.lit(MICROS_PER_HOUR)))
    return (firsts.select(ID, created.alias("created_at"), "pulled_at")
            .withColumn("lag_hours", hours.cast("bigint")))


VERSION_STATE = ["title", "salary_min", "salary_max", "description"]


def posting_versions(normalized: DataFrame) -> DataFrame:
    """Every version of a posting's pay and text and when it was advertised.

    A posting's state in a run is that of its first arrival there, taken by a
    minimum that combines map-side.  A version lasts as long as following runs
    with the posting show the same state; runs without it end nothing."""
    slot = ["combo_idx", "page", "pos"]
    state = F.struct(*VERSION_STATE)
    shown = (normalized.groupBy("posting_id", "run_id", "pulled_at")
             .agg(F.min(F.struct(*slot, state.alias("state"))).alias("first"))
             .select("posting_id", "run_id", "pulled_at", "first.state"))
    # One row for each run that shows the posting.
    runs = Window.partitionBy("posting_id").orderBy("pulled_at", "run_id")
    changed = ~F.col("state").eqNullSafe(F.lag("state").over(runs))
    numbered = (shown.withColumn("starts", changed.cast("int"))
                .withColumn("version", F.sum("starts").over(runs).cast("int")))
    versions = numbered.groupBy("posting_id", "version").agg(
        F.min("pulled_at").alias("valid_from"), F.count(F.lit(1)).alias("runs"), F.min("state").alias("state"))
    next_from = F.lead("valid_from").over(Window.partitionBy("posting_id").orderBy("version"))
    return versions.withColumn("valid_to", next_from).select(
        "posting_id", "version", "valid_from", "valid_to", "runs", "state.*")


def exclusive_finds(valid: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per search combination, the postings found, those that no other
    combination found in any run, and what the searches cost in calls.

    An id is exclusive when the least and the greatest combination that found
    it are the same, which needs no join of the finds with each other."""
    combo = ["title_bucket", "city_query"]
    found = valid.select("posting_id", F.struct(*combo).alias("combo")).distinct()
    owners = found.groupBy("posting_id").agg(F.min("combo").alias("least"), F.max("combo").alias("greatest"))
    own = (owners.filter(F.col("least") == F.col("greatest")).groupBy("least.title_bucket", "least.city_query")
           .agg(F.count(F.lit(1)).alias("exclusive")))
    finds = found.groupBy("combo.title_bucket", "combo.city_query").agg(F.count(F.lit(1)).alias("postings"))
    searches = with_page_cap(manifest).groupBy(*combo).agg(F.sum("calls").cast("bigint").alias("calls"))
    return (searches.join(finds, combo, "left").join(own, combo, "left").na.fill(0, ["postings", "exclusive"])
            .select(*combo, "postings", "exclusive", "calls",
                    F.when(F.col("calls") > 0, F.col("exclusive") / F.col("calls")).alias("exclusive_per_call")))
