"""Named queries over a folder of landing and store tables.

Every function takes ``(spark, folder)`` and returns a lazy DataFrame whose
columns are the query's published result.  The folder holds one Parquet
dataset per table (search_requests, landed_records, postings,
posting_skills, skill_terms).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.skills import R_IN_CONTEXT, load_dictionary
from ..operators import approx as AP
from ..operators import arrivals as A
from ..operators import dedup as D
from ..operators import graph as G
from ..operators import joins as J
from ..operators import lifecycle as L
from ..operators import metrics as M
from ..operators import quality as QC
from ..operators import reconcile as RC
from ..operators import reports as RP
from ..operators import tagging as T
from ..session import materialize, new_scratch_dir
from ..sources import sinks
from ..sources.store import PostingStore
from ..sources.tables import Tables, broadcast_if_small, table_path
from ..streaming import incremental as S
from . import jobs


def _arrivals(t: Tables) -> DataFrame:
    return A.scan_landed_records(t.landed_records, t.search_requests)


def latest_run_id(t: Tables) -> str | None:
    """run_id of the run with the greatest pulled_at (a single value)."""
    row = (t.search_requests.select("run_id", "pulled_at")
           .orderBy(F.desc("pulled_at"), F.desc("run_id")).first())
    return row["run_id"] if row else None


# -- landing -----------------------------------------------------------------

def scan_landed_records(spark: SparkSession, folder: str) -> DataFrame:
    """One typed row per arrival on a kept page of a live combination."""
    return _arrivals(Tables(spark, folder))


def split_malformed(spark: SparkSession, folder: str) -> DataFrame:
    """Each arrival flagged valid or malformed by the required-field rule."""
    return _flags(Tables(spark, folder)).select(*A.SLOT_KEY, "posting_id", "malformed")


def _landed(t: Tables) -> DataFrame:
    """Arrivals of all runs with page copies still in."""
    return A.landed_arrivals(t.landed_records, t.search_requests)


def normalize_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid arrival flattened to the fifteen posting columns."""
    return A.normalize_postings(_landed(Tables(spark, folder)))


def page_cap(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and combination: calls, kept pages and truncation."""
    return A.page_cap(Tables(spark, folder).search_requests)


def query_grid(spark: SparkSession, folder: str) -> DataFrame:
    """The ordered search grid with its dedup priority and run count."""
    return J.query_grid(Tables(spark, folder).search_requests)


# -- dedup and store ------------------------------------------------------------

def dedup_first_wins(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Earliest valid arrival per posting id within one run (default: the latest run)."""
    t = Tables(spark, folder)
    run_id = run_id or latest_run_id(t)
    arrivals = A.landed_arrivals(t.landed_records.filter(F.col("run_id") == run_id),
                                 t.search_requests.filter(F.col("run_id") == run_id))
    return D.dedup_first_wins(A.normalized_arrivals(arrivals), run_id)


def insert_if_absent(spark: SparkSession, folder: str) -> DataFrame:
    """The postings table after an insert-only load of every landed run."""
    t = Tables(spark, folder)
    return D.insert_if_absent(t.postings, _postings_at(t, _added_slots(t)))


def classify_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Every arrival labelled malformed, new or duplicate."""
    return _statuses(Tables(spark, folder)).select(*A.SLOT_KEY, "posting_id", "status")


def new_skill_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Skill pairs of the postings an insert-only load adds."""
    t = Tables(spark, folder)
    entries = load_dictionary(t.skill_terms)
    added = _added_texts(t)
    return D.new_skill_pairs(T.skill_pairs(added, entries), t.posting_skills)


def enforce_skill_parent(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct skill pairs whose posting exists."""
    t = Tables(spark, folder)
    return D.enforce_skill_parent(t.posting_skills, t.postings)


def orphan_skill_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Skill pairs pointing to no stored posting, with their row counts."""
    t = Tables(spark, folder)
    return D.orphan_skill_pairs(t.posting_skills, t.postings)


# -- tagging ------------------------------------------------------------------

def search_text(spark: SparkSession, folder: str) -> DataFrame:
    """The text skills are searched in, per postings row."""
    return T.search_texts(Tables(spark, folder).postings)


def extract_skills(spark: SparkSession, folder: str) -> DataFrame:
    """Dictionary skills found in each stored posting."""
    t = Tables(spark, folder)
    return T.extract_skills(t.postings, load_dictionary(t.skill_terms))


def retag_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """The stored skill pairs after replacing them by those that the current
    dictionary finds in every stored posting."""
    t = Tables(spark, folder)
    return jobs.retag_backfill(_store(t, "retag"), load_dictionary(t.skill_terms))


# -- shared building blocks ----------------------------------------------------------

def _flags(t: Tables) -> DataFrame:
    """The materialised per-slot flags, computed once per query."""
    if t.cached("flags") is None:
        t.remember("flags", A.arrival_flags(t.landed_records, t.search_requests))
    return t.cached("flags")


def _statuses(t: Tables) -> DataFrame:
    flags = _flags(t).select(*A.SLOT_KEY, "pulled_at", "posting_id", "malformed")
    return D.classify_arrivals(flags, t.postings)


def _combos(t: Tables) -> DataFrame:
    return M.combo_metrics(t.search_requests, _statuses(t))


def _runs(t: Tables) -> DataFrame:
    return M.run_metrics(_combos(t))


def _valid(t: Tables) -> DataFrame:
    """Valid arrivals (one per slot) with posting_id and their query tags."""
    return _flags(t).filter(~F.col("malformed"))


def _added_slots(t: Tables) -> DataFrame:
    """The arrivals that an insert-only load of every run adds."""
    return D.new_slots(_flags(t), t.postings, keep=("title_bucket", "city_query"))


def _postings_at(t: Tables, slots: DataFrame) -> DataFrame:
    """The postings that arrived in ``slots``; no other record is parsed."""
    slots = broadcast_if_small(slots.select(*A.SLOT_KEY))
    rows = _landed(t).join(slots, A.SLOT_KEY, "left_semi").dropDuplicates(A.SLOT_KEY)
    return A.normalized_arrivals(rows).drop("malformed")


def _added_texts(t: Tables) -> DataFrame:
    """What skills are searched in, of the postings an insert-only load adds.
    Written once, so that the search of each skill does not repeat the parse."""
    return materialize(_postings_at(t, _added_slots(t)).select("posting_id", "title", "description"))


def _latest_health(t: Tables) -> DataFrame:
    """The latest run's health counters; only its own records are parsed."""
    latest = F.col("run_id") == F.lit(latest_run_id(t))
    manifest = t.search_requests.filter(latest)
    return M.run_health(manifest, A.arrival_flags(t.landed_records.filter(latest), manifest))


def _slots(t: Tables) -> DataFrame:
    """Every arrival's slot and query tags, without its record."""
    return _landed(t).select(*A.SLOT_KEY, "title_bucket", "city_query", "pulled_at").distinct()


# -- joins ------------------------------------------------------------------------------

def postings_with_skills(spark: SparkSession, folder: str) -> DataFrame:
    """Every postings row with each of its skill pairs, or a NULL skill."""
    t = Tables(spark, folder)
    return J.postings_with_skills(t.postings, t.posting_skills)


def skills_with_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Every skill pair with its posting's attributes (orphans drop out)."""
    t = Tables(spark, folder)
    return J.skills_with_postings(t.posting_skills, t.postings)


# -- run metrics ------------------------------------------------------------------------

def combo_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and combination: fetched, new, duplicate, malformed, failed, truncated."""
    return _combos(Tables(spark, folder)).select(
        "run_id", "combo_idx", "title_bucket", "city_query", "fetched", "new", "duplicate",
        "malformed", "failed", "truncated")


def run_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """One run-log row per run, plus the number of failed combinations."""
    return _runs(Tables(spark, folder)).select("run_id", *M.RUN_LOG_COLUMNS, "failed_combinations")


def truncation_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Reported hits the page cap left unfetched, per run and combination."""
    t = Tables(spark, folder)
    return M.truncation_gap(t.search_requests, _slots(t))


def monthly_api_calls(spark: SparkSession, folder: str, budget: int = 1000) -> DataFrame:
    """API calls per calendar month against the monthly budget."""
    return M.monthly_api_calls(Tables(spark, folder).search_requests, budget)


def late_landed_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Runs that landed after a later run had landed."""
    return M.late_landed_runs(Tables(spark, folder).search_requests)


# -- quality ------------------------------------------------------------------------------

def table_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Postings rows, pair rows and distinct skills."""
    t = Tables(spark, folder)
    return QC.table_counts(t.postings, t.posting_skills)


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Posting ids stored more than once."""
    return QC.duplicate_keys(Tables(spark, folder).postings)


def salary_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows with salary_min above salary_max."""
    return QC.salary_violations(Tables(spark, folder).postings)


def offender_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Up to ten offenders of each failing check, with totals."""
    p = Tables(spark, folder).postings
    return QC.offender_sample({"duplicate_keys": QC.duplicate_keys(p),
                               "salary_violations": QC.salary_violations(p)})


def latest_run(spark: SparkSession, folder: str) -> DataFrame:
    """The latest run's run-log row."""
    return QC.latest_run(_runs(Tables(spark, folder)))


def latest_run_health(spark: SparkSession, folder: str) -> DataFrame:
    """The latest run's health finding."""
    return QC.latest_run_health(_latest_health(Tables(spark, folder)))


def validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """The four validation findings and the verdict."""
    t = Tables(spark, folder)
    return QC.validation_report(t.postings, t.posting_skills, _latest_health(t))


def validate_skill_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Problems found in the skill dictionary."""
    return QC.validate_skill_terms(Tables(spark, folder).skill_terms)


# -- reports ------------------------------------------------------------------------------

def export_skill_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Postings per skill and title bucket, most demanded first: written as
    one CSV file and read back."""
    t = Tables(spark, folder)
    path, _ = jobs.export_skill_counts(_store(t, "skill-counts"))
    return sinks.read_csv(spark, path, RP.skill_counts(t.posting_skills, t.postings).schema)


def export_postings_flat(spark: SparkSession, folder: str) -> DataFrame:
    """Flat postings with their skills joined by '|', newest first: written as
    one CSV file and read back."""
    t = Tables(spark, folder)
    path, _ = jobs.export_postings_flat(_store(t, "postings-flat"))
    return sinks.read_csv(spark, path, RP.postings_flat(t.postings, t.posting_skills).schema)


def skill_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct postings per skill from the pair table."""
    return RP.skill_demand(Tables(spark, folder).posting_skills)


def salary_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Salary statistics per query city."""
    return RP.salary_stats(Tables(spark, folder).postings, ["city_query"])


def salary_by_city_role(spark: SparkSession, folder: str) -> DataFrame:
    """Salary statistics per query city and title bucket."""
    return RP.salary_stats(Tables(spark, folder).postings, ["city_query", "title_bucket"])


def postings_by_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct postings per title bucket with shares."""
    return RP.postings_by_bucket(Tables(spark, folder).postings)


def top_companies(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k companies with most postings."""
    return RP.top_companies(Tables(spark, folder).postings, k)


def top_companies_per_city(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k companies with most postings in each city."""
    return RP.top_companies_per_city(Tables(spark, folder).postings, k)


def weekly_skill_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Skill demand by week of first sighting."""
    t = Tables(spark, folder)
    return RP.weekly_skill_trend(t.posting_skills, t.postings)


def weekly_salary_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Mean salaries by week of first sighting and title bucket."""
    return RP.weekly_salary_trend(Tables(spark, folder).postings)


def weekly_company_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Postings per company by week of first sighting."""
    return RP.weekly_company_trend(Tables(spark, folder).postings)


def skill_rank_change(spark: SparkSession, folder: str) -> DataFrame:
    """Week-over-week change of each skill's demand rank."""
    t = Tables(spark, folder)
    return RP.skill_rank_change(t.posting_skills, t.postings)


def new_postings_per_week(spark: SparkSession, folder: str) -> DataFrame:
    """Postings first seen per week, title bucket and city, after loading every run."""
    t = Tables(spark, folder)
    # An id stored once with and once without a time was first seen at that time.
    order_cols = ["undated", "pulled_at", "_src", "combo_idx", "page", "pos", "title_bucket", "city_query"]
    stored = t.postings.select(
        "posting_id", "pulled_at", "title_bucket", "city_query", F.lit(0).alias("_src"),
        F.lit(None).cast("bigint").alias("combo_idx"), F.lit(None).cast("int").alias("page"),
        F.lit(None).cast("int").alias("pos"))
    added = _added_slots(t).select(
        "posting_id", "pulled_at", "title_bucket", "city_query", F.lit(1).alias("_src"),
        "combo_idx", "page", "pos")
    table = stored.unionByName(added).withColumn("undated", F.col("pulled_at").isNull()).select(
        "posting_id", F.struct(*[F.col(c) for c in order_cols]).alias("_order"))
    return RP.new_postings_per_week(table)


def skill_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of skills asked for together, with lift."""
    t = Tables(spark, folder)
    return RP.skill_cooccurrence(t.posting_skills, t.postings)


def skill_share_by_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each bucket's postings asking for each skill."""
    t = Tables(spark, folder)
    return RP.skill_share_by_bucket(t.posting_skills, t.postings)


def salary_by_skill(spark: SparkSession, folder: str) -> DataFrame:
    """Salary level of postings asking for each skill."""
    t = Tables(spark, folder)
    return RP.salary_by_skill(t.posting_skills, t.postings)


def skill_salary_premium(spark: SparkSession, folder: str) -> DataFrame:
    """Upper-salary premium of each skill within each title bucket."""
    t = Tables(spark, folder)
    return RP.skill_salary_premium(t.posting_skills, t.postings)


def company_skill_profile(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Each company's k most asked-for skills."""
    t = Tables(spark, folder)
    return RP.company_skill_profile(t.posting_skills, t.postings, k)


def top_skills_per_city(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k most demanded skills per city."""
    t = Tables(spark, folder)
    return RP.top_skills_per_city(t.posting_skills, t.postings, k)


def skill_demand_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct postings per city and skill, with the analyst-bucket split."""
    t = Tables(spark, folder)
    return RP.skill_demand_by_city(t.posting_skills, t.postings)


def postings_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct postings per bucket, category and contract type."""
    return RP.postings_by_category(Tables(spark, folder).postings)


def contract_type_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Contract types per bucket and city with mean upper salary."""
    return RP.contract_type_mix(Tables(spark, folder).postings)


def company_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Company spellings that split one employer's counts."""
    return RP.company_name_variants(Tables(spark, folder).postings)


# -- lifecycle ------------------------------------------------------------------------------

def posting_lifetime(spark: SparkSession, folder: str) -> DataFrame:
    """First and last sighting, runs, combinations and weeks listed per posting."""
    return L.posting_lifetime(_valid(Tables(spark, folder)))


def cross_bucket_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Postings found under several titles or cities and the tags they kept."""
    return L.cross_bucket_overlap(_valid(Tables(spark, folder)))


def discarded_copy_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Later copies whose pay or text differ from the first copy."""
    # Read three times by the hot-id split join, so parsed once and kept.
    normalized = materialize(A.normalize_postings(_landed(Tables(spark, folder))))
    return L.discarded_copy_changes(normalized)


def salary_change_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Whether advertised pay moved across a posting's arrivals."""
    return L.salary_change_detection(A.normalize_postings(_landed(Tables(spark, folder))))


def malformed_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected records per run and reason."""
    return L.malformed_reasons(A.with_validity(_landed(Tables(spark, folder))))


def expired_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Postings missing from the latest run."""
    t = Tables(spark, folder)
    return L.expired_postings(_valid(t), t.search_requests)


def capture_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Hours between a posting's creation and its first capture."""
    t = Tables(spark, folder)
    return L.capture_lag(_postings_at(t, D.first_by(_valid(t), A.ARRIVAL_ORDER, A.SLOT_KEY)))


def posting_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each posting's pay and text, with the time it was advertised."""
    t = Tables(spark, folder)
    return L.posting_versions(A.normalize_postings(_landed(t)))


def exclusive_finds(spark: SparkSession, folder: str) -> DataFrame:
    """Per search combination, the postings no other search found and their cost in calls."""
    t = Tables(spark, folder)
    return L.exclusive_finds(_valid(t), t.search_requests)


def skill_pair_trend(spark: SparkSession, folder: str) -> DataFrame:
    """How often two skills are asked for together, by week, with the change."""
    t = Tables(spark, folder)
    return RP.skill_pair_trend(t.posting_skills, t.postings)


# -- loading checks -----------------------------------------------------------------------

def dedup_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: table growth against logged inserts, and what a replay would add."""
    t = Tables(spark, folder)
    return RC.dedup_reconciliation(t.postings, _added_slots(t), _valid(t), _runs(t))


def replay_idempotence(spark: SparkSession, folder: str) -> DataFrame:
    """Counters of the latest run loaded again under a new run id."""
    t = Tables(spark, folder)
    copy_landed, copy_manifest = RC.replay_copy(t.landed_records, t.search_requests)
    copy_flags = A.with_validity(A.scan_landed_records(copy_landed, copy_manifest)).select(
        "posting_id", "malformed")
    return RC.replay_idempotence(copy_flags, copy_manifest, _valid(t), t.postings)


def dictionary_change_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Stored pairs against a fresh tagging with the current dictionary, per skill."""
    t = Tables(spark, folder)
    entries = load_dictionary(t.skill_terms)
    old = D.enforce_skill_parent(t.posting_skills, t.postings)
    new = T.retag_backfill(t.postings, entries)
    return RC.dictionary_change_impact(old, new, [e.skill for e in entries])


# -- estimates and groups -------------------------------------------------------------------

def approx_salary_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate upper-salary percentiles per city and bucket."""
    return AP.approx_salary_quantiles(Tables(spark, folder).postings)


def approx_distinct_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct companies per city."""
    return AP.approx_distinct_companies(Tables(spark, folder).postings)


def approx_top_skills(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The heaviest skills over the stored pairs."""
    return AP.approx_top_skills(Tables(spark, folder).posting_skills, k)


def repost_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Posting ids that are likely one job reposted, grouped."""
    return G.repost_groups(Tables(spark, folder).postings)


# -- jobs that write -----------------------------------------------------------------------
#
# Each of these runs the job against a store in a fresh folder under the
# session's checkpoint root, layered over the folder's postings and skill
# pairs (read, never rewritten), and returns what the job wrote, read back.

def _store(t: Tables, label: str, with_base: bool = True) -> PostingStore:
    if with_base:
        return PostingStore.scratch(t.spark, label, t.postings, t.posting_skills)
    return PostingStore.scratch(t.spark, label)


def write_raw_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every run's fetched records as JSON Lines and read them back."""
    t = Tables(spark, folder)
    path = new_scratch_dir(spark, "archive")
    sinks.write_archive(_arrivals(t), path)
    return sinks.read_archive(spark, path)


def ingest_run(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Postings the weekly run ``run_id`` (default: the latest) adds.

    The run is ingested with archive, quarantine, postings, pairs and
    run-log writes into a store over the folder's tables.  Ids with a valid
    arrival in an earlier run count as stored, as they are in a store that
    has taken every run so far.
    """
    t = Tables(spark, folder)
    run_id = run_id or latest_run_id(t)
    store = _store(t, "ingest-run")
    cutoff = t.search_requests.filter(F.col("run_id") == run_id).agg(F.min("pulled_at")).scalar()
    earlier = _valid(t).filter(F.col("pulled_at") < cutoff).select("posting_id").distinct()
    return jobs.ingest_run(store, t.landed_records, t.search_requests,
                           load_dictionary(t.skill_terms), run_id, seen_ids=earlier).new_postings


def rebuild_from_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Postings rebuilt from the archived arrivals of every run, from empty tables."""
    t = Tables(spark, folder)
    store = _store(t, "rebuild", with_base=False)
    sinks.write_archive(_arrivals(t), store.archive_path)
    archive = sinks.read_archive(spark, store.archive_path)
    jobs.rebuild_from_archive(store, archive, t.search_requests, load_dictionary(t.skill_terms))
    return store.postings()


def validate_store(spark: SparkSession, folder: str) -> DataFrame:
    """Validation summary; the findings block is appended to the store's log."""
    t = Tables(spark, folder)
    return jobs.validate_store(_store(t, "validate"), runs=_latest_health(t))


def retag_with_patterns(spark: SparkSession, folder: str, patterns: dict[str, str] | None = None) -> DataFrame:
    """The stored skill pairs after re-tagging every posting with a dictionary
    in which some skills are found by a pattern (default: the letter R in context)."""
    t = Tables(spark, folder)
    return jobs.retag_with_patterns(_store(t, "retag-patterns"), load_dictionary(t.skill_terms),
                                    {"R": R_IN_CONTEXT} if patterns is None else patterns)


def repair_store(spark: SparkSession, folder: str) -> DataFrame:
    """The postings kept by a repair of the store, with how many rows of each id went."""
    t = Tables(spark, folder)
    return jobs.repair_store(_store(t, "repair"))


def log_validation_offenders(spark: SparkSession, folder: str) -> DataFrame:
    """The log block of a validation, which names the offenders, read back."""
    t = Tables(spark, folder)
    store = _store(t, "offenders")
    try:
        jobs.validate_store(store, runs=_latest_health(t), raise_on_failure=True)
    except jobs.ValidationFailed:
        pass  # the block says so
    return jobs.last_validation(store)


def refresh_dashboard_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Write the four dashboard datasets and list their row counts."""
    t = Tables(spark, folder)
    return jobs.refresh_dashboard_datasets(_store(t, "dashboard")).select("dataset", "rows")


# -- streaming ----------------------------------------------------------------------------------

def _incremental(spark: SparkSession, folder: str, label: str, feed: bool = False,
                 export: bool = False) -> S.IncrementalLoad:
    t = Tables(spark, folder)
    store = _store(t, label)
    schema = t.search_requests.schema
    manifests = S.Manifests(spark, table_path(folder, "search_requests") + "*", schema,
                            base_path=folder)
    checkpoint = new_scratch_dir(spark, label + "-checkpoint")
    return S.run_incremental(store, t.landed_records, manifests, load_dictionary(t.skill_terms),
                             checkpoint, feed=feed, export=export)


def incremental_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Postings the recurring load adds when every landed run streams in."""
    return _incremental(spark, folder, "incremental").store.postings_of()


def streaming_skill_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The skill-count export as kept current by the recurring load."""
    return _incremental(spark, folder, "stream-skill-counts", export=True).skill_counts()


def streaming_run_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """The run log the recurring load writes, one row per run."""
    return _incremental(spark, folder, "stream-run-log").store.run_log()


def streaming_new_postings(spark: SparkSession, folder: str) -> DataFrame:
    """The feed of newly seen postings with their skills."""
    return _incremental(spark, folder, "stream-feed", feed=True).feed()


# -- further reports ------------------------------------------------------------------------

def skill_pairs_per_run(spark: SparkSession, folder: str) -> DataFrame:
    """Skills asked for by the postings each run added, with their share of
    the run's additions: which skills a week's new postings brought in."""
    t = Tables(spark, folder)
    skills = T.extract_skills(_added_texts(t), load_dictionary(t.skill_terms))
    tagged = skills.join(_added_slots(t).select("posting_id", "run_id"), "posting_id")
    return RP.skill_pairs_per_run(tagged)


def company_repost_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each company's postings that fall in repost groups."""
    postings = Tables(spark, folder).postings
    return G.company_repost_rate(postings, G.repost_groups(postings))


def skill_demand_by_company_size(spark: SparkSession, folder: str) -> DataFrame:
    """Skill demand split by the size of the hiring company."""
    t = Tables(spark, folder)
    return RP.skill_demand_by_company_size(t.posting_skills, t.postings)


def salary_band_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly upper-salary quartiles of newly seen postings per bucket and
    city, with the week-on-week change of the median."""
    return RP.salary_band_drift(Tables(spark, folder).postings)


def run_yield(spark: SparkSession, folder: str) -> DataFrame:
    """New postings per API call and the repeat share of each run."""
    return M.run_yield(_runs(Tables(spark, folder)))


# -- sources and sinks, each as a write followed by a read back ---------------------------

def tag_query_context(spark: SparkSession, folder: str) -> DataFrame:
    """Each arrival stamped with the title and city that found it and its
    run's single timestamp."""
    return _slots(Tables(spark, folder))


def table_store(spark: SparkSession, folder: str) -> DataFrame:
    """The stored postings written to a fresh store as one load and read back."""
    t = Tables(spark, folder)
    store = _store(t, "table-store", with_base=False)
    store.write_postings(t.postings.withColumn("load_id", F.lit("initial")))
    store.write_pairs(t.posting_skills.withColumn("load_id", F.lit("initial")))
    return store.postings()


def run_log_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The run log written as CSV (header, one file per run) and read back typed."""
    t = Tables(spark, folder)
    path = new_scratch_dir(spark, "run-log")
    sinks.write_run_log(_runs(t), path)
    return sinks.read_run_log(spark, path)


def csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """The skill-count export written as one CSV and read back typed."""
    t = Tables(spark, folder)
    df = RP.skill_counts(t.posting_skills, t.postings)
    path = new_scratch_dir(spark, "csv-export") + "/skill_counts"
    sinks.write_csv(df, path)
    return sinks.read_csv(spark, path, df.schema)


def validation_log(spark: SparkSession, folder: str) -> DataFrame:
    """Validation blocks appended to the log and read back: one row per block
    with its verdict line and its number of findings."""
    t = Tables(spark, folder)
    store = _store(t, "validation-log")
    runs = _latest_health(t)
    jobs.validate_store(store, runs=runs)
    jobs.validate_store(store, runs=runs)
    blocks = sinks.read_text_blocks(spark, store.validation_log_path)
    return blocks.select(
        F.regexp_extract("value", r"verdict: (\w+)", 1).alias("verdict"),
        F.size(F.filter(F.split("value", "\n"), lambda x: x.startswith("["))).alias("findings"))
