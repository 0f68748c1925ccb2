"""Jobs that change the store: loading runs, rebuilding, re-tagging,
validating and exporting.

``load_runs`` is the one loading routine.  It applies a set of complete runs
to the store as one batch: clear what earlier loads of the same runs wrote,
parse every fetched record once into the store's typed arrivals table,
archive the records from it, classify every arrival against the store and
earlier arrivals in the batch (kept as a table until the end), then write quarantine, postings, skill pairs and, last, the
run log, each as a replacement of the batch runs' partitions.  Applying runs
one by one in some order and applying them together with that order as the
arrival priority give the same tables, so the weekly run, the catch-up of
several runs, the rebuild and the streaming load all share it.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import records as R
from ..functions.skills import SkillEntry, with_patterns
from ..operators import arrivals as A
from ..operators import dedup as D
from ..operators import metrics as M
from ..operators import pages as PG
from ..operators import quality as QC
from ..operators import reports as RP
from ..operators import tagging as T
from ..sources import sinks
from ..session import OPEN_PARTITIONS, materialize, staged
from ..sources.store import PostingStore

PULLED_ORDER = A.ARRIVAL_ORDER
LANDING_ORDER = ["landed_at", "pulled_at", "combo_idx", "page", "pos", "run_id"]


# From this many searches on, of up to a hundred records each, a load has enough
# records to keep all cores busy where they are read.
LARGE_LOAD = 2000


class ValidationFailed(RuntimeError):
    """Raised by :func:`validate_store` when asked to signal a failed verdict."""


@dataclass
class LoadResult:
    run_ids: list[str]
    new_postings: DataFrame
    new_pairs: DataFrame
    run_log: DataFrame


def _batch_runs(manifest: DataFrame) -> list[str]:
    # One id per run in the batch; batches hold a handful of weekly runs.
    return sorted(r["run_id"] for r in manifest.select("run_id").distinct().collect())


def _to_gather(manifest: DataFrame, run_ids: list[str]) -> bool:
    """Whether to shuffle the records of a load to bring each run together.  It
    spreads a small load over the cores, and spares a load of many runs a file
    for each run and task.  A large load of few runs is written where it is read."""
    return len(run_ids) > OPEN_PARTITIONS or manifest.count() < LARGE_LOAD


def load_runs(store: PostingStore, landed: DataFrame, manifest: DataFrame,
              entries: list[SkillEntry], order: list[str] = PULLED_ORDER,
              archive: bool = True, seen_ids: DataFrame | None = None,
              write_log: bool = True, gather: bool = True) -> LoadResult:
    """Apply the runs of ``manifest`` to ``store`` as one batch (see module doc).

    ``gather=False`` says that ``landed`` is read from files of one run each, so
    that the records need not be shuffled to bring each run together.

    ``seen_ids`` (a posting_id column) lists ids that count as stored
    although the store does not hold them, such as the ids of runs applied
    to another copy of the store.  The run log marks a run as done, so it is
    written last; with ``write_log=False`` the caller writes
    ``result.run_log`` itself after its own steps."""
    run_ids = _batch_runs(manifest)
    arrivals = A.scan_landed_records(landed, manifest)
    if gather and _to_gather(manifest, run_ids):
        # Before the parse, which holds most of a record's text a second time.
        arrivals = arrivals.hint("rebalance", "run_id")
    flagged = A.with_posting_fields(A.with_validity(arrivals))
    # Each record is parsed once, into the store's typed arrivals table
    # (which keeps the raw text for the archive); every later step reads that
    # Parquet, pruned to the columns it needs.
    store.clear_runs(run_ids)
    batch = store.write_arrivals(flagged, run_ids)
    if archive:
        sinks.write_archive(batch, store.archive_path, run_ids, gather=False)
    stored = store.postings(exclude_loads=run_ids).select("posting_id")
    if seen_ids is not None:
        stored = stored.unionByName(seen_ids.select("posting_id"))
    flags = batch.select(*A.SLOT_KEY, "pulled_at", "posting_id", "malformed")
    if "landed_at" in order:
        landed_at = manifest.groupBy("run_id").agg(F.min("landed_at").alias("landed_at"))
        flags = flags.join(landed_at, "run_id")
    labelled = D.classify_arrivals(flags, stored, order).select(*A.SLOT_KEY, "posting_id", "status")
    with staged(labelled, "statuses") as statuses:
        new_slots = statuses.filter(F.col("status") == "new").select(*A.SLOT_KEY)
        store.write_postings(D.at_slots(batch, new_slots)
                             .select(*A.POSTING_COLUMNS, F.col("run_id").alias("load_id")), gather=False)
        runs = materialize(M.run_metrics(M.combo_metrics(manifest, statuses)))

    (batch.filter(F.col("malformed")).select(*A.SLOT_KEY, "pulled_at", "record")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_id").parquet(store.quarantine_path))

    added = store.postings_of(run_ids, with_load=True)
    # Written once: the pairs are read more than once to find the stored ones.
    with staged(T.row_skill_pairs(added, entries, ["load_id"]), "tagged") as tagged:
        store.write_pairs(D.not_stored(tagged, store.pairs(exclude_loads=run_ids), ("posting_id", "skill")))

    if write_log:
        store.write_run_log(runs)
        runs = store.run_log().filter(F.col("run_id").isin(run_ids))
    return LoadResult(run_ids, store.postings_of(run_ids), store.pairs_of(run_ids), runs)


def ingest_run(store: PostingStore, landed: DataFrame, manifest: DataFrame,
               entries: list[SkillEntry], run_id: str,
               seen_ids: DataFrame | None = None) -> LoadResult:
    """One weekly run end to end.  The landed table is filtered to the run
    first, so the scan reads only that run's row groups."""
    return load_runs(store, landed.filter(F.col("run_id") == run_id),
                     manifest.filter(F.col("run_id") == run_id), entries, seen_ids=seen_ids)


def rebuild_from_archive(store: PostingStore, archive: DataFrame, manifest: DataFrame,
                         entries: list[SkillEntry]) -> LoadResult:
    """Rebuild postings and pairs from the archived arrivals of every run, in
    run order: both tables (and any base tables under them) are replaced.
    The old ones stay in place until the new ones are complete."""
    landed = archive.select("run_id", "combo_idx", "page", "pos", "record")
    rebuilt = store.with_new("postings", "pairs")
    result = load_runs(rebuilt, landed, manifest, entries, archive=False, write_log=False, gather=False)
    rebuilt.adopt()
    store.write_run_log(result.run_log)
    return result


def retag_backfill(store: PostingStore, entries: list[SkillEntry]) -> DataFrame:
    """Replace the stored pairs with a fresh tagging of every stored posting."""
    tagged = store.with_new("pairs")
    tagged.write_pairs(T.retag_backfill(store.postings(), entries).withColumn("load_id", F.lit("retag")))
    tagged.adopt()
    return store.pairs()


def retag_with_patterns(store: PostingStore, entries: list[SkillEntry], patterns: dict[str, str]) -> DataFrame:
    """:func:`retag_backfill` with a dictionary in which the skills in
    ``patterns`` are found by a regular expression that may look at context.
    An invalid one raises a ValueError and leaves the store as it was."""
    return retag_backfill(store, with_patterns(store.spark, entries, patterns))


def ingest_response_pages(store: PostingStore, pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Load the search service's raw response pages (see ``operators.pages``):
    the first valid copy of each posting that is not stored yet.

    Returns the added postings and the unreadable pages with the combinations
    that they cost, which are also written to the store's ``unreadable_pages``."""
    with staged(PG.read_pages(pages).drop("_page"), "pages") as read:
        PG.unreadable_pages(read).write.mode("append").parquet(store.unreadable_pages_path)
        # Documents are parsed where they are read; a parsed page cannot be stored.
        arrivals = PG.page_arrivals(read.withColumn("_page", R.parse_record("document")))
        flags = A.with_validity(arrivals).select(*A.SLOT_KEY, "pulled_at", "posting_id", "malformed")
        firsts = materialize(D.first_by(flags, A.ARRIVAL_ORDER, [*A.SLOT_KEY, "malformed"]).filter(~F.col("malformed")))
        added = materialize(D.not_stored(firsts, store.postings()).select("posting_id", *A.SLOT_KEY))
        # Only the records to be added are read in full.  A page that landed in two
        # versions can hold other postings in the same slots.
        fields = A.normalized_arrivals(D.at_slots(arrivals, added))
        rows = D.first_arrivals(fields).join(added.select("posting_id"), "posting_id", "left_semi")
        run_ids = [r["run_id"] for r in read.select("run_id").distinct().collect()]
        store.write_postings(rows.withColumn("load_id", F.col("run_id")))
    return store.postings_of(run_ids), store.spark.read.parquet(store.unreadable_pages_path)


def restore_from_export(store: PostingStore, path: str) -> DataFrame:
    """Rebuild the store's two tables from the flat postings export at ``path``
    alone.  Descriptions and pairs without a posting were never exported.

    Returns one row per record of the file with its ``skills``."""
    flat = sinks.read_csv(store.spark, path, sinks.FLAT_SCHEMA).withColumns({
        "description": F.lit(None).cast("string"),
        "skills": F.coalesce(F.split("skills", "[|]"), F.array().cast("array<string>"))})
    restored = store.with_new("postings", "pairs")
    load = F.lit("restored").alias("load_id")
    restored.write_postings(flat.select(*A.POSTING_COLUMNS, load))
    restored.write_pairs(flat.select("posting_id", F.explode("skills").alias("skill")).distinct().select("*", load))
    restored.adopt()
    return flat.select(*A.POSTING_COLUMNS, "skills")


def repair_store(store: PostingStore, runs: DataFrame | None = None) -> DataFrame:
    """Mend a store that holds postings more than once: keep the first-seen row
    of each id, whole, and each skill pair of a stored posting once.

    Removed rows go to a new folder under ``repairs``, where ``copies`` says how
    many equal ones there were; nothing is replaced before they are written.  Both
    tables change in one step, and the repaired store is validated.  Returns the
    kept postings with ``removed``, the number of the id's other rows."""
    columns = A.POSTING_COLUMNS
    # Equal rows are counted first, so an id with very many copies is no large group.
    rows = store.postings().groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
    rows = materialize(rows.withColumn("row", F.struct(*columns)).select("posting_id", "row", "copies"))
    first = F.struct(F.col("row.pulled_at").isNull(), "row.pulled_at", "row")
    kept = materialize(rows.groupBy("posting_id").agg(F.min_by("row", first).alias("kept"), F.sum("copies").alias("n")))
    repairs = f"{store.root}/repairs/{uuid.uuid4().hex[:12]}"
    others = rows.join(kept.filter("n > 1"), "posting_id").withColumn(
        "copies", F.col("copies") - F.col("row").eqNullSafe(F.col("kept")).cast("int"))
    others.filter("copies > 0").select("row.*", "copies").write.parquet(f"{repairs}/postings")

    pairs = store.pairs().groupBy("posting_id", "skill").agg(F.count(F.lit(1)).alias("copies"))
    pairs = materialize(pairs.join(kept.select("posting_id", F.lit(1).alias("stored")), "posting_id", "left")
                        .na.fill(0, ["stored"]))
    (pairs.withColumn("copies", F.col("copies") - F.col("stored")).filter("copies > 0")
     .select("posting_id", "skill", "copies").write.parquet(f"{repairs}/posting_skills"))

    repaired, load = store.with_new("postings", "pairs"), F.lit("repaired").alias("load_id")
    repaired.write_postings(kept.select("kept.*", load))
    repaired.write_pairs(pairs.filter("stored = 1").select("posting_id", "skill", load))
    repaired.adopt()
    validate_store(store, runs)
    return kept.select("kept.*", (F.col("n") - 1).alias("removed"))


OFFENDERS_SHOWN = 10


def _render_block(findings: list, offenders: dict[str, list], when: datetime) -> str:
    """The log's text: each finding, and below it the first offenders, one JSON
    object on a line so that any id can be read back.  If there are more, a line
    lists the same ids, short, and says how many are left out."""
    lines = [f"=== validation {when.isoformat()} ==="]
    for f in findings:
        observed = "none" if f["observed"] is None else f["observed"]
        lines.append(f"[{f['status']}] {f['check_no']}. {f['check_name']} ({observed}): {f['detail']}")
        found = offenders.get(f["check_name"], [])
        lines += ["    " + json.dumps(o.asDict(), ensure_ascii=True) for o in found]
        if found and f["observed"] > len(found):
            shown = ", ".join(json.dumps(o["posting_id"])[1:-1] for o in found)
            lines.append(f"    {shown} and {f['observed'] - len(found)} more")
    lines.append(f"verdict: {findings[0]['verdict'] if findings else 'passed'}")
    return "\n".join(lines) + "\n"


def validate_store(store: PostingStore, runs: DataFrame | None = None,
                   raise_on_failure: bool = False, now: datetime | None = None) -> DataFrame:
    """Run the quality checks, append a timestamped block to the validation
    log and return the one-row summary; optionally raise when it failed.
    ``runs`` defaults to the store's run log.  The checks are computed once,
    as one row of facts, which feeds the block and the summary."""
    postings, pairs = store.postings(), store.pairs()
    runs = store.run_log() if runs is None else runs
    facts = materialize(QC.validation_facts(postings, pairs, runs))
    findings = QC.findings_from_facts(facts).orderBy("check_no").collect()
    checks = {"duplicate_keys": QC.duplicate_keys(postings).withColumnRenamed("occurrences", "observed"),
              "salary_order": QC.salary_violations(postings).select("posting_id")}
    offenders = {f["check_name"]: checks[f["check_name"]].orderBy("posting_id").limit(OFFENDERS_SHOWN).collect()
                 for f in findings if f["check_name"] in checks and f["observed"]}
    when = now or datetime.now(timezone.utc)
    sinks.append_text_block(store.spark, _render_block(findings, offenders, when),
                            store.validation_log_path)
    if raise_on_failure and findings and findings[0]["verdict"] == "failed":
        raise ValidationFailed("posting ids are stored more than once")
    return QC.summary_from_facts(facts)


def last_validation(store: PostingStore) -> DataFrame:
    """The latest block of the validation log, one row per line in written
    order: a ``finding`` of each check, its first ``offender`` rows, how many
    ``more`` there are, and the ``verdict``."""
    block = sinks.read_text_blocks(store.spark, store.validation_log_path).select(
        F.max_by("value", F.regexp_extract("value", r"=== validation (\S+) ===", 1)).alias("value"))
    # A block has a few dozen lines.
    lines = block.select(F.posexplode(F.split("value", "\n")).alias("n", "line")).filter("n > 0 and line != ''")
    line, finding = F.col("line"), r"^\[(\w+)\] \d+\. (\w+) \((\w+)\): "
    more = r"^    .* and (\d+) more$"
    kind = (F.when(line.startswith("["), "finding").when(line.rlike(more), "more")
            .when(line.startswith("    {"), "offender").otherwise("verdict"))
    offender = F.from_json(F.trim(line), "posting_id string, observed bigint")
    name = F.when(F.col("kind") == "finding", F.regexp_extract(line, finding, 2))
    above = Window.orderBy("n").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    number = (F.when(F.col("kind") == "finding", F.regexp_extract(line, finding, 3).try_cast("bigint"))
              .when(F.col("kind") == "offender", offender["observed"])
              .when(F.col("kind") == "more", F.regexp_extract(line, more, 1).try_cast("bigint")))
    status = (F.when(F.col("kind") == "finding", F.regexp_extract(line, finding, 1))
              .when(F.col("kind") == "verdict", F.regexp_extract(line, r"^verdict: (\w+)", 1)))
    return lines.withColumn("kind", kind).select(
        F.col("n").cast("bigint").alias("n"), "kind",
        F.when(F.col("kind") != "verdict", F.last(name, ignorenulls=True).over(above)).alias("check_name"),
        status.alias("status"), F.when(F.col("kind") == "offender", offender["posting_id"]).alias("posting_id"),
        number.alias("observed"))


def export_skill_counts(store: PostingStore, single_file: bool = True) -> tuple[str, int]:
    """Write the skill demand export as one CSV; returns (path, rows)."""
    path = f"{store.exports_path}/skill_counts"
    return path, sinks.write_csv(RP.skill_counts(store.pairs(), store.postings()), path, single_file)


def export_postings_flat(store: PostingStore, single_file: bool = True) -> tuple[str, int]:
    """Write the flat postings export as one CSV; returns (path, rows)."""
    path = f"{store.exports_path}/postings_flat"
    return path, sinks.write_csv(RP.postings_flat(store.postings(), store.pairs()), path, single_file)


def refresh_dashboard_datasets(store: PostingStore, k: int = 10) -> DataFrame:
    """Write the reporting tool's datasets (Parquet) and list their sizes."""
    postings, pairs = store.postings(), store.pairs()
    datasets = {
        "skill_demand": RP.skill_demand(pairs),
        "salary_by_city": RP.salary_stats(postings, ["city_query"]),
        "postings_by_bucket": RP.postings_by_bucket(postings),
        "top_companies": RP.top_companies(postings, k),
    }
    sizes = []
    for name, df in datasets.items():
        path = f"{store.dashboard_path}/{name}"
        df.write.mode("overwrite").parquet(path)
        sizes.append((name, path))
    spark: SparkSession = store.spark
    frames = [spark.read.parquet(p).agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(n).alias("dataset"), F.lit(p).alias("path"), "rows") for n, p in sizes]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
