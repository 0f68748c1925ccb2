"""Two weekly runs worked out by hand: statuses, counters, store contents,
exports and validation.  All records are made up for the test."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from hiregrid.functions.skills import load_dictionary
from hiregrid.operators import arrivals as A
from hiregrid.operators import dedup as D
from hiregrid.operators import metrics as M
from hiregrid.operators import quality as QC
from hiregrid.operators import reports as RP
from hiregrid.plans import jobs
from hiregrid.sources import sinks
from hiregrid.sources.store import PostingStore
from builders import Landing, dictionary, empty_pairs, empty_postings, record

A_AT = datetime(2024, 1, 8, 2, 0, 0, 123456)
B_AT = datetime(2024, 1, 15, 2, 0, 0, 654321)
DA, BA = "data analyst", "business analyst"

RUN_A = [
    (DA, "Brinmoor", record("1", "SQL Analyst", "Python and Power BI", (500000, 900000))),
    (DA, "Brinmoor", record(2, "Analyst", None, (900000, 400000))),
    (DA, "Westmere", record(None, "Analyst", "SQL")),
    (DA, "Westmere", record("3", "", "SQL")),
    (BA, "Brinmoor", record("1", "BA", "SAP")),
    (BA, "Larkton", record("3", "Excel Analyst", "SQL", (None, 600000))),
]
RUN_B = [
    (DA, "Brinmoor", record("2", "Analyst", "Tableau", (100000, 200000))),
    (BA, "Westmere", record("4", "Lead Power", "BI and sql", (700000, 700000))),
]
SKILLS = [("SQL", ["SQL"]), ("Python", ["Python"]), ("Excel", ["Excel"]),
          ("Power BI", ["Power BI"]), ("Tableau", ["Tableau"]), ("SAP", ["SAP"])]


@pytest.fixture(scope="module")
def tables(spark):
    land = Landing().run("A", A_AT, RUN_A).run("B", B_AT, RUN_B)
    landed, manifest = land.frames(spark)
    return landed, manifest, load_dictionary(dictionary(spark, SKILLS))


def _counts(spark, landed, manifest, stored):
    flags = A.with_validity(A.scan_landed_records(landed, manifest)).select(
        *A.SLOT_KEY, "pulled_at", "posting_id", "malformed")
    runs = M.run_metrics(M.combo_metrics(manifest, D.classify_arrivals(flags, stored)))
    return {r["run_id"]: (r["postings_fetched"], r["new_inserts"], r["skipped_duplicates"],
                          r["malformed_skipped"]) for r in runs.collect()}


def test_statuses_per_run(spark, tables):
    landed, manifest, _ = tables
    assert _counts(spark, landed, manifest, empty_postings(spark)) == {
        "A": (6, 3, 1, 2), "B": (2, 1, 1, 0)}


def test_same_data_as_a_third_run_is_all_duplicates(spark, tables):
    landed, manifest, _ = tables
    third = Landing().run("C", datetime(2024, 1, 22, 2), RUN_A)
    l3, m3 = third.frames(spark)
    counts = _counts(spark, landed.unionByName(l3), manifest.unionByName(m3), empty_postings(spark))
    assert counts["C"] == (6, 0, 4, 2)


def test_store_after_both_runs(spark, tables):
    landed, manifest, entries = tables
    store = PostingStore.scratch(spark, "two-runs", empty_postings(spark), empty_pairs(spark))
    jobs.ingest_run(store, landed, manifest, entries, "A")
    jobs.ingest_run(store, landed, manifest, entries, "B")
    postings = {r["posting_id"]: r for r in store.postings().collect()}
    assert sorted(postings) == ["1", "2", "3", "4"]
    assert postings["2"]["salary_min"] == 900000.0 and postings["2"]["description"] is None
    assert postings["1"]["title_bucket"] == DA and postings["3"]["title_bucket"] == BA

    counts = [tuple(r) for r in RP.skill_counts(store.pairs(), store.postings()).collect()]
    assert counts == [("SQL", 3, 1, 2), ("Power BI", 2, 1, 1), ("Excel", 1, 0, 1), ("Python", 1, 1, 0)]

    flat = RP.postings_flat(store.postings(), store.pairs()).collect()
    assert [(r["posting_id"], r["skills"]) for r in flat] == [
        ("4", "Power BI|SQL"), ("1", "Power BI|Python|SQL"), ("2", None), ("3", "Excel|SQL")]
    assert flat[0]["pulled_at"] == "2024-01-15T02:00:00.654321+00:00"

    report = {r["check_name"]: (r["status"], r["observed"], r["verdict"])
              for r in QC.validation_report(store.postings(), store.pairs(), store.run_log()).collect()}
    assert report == {"duplicate_keys": ("PASS", 0, "passed"), "salary_order": ("WARN", 1, "passed"),
                      "latest_run": ("PASS", 0, "passed"), "table_counts": ("INFO", 4, "passed")}
    summary = QC.table_counts(store.postings(), store.pairs()).first()
    assert (summary["postings"], summary["pairs"], summary["skills"]) == (4, 7, 4)

    log = {r["run_id"]: (r["postings_fetched"], r["new_inserts"]) for r in store.run_log().collect()}
    assert log == {"A": (6, 3), "B": (2, 1)}
    archived = spark.read.json(store.archive_path).count()
    assert archived == 8
    assert spark.read.parquet(store.quarantine_path).count() == 2


def test_retry_and_replay_converge(spark, tables):
    landed, manifest, entries = tables
    store = PostingStore.scratch(spark, "retry", empty_postings(spark), empty_pairs(spark))
    for run in ("A", "A", "B", "B", "A"):
        jobs.ingest_run(store, landed, manifest, entries, run)
    assert store.postings().count() == 4 and store.pairs().count() == 7
    assert store.run_log().count() == 2
    one_batch = PostingStore.scratch(spark, "one-batch", empty_postings(spark), empty_pairs(spark))
    jobs.load_runs(one_batch, landed, manifest, entries)
    a = sorted(tuple(r) for r in store.postings().collect())
    b = sorted(tuple(r) for r in one_batch.postings().collect())
    assert a == b
    assert sorted(map(tuple, store.pairs().collect())) == sorted(map(tuple, one_batch.pairs().collect()))


def test_run_landed_again_without_records_leaves_none(spark, tables):
    _, _, entries = tables
    store = PostingStore.scratch(spark, "relanded", empty_postings(spark), empty_pairs(spark))
    slots = [(DA, "Brinmoor", record("1", "SQL", None)), (DA, "Brinmoor", record(None, "x", None))]
    for failed in ((), (0,)):
        landed, manifest = Landing().run("A", A_AT, slots, failed=failed).frames(spark)
        result = jobs.load_runs(store, landed, manifest, entries)
    assert result.run_log.first()["postings_fetched"] == 0
    for left in (store.postings(), store.pairs(), store.arrivals(), spark.read.parquet(store.quarantine_path),
                 sinks.read_archive(spark, store.archive_path)):
        assert left.count() == 0


def test_failed_rebuild_leaves_the_old_tables(spark, tables, monkeypatch):
    landed, manifest, entries = tables
    store = PostingStore.scratch(spark, "half-rebuilt", empty_postings(spark), empty_pairs(spark))
    jobs.load_runs(store, landed, manifest, entries)

    def failing_write_pairs(self, rows):
        raise RuntimeError("simulated loss of the job after the postings write")

    monkeypatch.setattr(PostingStore, "write_pairs", failing_write_pairs)
    with pytest.raises(RuntimeError):
        jobs.rebuild_from_archive(store, A.scan_landed_records(landed, manifest).limit(1), manifest, entries)
    assert store.postings().count() == 4 and store.pairs().count() == 7


def test_validation_log_names_offenders(spark):
    rows = [(f"{i:02}", 2.0, 1.0) for i in range(12)]
    postings = spark.createDataFrame(rows, "posting_id string, salary_min double, salary_max double").select(
        *[F.col(f.name) if f.name in ("posting_id", "salary_min", "salary_max")
          else F.lit(None).cast(f.dataType).alias(f.name) for f in empty_postings(spark).schema])
    store = PostingStore.scratch(spark, "offenders", postings, empty_pairs(spark))
    jobs.validate_store(store)
    text = sinks.read_text_blocks(spark, store.validation_log_path).first()["value"]
    assert "    00, 01, 02, 03, 04, 05, 06, 07, 08, 09 and 2 more\n" in text


def test_failed_combination_counts_as_malformed(spark):
    land = Landing().run("A", A_AT, RUN_A, failed=(0,))
    landed, manifest = land.frames(spark)
    counts = _counts(spark, landed, manifest, empty_postings(spark))
    # Brinmoor/data analyst failed: its two records are not fetched, +1 malformed.
    assert counts["A"] == (4, 2, 0, 3)


def test_duplicate_keys_fail_validation(spark, tables):
    landed, manifest, _ = tables
    valid = A.normalize_postings(A.scan_landed_records(landed, manifest)).select(*A.POSTING_COLUMNS)
    report = QC.validation_report(valid, empty_pairs(spark), spark.createDataFrame(
        [], "run_id string, run_timestamp timestamp, combinations_queried bigint, "
            "postings_fetched bigint, new_inserts bigint, skipped_duplicates bigint, "
            "malformed_skipped bigint, actual_api_calls bigint, pagination_warnings bigint"))
    got = {r["check_name"]: (r["status"], r["verdict"]) for r in report.collect()}
    assert got["duplicate_keys"] == ("FAIL", "failed")
    assert got["latest_run"] == ("INFO", "failed")
    sample = QC.offender_sample({"duplicate_keys": QC.duplicate_keys(valid)}).collect()
    assert sorted((r["posting_id"], r["total"], r["remainder"]) for r in sample) == [
        ("1", 2, 0), ("2", 2, 0)]


def test_offender_sample_remainder(spark):
    rows = [(str(i), 2.0, 1.0) for i in range(11)]
    df = spark.createDataFrame(rows, "posting_id string, salary_min double, salary_max double").withColumns(
        {"title_bucket": F.lit("x"), "city_query": F.lit("y")})
    out = QC.offender_sample({"salary_violations": QC.salary_violations(df)}).orderBy("n").collect()
    assert len(out) == 10 and out[0]["posting_id"] == "0" and out[-1]["posting_id"] == "8"
    assert (out[0]["total"], out[0]["remainder"]) == (11, 1)
    ten = QC.offender_sample({"salary_violations": QC.salary_violations(df.limit(10))}).collect()
    assert {r["remainder"] for r in ten} == {0}


def test_run_retried_after_partial_write_converges(spark, tables, monkeypatch):
    landed, manifest, entries = tables
    clean = PostingStore.scratch(spark, "clean", empty_postings(spark), empty_pairs(spark))
    jobs.ingest_run(clean, landed, manifest, entries, "A")

    broken = PostingStore.scratch(spark, "broken", empty_postings(spark), empty_pairs(spark))
    real_write_pairs = PostingStore.write_pairs

    def failing_write_pairs(self, rows):
        raise RuntimeError("simulated loss of the job after the postings write")

    monkeypatch.setattr(PostingStore, "write_pairs", failing_write_pairs)
    with pytest.raises(RuntimeError):
        jobs.ingest_run(broken, landed, manifest, entries, "A")
    assert broken.postings().count() == 3 and broken.run_log().count() == 0
    monkeypatch.setattr(PostingStore, "write_pairs", real_write_pairs)
    jobs.ingest_run(broken, landed, manifest, entries, "A")

    assert sorted(map(tuple, broken.postings().collect())) == sorted(map(tuple, clean.postings().collect()))
    assert sorted(map(tuple, broken.pairs().collect())) == sorted(map(tuple, clean.pairs().collect()))
    assert sorted(map(tuple, broken.run_log().collect())) == sorted(map(tuple, clean.run_log().collect()))


def test_flat_export_sorts_ids_as_text(spark):
    at = datetime(2024, 1, 8, 2)
    rows = [(pid, "t", None, None, None, None, "INR", None, None, None, at, None, None, DA, "Brinmoor")
            for pid in ("9", "10", "100")]
    postings = spark.createDataFrame(rows, empty_postings(spark).schema)
    flat = RP.postings_flat(postings, empty_pairs(spark)).collect()
    assert [r["posting_id"] for r in flat] == ["10", "100", "9"]


def test_header_only_run_log_gives_info(spark):
    store = PostingStore.scratch(spark, "no-runs", empty_postings(spark), empty_pairs(spark))
    health = QC.latest_run_health(store.run_log()).collect()
    assert [(r["status"], r["malformed"]) for r in health] == [("INFO", None)]
    summary = jobs.validate_store(store).first()
    assert summary["verdict"] == "passed" and summary["latest_malformed"] is None


def test_rebuild_replaces_everything_the_store_held(spark, tables):
    landed, manifest, entries = tables
    stale = spark.createDataFrame([("99", "old", None, None, None, None, "INR", None, None, None,
                                    A_AT, None, None, DA, "Brinmoor")], empty_postings(spark).schema)
    store = PostingStore.scratch(spark, "rebuild", stale,
                                 spark.createDataFrame([("99", "SQL")], "posting_id string, skill string"))
    store.write_postings(stale.withColumn("load_id", F.lit("manual")))
    archive = A.scan_landed_records(landed, manifest)
    jobs.rebuild_from_archive(store, archive, manifest, entries)
    assert sorted(r["posting_id"] for r in store.postings().collect()) == ["1", "2", "3", "4"]
    assert "99" not in {r["posting_id"] for r in store.pairs().collect()}
    reopened = PostingStore(spark, store.root, stale, None)
    assert sorted(r["posting_id"] for r in reopened.postings().collect()) == ["1", "2", "3", "4"]


def test_written_exports_keep_their_order(spark, tables):
    import csv
    import glob
    landed, manifest, entries = tables
    store = PostingStore.scratch(spark, "exports", empty_postings(spark), empty_pairs(spark))
    jobs.load_runs(store, landed, manifest, entries)
    path, rows = jobs.export_postings_flat(store)
    assert rows == 4
    (part,) = glob.glob(path + "/part-*.csv")
    with open(part, newline="", encoding="utf-8") as fh:
        lines = list(csv.DictReader(fh))
    assert [r["posting_id"] for r in lines] == ["4", "1", "2", "3"]
    assert [r["skills"] for r in lines] == ["Power BI|SQL", "Power BI|Python|SQL", "", "Excel|SQL"]
    path, rows = jobs.export_skill_counts(store)
    (part,) = glob.glob(path + "/part-*.csv")
    with open(part, newline="", encoding="utf-8") as fh:
        assert [r["skill"] for r in csv.DictReader(fh)] == ["SQL", "Power BI", "Excel", "Python"]


def test_retag_backfill_replaces_stored_pairs(spark, tables):
    landed, manifest, entries = tables
    # Made-up stored pairs from an older dictionary, one of them an orphan.
    old_pairs = spark.createDataFrame([("1", "Hadoop"), ("77", "SQL")], "posting_id string, skill string")
    store = PostingStore.scratch(spark, "retag", empty_postings(spark), old_pairs)
    jobs.load_runs(store, landed, manifest, entries)
    assert ("77", "SQL") in {tuple(r) for r in store.pairs().collect()}
    jobs.retag_backfill(store, entries)
    expected = {("1", "SQL"), ("1", "Python"), ("1", "Power BI"), ("3", "Excel"), ("3", "SQL"),
                ("4", "Power BI"), ("4", "SQL")}
    assert {tuple(r) for r in store.pairs().collect()} == expected
    reopened = PostingStore(spark, store.root, empty_postings(spark), old_pairs)
    assert {tuple(r) for r in reopened.pairs().collect()} == expected


def test_failed_validation_is_signalled(spark, tables):
    landed, manifest, entries = tables
    twice = A.normalize_postings(A.scan_landed_records(landed, manifest)).select(*A.POSTING_COLUMNS)
    store = PostingStore.scratch(spark, "dups", twice, empty_pairs(spark))
    with pytest.raises(jobs.ValidationFailed):
        jobs.validate_store(store, raise_on_failure=True)
    blocks = sinks.read_text_blocks(spark, store.validation_log_path).collect()
    assert len(blocks) == 1 and "verdict: failed" in blocks[0]["value"]
    assert "[FAIL] 1. duplicate_keys" in blocks[0]["value"]
