"""Repairing, restoring and re-tagging a store, its validation log, and loading
response pages.  All postings and pages here are made up for the tests."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from builders import PAIRS_DDL, POSTINGS_DDL, empty_pairs, empty_postings, record
from hiregrid.functions.skills import R_IN_CONTEXT, SkillEntry
from hiregrid.operators import dedup, lifecycle, reports
from hiregrid.operators import pages as response_pages
from hiregrid.plans import jobs
from hiregrid.sources import sinks
from hiregrid.sources.store import PostingStore

T0 = datetime(2025, 1, 6, 2)
ODD_IDS = ["a,b", 'say "x"', "two\nlines", " blank ", "back\\slash", "é\r\nü", "{}", "=== x ==="]


def posting(id_, title="Analyst", pulled_at=T0, low=None, high=None, text=None, company="Acme"):
    return (id_, title, company, None, low, high, "INR", None, "", None, pulled_at, text, None, "data analyst", "Ashford")


def store_of(spark, postings, pairs=()):
    return PostingStore.scratch(spark, "upkeep", spark.createDataFrame(postings, POSTINGS_DDL),
                                spark.createDataFrame(list(pairs), PAIRS_DDL))


@pytest.fixture(scope="module")
def no_runs(spark):
    return spark.createDataFrame([], sinks.RUN_LOG_SCHEMA)


def test_repair(spark, no_runs):
    late = T0 + timedelta(days=7)
    rows = [posting("1", "late", late), posting("1", "first"), posting("1", "first"), posting("1", "undated", None),
            posting("2", low=9.0, high=1.0), posting("3", "only", None)]
    store = store_of(spark, rows, [("1", "SQL"), ("1", "SQL"), ("9", "SQL"), ("2", "dbt")])
    kept = {r.posting_id: (r.title, r.removed) for r in jobs.repair_store(store, no_runs).collect()}
    assert kept == {"1": ("first", 3), "2": ("Analyst", 0), "3": ("only", 0)}
    assert sorted(r.title for r in store.postings().collect()) == ["Analyst", "first", "only"]
    assert sorted(map(tuple, store.pairs().collect())) == [("1", "SQL"), ("2", "dbt")]
    repairs = f"{store.root}/repairs/*"
    gone = spark.read.parquet(repairs + "/postings").groupBy("title").agg(F.sum("copies")).collect()
    assert dict(map(tuple, gone)) == {"late": 1, "first": 1, "undated": 1}
    assert sorted(map(tuple, spark.read.parquet(repairs + "/posting_skills").collect())) == [("1", "SQL", 1), ("9", "SQL", 1)]
    assert "verdict: passed" in sinks.read_text_blocks(spark, store.validation_log_path).first().value
    assert jobs.repair_store(store, no_runs).agg(F.sum("removed")).first()[0] == 0


def test_restore_keeps_every_value(spark):
    rows = [posting(x, company=x, low=float("nan"), high=12e6) for x in ODD_IDS] + [posting("plain", "", None, company=None)]
    given = store_of(spark, rows, [("plain", "SQL"), ("plain", "dbt"), ("a,b", "SQL"), ("orphan", "SQL")])
    store = PostingStore.scratch(spark, "restored")
    restored = {r.posting_id: r for r in jobs.restore_from_export(store, jobs.export_postings_flat(given)[0]).collect()}
    assert set(restored) == {*ODD_IDS, "plain"} and all(restored[x].company == x for x in ODD_IDS)
    odd, plain = restored["a,b"], restored["plain"]
    assert odd.salary_min != odd.salary_min and odd.salary_max == 12e6 and odd.pulled_at == T0 and odd.contract_type == ""
    assert plain.title == "" and plain.company is None and plain.pulled_at is None and plain.skills == ["SQL", "dbt"]
    assert restored["{}"].skills == [] and store.postings().count() == len(rows)
    assert sorted(map(tuple, store.pairs().collect())) == [("a,b", "SQL"), ("plain", "SQL"), ("plain", "dbt")]


def test_offenders_are_named_in_the_log(spark, no_runs):
    store = store_of(spark, [posting(x) for x in ODD_IDS * 2] + [posting(f"z{i:02}", low=2.0, high=1.0) for i in range(12)])
    jobs.validate_store(store, no_runs, now=T0)
    with pytest.raises(jobs.ValidationFailed):
        jobs.validate_store(store, no_runs, raise_on_failure=True)
    assert sinks.read_text_blocks(spark, store.validation_log_path).count() == 2
    lines = jobs.last_validation(store).orderBy("n").collect()
    assert [r.n for r in lines] == list(range(1, len(lines) + 1))
    named = [(r.check_name, r.posting_id, r.observed) for r in lines if r.kind == "offender"]
    assert named == [("duplicate_keys", x, 2) for x in sorted(ODD_IDS, key=str.encode)] + [
        ("salary_order", f"z{i:02}", None) for i in range(10)]
    assert [(r.check_name, r.observed) for r in lines if r.kind == "more"] == [("salary_order", 2)]
    assert [r.status for r in lines if r.kind == "finding"] == ["FAIL", "WARN", "INFO", "INFO"]
    assert (lines[-1].kind, lines[-1].status, lines[-1].check_name) == ("verdict", "failed", None)


def test_patterns_with_context(spark):
    found = ["R, SQL", "r scripts", "Uses R and D", "R Programming", "R ,x"]
    others = ["R&D", "HR, finance", "R or SQL", "R_, x", "R android", "", "r"]
    store = store_of(spark, [posting(x, x) for x in found + others], [("old", "kept")])
    entries = [SkillEntry("SQL", 1, ("SQL",)), SkillEntry("R", 2, ("R",))]
    with pytest.raises(ValueError):
        jobs.retag_with_patterns(store, entries, {"R": "(r"})
    assert store.pairs().collect() == [("old", "kept")]
    pairs = {tuple(r) for r in jobs.retag_with_patterns(store, entries, {"R": R_IN_CONTEXT, "Any": "or"}).collect()}
    assert {i for i, skill in pairs if skill == "R"} == set(found)
    assert {i for i, skill in pairs if skill == "SQL"} == {"R, SQL", "R or SQL"} and ("R or SQL", "Any") in pairs


def test_response_pages(spark):
    def page(combo, number, document, run="1"):
        return run, T0 + timedelta(days=int(run)), combo, "data analyst", f"city {combo}", number, document

    def results(*records, count=None):
        return "{" + (f'"count": {count}, ' if count is not None else "") + f'"results": [{", ".join(records)}]}}'

    a, b, c, d = (record(x, x) for x in "abcd")
    pages = [page(1, 1, results(a, "null", '{"id": 0, "title": "x"}', b, count=51)), page(1, 2, results(c)), page(1, 3, results(d)),
             page(2, 1, results(d, count=60)), page(2, 2, "{broken"), page(3, 1, results(record("e", "e"), count=50)),
             page(3, 2, "{broken"), page(4, 1, "{}"), page(5, 1, "[1]"), page(6, 2, results(record("f", "f"))),
             page(1, 1, results(record("a", "later"), record(7, "seven")), run="2"), page(2, 1, '{"results": "none"}', run="2")]
    frame = spark.createDataFrame(pages + pages[:2], "run_id string, pulled_at timestamp, combo_idx bigint, title_bucket string, "
                                                     "city_query string, page int, document string")
    store = PostingStore(spark, PostingStore.scratch(spark, "pages").root, empty_postings(spark), empty_pairs(spark))
    added, unreadable = jobs.ingest_response_pages(store, frame)
    assert {(r.posting_id, r.title, r.city_query) for r in added.collect()} == {
        ("a", "a", "city 1"), ("b", "b", "city 1"), ("c", "c", "city 1"), ("e", "e", "city 3"), ("7", "seven", "city 1")}
    assert {(r.run_id, r.combo_idx, r.page) for r in unreadable.collect()} == {("1", 2, 2), ("1", 5, 1), ("2", 2, 1)}
    assert store.postings().count() == 5
    jobs.ingest_response_pages(store, frame)
    assert store.postings().count() == 5


def test_small_load_does_not_shuffle_the_store(spark, monkeypatch):
    stored = spark.range(5000).select(F.col("id").cast("string").alias("posting_id"))
    batch = spark.createDataFrame([("7",), ("x",), (None,), ("x",)], "posting_id string")
    found = dedup.not_stored(batch, stored)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan and "LeftSemi" in plan
    assert sorted(str(r.posting_id) for r in found.collect()) == ["None", "x", "x"]
    monkeypatch.setattr(dedup, "broadcast_if_small", lambda rows: rows)
    assert sorted(str(r.posting_id) for r in dedup.not_stored(batch, stored).collect()) == ["None", "x", "x"]


def test_added_arrivals_are_found_without_shuffling_the_others(spark, monkeypatch):
    ddl = "run_id string, combo_idx bigint, page int, pos int"
    places = [(run, combo, page, pos) for run in ("a", "b") for combo in (0, 1) for page in (1, 2) for pos in (0, 1, 63, 64, 65, 200)]
    wanted = [("a", 0, 1, 0), ("a", 0, 1, 63), ("a", 1, 2, 64), ("b", 1, 1, 200), ("c", 0, 1, 0)]
    rows = spark.createDataFrame([(*p, "text") for p in places + places[:1]], ddl + ", description string")
    slots = spark.createDataFrame(wanted, ddl)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = dedup.at_slots(rows, slots)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        expected = sorted(wanted[:4] + wanted[:1])
        assert sorted(tuple(r)[:4] for r in found.collect()) == expected
        monkeypatch.setattr(dedup, "broadcast_if_small", lambda masks: masks)
        assert sorted(tuple(r)[:4] for r in dedup.at_slots(rows, slots).collect()) == expected
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_documents_are_shuffled_once(spark):
    frame = spark.createDataFrame([("1", T0, 1, "data analyst", "Ashford", 1, "{}")], "run_id string, pulled_at timestamp, "
                                  "combo_idx bigint, title_bucket string, city_query string, page int, document string")
    plan = response_pages.read_pages(frame).drop("_page")._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("Scan") == 1 and "Join" not in plan


def test_page_landed_in_two_versions(spark):
    def page(run, *ids):
        return (run, T0 + timedelta(days=int(run)), 1, "data analyst", "Ashford", 1,
                '{"results": [' + ", ".join(record(i, f"{i} in {run}") for i in ids) + "]}")

    store = store_of(spark, [posting("old")])
    frame = spark.createDataFrame([page("1", "x", "y"), page("1", "old", "z"), page("2", "y", "x", "w")], "run_id string, "
                                  "pulled_at timestamp, combo_idx bigint, title_bucket string, city_query string, page int, document string")
    added, _ = jobs.ingest_response_pages(store, frame)
    assert sorted((r.posting_id, r.title) for r in added.collect()) == [
        ("w", "w in 2"), ("x", "x in 1"), ("y", "y in 1"), ("z", "z in 1")]


def test_premium_without_a_rest(spark):
    """Sums whose difference is not zero in floating point."""
    rows = [posting(str(i), high=x) for i, x in enumerate([0.1, 0.2, 0.3, 0.7, 0.0])]
    pairs = spark.createDataFrame([(str(i), "SQL") for i in range(4)], PAIRS_DDL)
    out = reports.skill_salary_premium(pairs, spark.createDataFrame(rows, POSTINGS_DDL)).first()
    assert (out.with_n, out.without_n, out.without_mean, out.premium) == (4, 1, 0.0, None) and abs(out.with_mean - 0.325) < 1e-12


def test_versions(spark):
    states = [("x", 1.0), ("x", 1.0), ("x", None), ("x", None), ("x", 1.0)]
    rows = [(f"r{i}", 1, 1, 0, *posting("p", title, T0 + timedelta(days=7 * i), low)) for i, (title, low) in enumerate(states)]
    rows.append(("r0", 2, 1, 0, *posting("p", "second copy in the run")))
    arrivals = spark.createDataFrame(rows, "run_id string, combo_idx int, page int, pos int, " + POSTINGS_DDL)
    out = lifecycle.posting_versions(arrivals).orderBy("version").collect()
    weeks = [T0 + timedelta(days=7 * i) for i in range(5)]
    assert [(r.version, r.valid_from, r.valid_to, r.runs, r.salary_min) for r in out] == [
        (1, weeks[0], weeks[2], 2, 1.0), (2, weeks[2], weeks[4], 2, None), (3, weeks[4], None, 1, 1.0)]
