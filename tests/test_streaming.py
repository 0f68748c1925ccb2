"""The recurring load: one-shot, restarted and late-landing runs agree with
the declared semantics.  Manifests are written per run into a landing
folder created by the test."""

import os
import tempfile
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from hiregrid.functions.skills import load_dictionary
from hiregrid.operators import arrivals as A
from hiregrid.operators import dedup as D
from hiregrid.plans import jobs
from hiregrid.sources.store import PostingStore
from hiregrid.streaming import incremental as S
from builders import Landing, dictionary, empty_pairs, empty_postings, record

SKILLS = [("SQL", ["SQL"]), ("Python", ["Python"])]
DA = "data analyst"


def _land():
    t0 = datetime(2024, 1, 8, 2)
    land = Landing()
    land.run("w1", t0, [(DA, "Brinmoor", record("1", "SQL", "x")), (DA, "Brinmoor", record("2", "a", "b"))])
    # w2 is pulled before w3 but lands after it.
    land.run("w2", t0 + timedelta(days=7), [(DA, "Westmere", record("3", "Python", None)),
                                             (DA, "Westmere", record("4", "v1", None))],
             landed_after=timedelta(days=8))
    land.run("w3", t0 + timedelta(days=14), [(DA, "Brinmoor", record("4", "v3 SQL", None)),
                                              (DA, "Brinmoor", record("5", "e", None))])
    return land


def _write_manifests(spark, manifest, folder, runs):
    for r in runs:
        manifest.filter(F.col("run_id") == r).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"run={r}"))


def _stream(spark, landed, manifest_folder, schema, store, checkpoint, entries):
    manifests = S.Manifests(spark, manifest_folder + "/*", schema, base_path=manifest_folder, max_files=1)
    return S.run_incremental(store, landed, manifests, entries, checkpoint)


def test_manifest_in_two_files_loads_every_combination(spark):
    landed, manifest = _land().frames(spark)
    manifest = manifest.filter("run_id = 'w2'")
    landed = landed.filter("run_id = 'w2'").unionByName(landed.filter("run_id = 'w2'").withColumns(
        {"combo_idx": F.lit(0).cast("bigint"), "record": F.lit(record("6", "SQL", None))}))
    entries = load_dictionary(dictionary(spark, SKILLS))
    root = tempfile.mkdtemp(prefix="landing-")
    landing = os.path.join(root, "manifests")
    store = PostingStore.scratch(spark, "split", empty_postings(spark), empty_pairs(spark))
    for part in ("combo_idx < 2", "combo_idx >= 2"):
        manifest.filter(part).coalesce(1).write.mode("append").parquet(os.path.join(landing, "run=w2"))
        load = _stream(spark, landed, landing, manifest.schema, store, os.path.join(root, "ck"), entries)
    assert sorted(r["posting_id"] for r in store.postings().collect()) == ["3", "4", "6"]
    assert store.logged_runs() == {"w2": 10}
    assert sorted(r["posting_id"] for r in load.feed().collect()) == ["3", "4", "6"]


def test_restart_gives_same_tables_as_one_shot(spark):
    landed, manifest = _land().frames(spark)
    entries = load_dictionary(dictionary(spark, SKILLS))
    root = tempfile.mkdtemp(prefix="landing-")
    landing = os.path.join(root, "manifests")

    # One shot: every manifest present before the trigger.
    _write_manifests(spark, manifest, landing, ["w1", "w3", "w2"])
    one = PostingStore.scratch(spark, "one", empty_postings(spark), empty_pairs(spark))
    _stream(spark, landed, landing, manifest.schema, one, os.path.join(root, "ck1"), entries)

    # Restarted: the trigger sees w1, stops, then w3 and w2 land.
    landing2 = os.path.join(root, "manifests2")
    two = PostingStore.scratch(spark, "two", empty_postings(spark), empty_pairs(spark))
    _write_manifests(spark, manifest, landing2, ["w1"])
    _stream(spark, landed, landing2, manifest.schema, two, os.path.join(root, "ck2"), entries)
    _write_manifests(spark, manifest, landing2, ["w3"])
    _stream(spark, landed, landing2, manifest.schema, two, os.path.join(root, "ck2"), entries)
    _write_manifests(spark, manifest, landing2, ["w2"])
    load = _stream(spark, landed, landing2, manifest.schema, two, os.path.join(root, "ck2"), entries)
    # A replayed trigger with nothing new changes nothing.
    _stream(spark, landed, landing2, manifest.schema, two, os.path.join(root, "ck2"), entries)

    rows = {r["posting_id"]: r for r in two.postings().collect()}
    assert sorted(rows) == ["1", "2", "3", "4", "5"]
    # w2 landed late, so posting 4 keeps w3's copy.
    assert rows["4"]["title"] == "v3 SQL"
    assert sorted(map(tuple, one.postings().collect())) == sorted(map(tuple, two.postings().collect()))
    log = {r["run_id"]: (r["new_inserts"], r["skipped_duplicates"]) for r in two.run_log().collect()}
    assert log == {"w1": (2, 0), "w3": (2, 0), "w2": (1, 1)}
    feed = {r["posting_id"]: r["skills"] for r in load.feed().collect()}
    assert feed == {"1": ["SQL"], "2": [], "3": ["Python"], "4": ["SQL"], "5": []}
    counts = {r["skill"]: r["posting_count"] for r in load.skill_counts().collect()}
    assert counts == {"SQL": 2, "Python": 1}


def test_landing_order_matches_one_batch(spark):
    landed, manifest = _land().frames(spark)
    flags = A.with_validity(A.scan_landed_records(landed, manifest))
    ordered = flags.join(manifest.groupBy("run_id").agg(F.min("landed_at").alias("landed_at")), "run_id")
    norm = A.normalized_arrivals(ordered.drop("_v", "posting_id", "malformed"))
    norm = norm.join(manifest.groupBy("run_id").agg(F.min("landed_at").alias("landed_at")), "run_id")
    added = D.new_postings(norm, empty_postings(spark),
                           ["landed_at", "pulled_at", "combo_idx", "page", "pos", "run_id"])
    assert {r["posting_id"]: r["title"] for r in added.collect()}["4"] == "v3 SQL"


def test_batch_failing_midway_is_redone_after_restart(spark, monkeypatch):
    landed, manifest = _land().frames(spark)
    entries = load_dictionary(dictionary(spark, SKILLS))
    root = tempfile.mkdtemp(prefix="landing-")
    landing = os.path.join(root, "manifests")
    _write_manifests(spark, manifest, landing, ["w1", "w3", "w2"])
    clean = PostingStore.scratch(spark, "clean-stream", empty_postings(spark), empty_pairs(spark))
    _stream(spark, landed, landing, manifest.schema, clean, os.path.join(root, "ck-clean"), entries)

    store = PostingStore.scratch(spark, "crash", empty_postings(spark), empty_pairs(spark))
    real_export = jobs.export_skill_counts
    calls = {"n": 0}

    def export_failing_once(st, single_file=True):
        calls["n"] += 1
        if calls["n"] == 2:
            raise RuntimeError("simulated loss of the driver during the second batch")
        return real_export(st, single_file)

    monkeypatch.setattr(jobs, "export_skill_counts", export_failing_once)
    with pytest.raises(Exception):
        _stream(spark, landed, landing, manifest.schema, store, os.path.join(root, "ck"), entries)
    assert sorted(r["run_id"] for r in store.run_log().collect()) == ["w1"]
    monkeypatch.setattr(jobs, "export_skill_counts", real_export)
    load = _stream(spark, landed, landing, manifest.schema, store, os.path.join(root, "ck"), entries)

    assert sorted(map(tuple, store.postings().collect())) == sorted(map(tuple, clean.postings().collect()))
    assert sorted(map(tuple, store.pairs().collect())) == sorted(map(tuple, clean.pairs().collect()))
    assert sorted(r["run_id"] for r in store.run_log().collect()) == ["w1", "w2", "w3"]
    assert sorted(r["posting_id"] for r in load.feed().collect()) == ["1", "2", "3", "4", "5"]


def test_large_load_of_few_runs_is_written_where_it_is_read(spark, monkeypatch):
    landed, manifest = _land().frames(spark)
    entries = load_dictionary(dictionary(spark, SKILLS))
    small = PostingStore.scratch(spark, "small-load", empty_postings(spark), empty_pairs(spark))
    jobs.load_runs(small, landed, manifest, entries)
    plans = []
    for name in ("write_arrivals", "write_postings"):
        def noted(self, rows, *args, _write=getattr(PostingStore, name), **options):
            plans.append((rows._jdf.queryExecution().optimizedPlan().toString(), options))
            return _write(self, rows, *args, **options)
        monkeypatch.setattr(PostingStore, name, noted)
    monkeypatch.setattr(jobs, "LARGE_LOAD", 0, raising=False)
    large = PostingStore.scratch(spark, "large-load", empty_postings(spark), empty_pairs(spark))
    jobs.load_runs(large, landed, manifest, entries)
    assert "RebalancePartitions" not in plans[0][0]
    assert plans[1][1] == {"gather": False}
    for table in (PostingStore.postings, PostingStore.pairs, PostingStore.arrivals, PostingStore.run_log):
        assert sorted(map(str, table(large).collect())) == sorted(map(str, table(small).collect()))
