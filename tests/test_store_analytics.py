"""Analyses over a store's typed arrivals (parsed once at load time) give
the same results as the same analyses over the raw landed tables."""

import pytest
from pyspark.sql import functions as F

from hiregrid.functions.skills import load_dictionary
from hiregrid.operators import arrivals as A
from hiregrid.operators import lifecycle as L
from hiregrid.plans import jobs
from hiregrid.plans import queries as Q
from hiregrid.sources.store import PostingStore
from hiregrid.sources.tables import Tables
from oracle_compare import normalise


@pytest.fixture(scope="module")
def loaded(spark, odd):
    t = Tables(spark, odd)
    store = PostingStore.scratch(spark, "analytics", t.postings, t.posting_skills)
    jobs.load_runs(store, t.landed_records, t.search_requests, load_dictionary(t.skill_terms))
    return store, t


def _same(a, b):
    assert normalise([tuple(r) for r in a.collect()]) == normalise([tuple(r) for r in b.collect()])


def test_lifecycle_from_typed_arrivals(spark, odd, loaded):
    store, t = loaded
    valid = store.arrivals().filter(~F.col("malformed"))
    normalized = valid.select(*A.SLOT_KEY, *A.POSTING_COLUMNS)
    _same(L.posting_lifetime(valid), Q.posting_lifetime(spark, odd))
    _same(L.cross_bucket_overlap(valid), Q.cross_bucket_overlap(spark, odd))
    _same(L.discarded_copy_changes(normalized), Q.discarded_copy_changes(spark, odd))
    _same(L.salary_change_detection(normalized), Q.salary_change_detection(spark, odd))
    _same(L.expired_postings(valid, t.search_requests), Q.expired_postings(spark, odd))


def test_store_after_loading_every_run_matches_insert_only_load(spark, odd, loaded):
    store, _ = loaded
    _same(store.postings(), Q.insert_if_absent(spark, odd))
    logged = {r["run_id"]: r["new_inserts"] for r in store.run_log().collect()}
    expected = {r["run_id"]: r["new_inserts"] for r in Q.run_metrics(spark, odd).collect()}
    assert logged == expected
