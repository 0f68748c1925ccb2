"""Plan checks: built-in expressions only, pruned scans, map-side combining."""

import pytest

from hiregrid.plans import queries as Q

PURE = ["classify_arrivals", "extract_skills", "export_skill_counts", "salary_by_city",
        "run_metrics", "insert_if_absent", "skill_cooccurrence", "discarded_copy_changes"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PURE)
def test_no_python_in_plan(spark, sample, name):
    plan = _plan(getattr(Q, name)(spark, sample))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_postings_scan_is_pruned(spark, sample):
    plan = _plan(Q.top_companies(spark, sample))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "postings" in line]
    assert scans and all("description" not in s and "redirect_url" not in s for s in scans)


def test_first_wins_combines_map_side(spark, sample):
    plan = _plan(Q.insert_if_absent(spark, sample))
    assert "partial_min" in plan
    assert "Window" not in plan


def test_landed_records_meet_the_manifest_by_broadcast(spark, sample):
    plan = _plan(Q.scan_landed_records(spark, sample))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_ranked_top_k_trims_before_the_shuffle(spark, sample):
    plan = _plan(Q.top_skills_per_city(spark, sample))
    assert "WindowGroupLimit" in plan and "Partial" in plan
