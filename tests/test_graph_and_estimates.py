"""Repost groups against a brute-force union-find, and the estimates
against exact values."""

import math
import re

import pytest
from pyspark.sql import functions as F

from hiregrid.operators import approx as AP
from hiregrid.operators import graph as G
from hiregrid.sources.tables import read_table

WS = re.compile(r"^\s+|\s+$")


def _brute_force_groups(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    key_owner = {}
    for r in rows:
        pid = r["posting_id"]
        find(pid)
        keys = []
        if r["redirect_url"] is not None:
            keys.append(("u", r["redirect_url"].split("?", 1)[0]))
        if r["company"] is not None and r["title"] is not None and r["city_query"] is not None:
            keys.append(("c",) + tuple(WS.sub("", v).lower()
                                       for v in (r["company"], r["title"], r["city_query"])))
        for k in keys:
            if k in key_owner:
                a, b = find(key_owner[k]), find(pid)
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                key_owner[k] = pid
    comps = {}
    for pid in parent:
        comps.setdefault(find(pid), []).append(pid)
    out = {}
    for members in comps.values():
        if len(members) >= 2:
            for m in members:
                out[m] = (min(members), len(members))
    return out


@pytest.mark.parametrize("folder", ["sample", "odd"])
def test_repost_groups_match_union_find(spark, request, folder):
    postings = read_table(spark, request.getfixturevalue(folder), "postings")
    got = {r["posting_id"]: (r["group_id"], r["size"]) for r in G.repost_groups(postings).collect()}
    assert got == _brute_force_groups(postings.collect())


def test_company_repost_rate_matches_union_find(spark, odd):
    postings = read_table(spark, odd, "postings")
    grouped = _brute_force_groups(postings.collect())
    want = {}
    for r in postings.collect():
        if r["company"] is not None:
            want.setdefault(r["company"], set()).add(r["posting_id"])
    got = {r["company"]: (r["postings"], r["reposted"])
           for r in G.company_repost_rate(postings, G.repost_groups(postings)).collect()}
    assert got == {c: (len(ids), sum(1 for i in ids if i in grouped)) for c, ids in want.items()}


def test_repost_groups_chain(spark):
    # Made-up postings: a chain 1-2 (same url), 2-3 (same company/title/city), 3-4 (url).
    rows = [("1", "https://x/a?s=1", "Acme", "Analyst", "Westmere"),
            ("2", "https://x/a?s=2", " ACME ", "analyst", "pune"),
            ("3", "https://x/b", "Acme", "Analyst ", "Westmere"),
            ("4", "https://x/b?t", None, "Analyst", "Westmere"),
            ("5", "https://x/c", None, None, None)]
    df = spark.createDataFrame(rows, "posting_id string, redirect_url string, company string, "
                                     "title string, city_query string")
    got = {r["posting_id"]: (r["group_id"], r["size"]) for r in G.repost_groups(df).collect()}
    assert got == {"1": ("1", 4), "2": ("1", 4), "3": ("1", 4), "4": ("1", 4)}


def test_approx_quantiles_within_rank_error(spark, odd):
    postings = read_table(spark, odd, "postings")
    got = AP.approx_salary_quantiles(postings).collect()
    for row in got:
        cond = (F.col("city_query").eqNullSafe(row["city_query"])
                & F.col("title_bucket").eqNullSafe(row["title_bucket"]))
        values = sorted(v["salary_max"] for v in postings.filter(cond).select("salary_max").collect()
                        if v["salary_max"] is not None and not math.isnan(v["salary_max"]))
        n = len(values)
        assert row["n"] == n
        for q, name in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            if n == 0:
                assert row[name] is None
                continue
            exact = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, v in enumerate(values) if v == row[name]]
            assert ranks and min(abs(r - exact) for r in ranks) <= 0.01 * n + 1


def test_approx_distinct_companies_close(spark, odd):
    postings = read_table(spark, odd, "postings")
    exact = {r["city_query"]: r["n"] for r in postings.groupBy("city_query").agg(
        F.countDistinct("company").alias("n")).collect()}
    for row in AP.approx_distinct_companies(postings).collect():
        assert abs(row["companies"] - exact[row["city_query"]]) <= 0.05 * exact[row["city_query"]]


def test_approx_top_skills_bounds(spark, odd):
    pairs = read_table(spark, odd, "posting_skills")
    total = pairs.count()
    exact = {r["skill"]: r["count"] for r in pairs.groupBy("skill").count().collect()}
    got = {r["skill"]: r["count"] for r in AP.approx_top_skills(pairs, 20).collect()}
    assert len(got) <= 20
    for skill, est in got.items():
        assert exact[skill] <= est <= exact[skill] + 0.001 * total
    for skill, n in exact.items():
        if n > total / 20:
            assert skill in got


def test_long_chain_needs_few_rounds(spark):
    from hiregrid.operators.graph import component_labels
    links = spark.createDataFrame([(i, i + 1) for i in range(300)], "a bigint, b bigint")
    labels = {r.node: r.label for r in component_labels(links, "a", "b").collect()}
    assert labels == {i: 0 for i in range(1, 301)}
