"""Properties: repartitioned inputs give the same results, run-log counters
balance, and skill matching agrees with an independent regex engine."""

import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hiregrid.functions.skills import SkillEntry, load_dictionary, skills_of
from hiregrid.operators import arrivals as A
from hiregrid.operators import dedup as D
from hiregrid.operators import reports as RP
from hiregrid.plans import queries as Q
from hiregrid.sources.tables import read_table
from oracle_compare import normalise


def _rows(df):
    return normalise([tuple(r) for r in df.collect()])


def test_first_wins_survives_repartitioning(spark, odd):
    landed = read_table(spark, odd, "landed_records")
    manifest = read_table(spark, odd, "search_requests")
    stored = read_table(spark, odd, "postings")
    base = D.new_postings(A.normalized_arrivals(A.landed_arrivals(landed, manifest)), stored)
    shuffled = D.new_postings(A.normalized_arrivals(A.landed_arrivals(
        landed.repartition(7, "record").sortWithinPartitions(F.desc("pos")), manifest.repartition(3))),
        stored.repartition(5))
    assert _rows(base) == _rows(shuffled)


def test_skill_counts_survive_repartitioning(spark, odd):
    pairs = read_table(spark, odd, "posting_skills")
    postings = read_table(spark, odd, "postings")
    assert _rows(RP.skill_counts(pairs, postings)) == _rows(
        RP.skill_counts(pairs.repartition(6), postings.repartition(4, "company")))


@pytest.mark.parametrize("folder", ["sample", "odd"])
def test_run_log_counters_balance(spark, request, folder):
    for r in Q.run_metrics(spark, request.getfixturevalue(folder)).collect():
        assert r["postings_fetched"] == (r["new_inserts"] + r["skipped_duplicates"]
                                         + r["malformed_skipped"] - r["failed_combinations"])


def test_replayed_run_adds_nothing(spark, odd):
    row = Q.replay_idempotence(spark, odd).first()
    assert row["new"] == 0


def test_reconciliation_balances(spark, odd):
    rows = Q.dedup_reconciliation(spark, odd).collect()
    assert rows and all(r["balanced"] and r["replay_adds"] == 0 for r in rows)


# Skill matching against Python's re module, which implements the same rule
# independently: whole words (no letter, digit or underscore on either side),
# any letter case, a space in a form standing for any run of white space.
ALPHABET = st.sampled_from(list("SQLsqlPythonpyAWSawsGitgitHubMLml_-.,/ 0123456789é") + [" ", "\t"])
FORMS = [("SQL", ("SQL",)), ("Python", ("Python",)), ("AWS", ("AWS", "Amazon Web Services")),
         ("Git", ("Git",)), ("GitHub", ("GitHub",)), ("Machine Learning", ("Machine Learning", "ML")),
         ("Power BI", ("Power BI",)), ("Scikit-learn", ("scikit-learn", "sklearn"))]
ENTRIES = [SkillEntry(s, i + 1, f) for i, (s, f) in enumerate(FORMS)]


def _python_skills(text):
    found = []
    for skill, forms in FORMS:
        for form in forms:
            body = r"\s*".join(re.escape(p) for p in form.split(" "))
            if re.search(r"(?<!\w)" + body + r"(?!\w)", text, re.IGNORECASE):
                found.append(skill)
                break
    return found


@settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=st.lists(st.text(alphabet=ALPHABET, max_size=40), min_size=1, max_size=30))
def test_skill_matching_agrees_with_python_re(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r["i"]: r["s"] for r in df.select("i", skills_of(F.col("t"), ENTRIES).alias("s")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == _python_skills(t), t


def test_dictionary_table_loads_in_order(spark, sample):
    entries = load_dictionary(read_table(spark, sample, "skill_terms"))
    assert [e.ordinal for e in entries] == sorted(e.ordinal for e in entries)
    assert entries[0].skill == "SQL"
