"""Hand-computed tagging cases against the dictionary table."""

import pytest
from pyspark.sql import functions as F

from hiregrid.functions.skills import load_dictionary, search_text, skills_of
from hiregrid.operators import tagging as T
from hiregrid.sources.tables import read_table

CASES = [
    ("PL/SQL and T-SQL", ["SQL"]),
    ("MySQL, NoSQL, sql_server", []),
    ("powerbi", ["Power BI"]),
    ("Power-BI", []),
    ("Power BI", ["Power BI"]),
    ("Power \t\n BI", ["Power BI"]),
    ("MSExcel", ["Excel"]),
    ("you will excel", ["Excel"]),
    ("excellent", []),
    ("ApacheSpark", ["Spark"]),
    ("PySpark", []),
    ("scikit-learn", ["Scikit-learn"]),
    ("scikit learn", []),
    ("GitHub", ["GitHub"]),
    ("Git Hub", ["Git"]),
    ("GitLab", []),
    ("Unix", ["Linux"]),
    ("500 ml", ["Machine Learning"]),
    ("HTML", []),
    ("éSQL", []),
    ("SQLé", []),
    ("SQL_", []),
    ("(sql)", ["SQL"]),
    ("data  modelling", ["Data Modeling"]),
    ("Python, SQL and sql", ["SQL", "Python"]),
    ("ＳＱＬ", []),
    ("", []),
]


@pytest.fixture(scope="module")
def entries(spark, sample):
    return load_dictionary(read_table(spark, sample, "skill_terms"))


@pytest.mark.parametrize("text,expected", CASES)
def test_skills_of_text(spark, entries, text, expected):
    row = spark.createDataFrame([(text,)], "t string").select(
        skills_of(F.col("t"), entries).alias("s")).first()
    assert row["s"] == expected


def test_search_text_joins_title_and_description(spark):
    df = spark.createDataFrame(
        [("a", "Lead Power", "BI and sql"), ("b", "", "x"), ("c", None, None), ("d", " ", None)],
        "posting_id string, title string, description string")
    got = {r["posting_id"]: r["t"] for r in df.select(
        "posting_id", search_text(F.col("title"), F.col("description")).alias("t")).collect()}
    assert got == {"a": "Lead Power BI and sql", "b": "x", "c": None, "d": " "}


def test_phrase_spans_title_and_description(spark, entries):
    df = spark.createDataFrame([("1", "Lead Power", "BI and sql")],
                               "posting_id string, title string, description string")
    assert T.extract_skills(df, entries).first()["skills"] == ["SQL", "Power BI"]


def test_repeated_posting_rows_are_merged(spark, entries):
    df = spark.createDataFrame([("1", "Python", None), ("1", None, "Tableau"), ("2", None, None)],
                               "posting_id string, title string, description string")
    got = {r["posting_id"]: r["skills"] for r in T.extract_skills(df, entries).collect()}
    assert got == {"1": ["Python", "Tableau"], "2": []}


FOLD_CASES = [
    ("ſql", ["SQL"]),          # long s matches s
    ("PYTHıN", []),            # dotless i matches i, but 'o' is missing
    ("pythın", []),
    ("AWſ", ["AWS"]),
    ("ҀSQL", []),
    ("GİT", ["Git"]),          # dotted capital I matches i
    ("Kafka", ["Kafka"]),  # Kelvin sign matches k
    ("power bi", ["Power BI"]),
    ("Power 　BI", ["Power BI"]),
]


@pytest.mark.parametrize("text,expected", CASES + FOLD_CASES)
def test_prefilter_never_changes_the_answer(spark, entries, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    row = df.select(skills_of(F.col("t"), entries, prefilter=True).alias("a"),
                    skills_of(F.col("t"), entries, prefilter=False).alias("b")).first()
    assert row["a"] == row["b"] == expected
