"""Every query that has a DuckDB statement returns the same rows as it,
on the sample tables and on the odd tables (nulls, repeated rows and keys)."""

import os

import pytest

from hiregrid.plans import oracle
from hiregrid.plans import queries as Q
from oracle_compare import compare

NAMES = oracle.available()


def _no_python(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "PythonUDF" not in plan


@pytest.mark.parametrize("name", NAMES)
def test_sample_matches_statement(spark, sample, name):
    df = getattr(Q, name)(spark, sample)
    compare(df, oracle.statement(name), sample)
    _no_python(df)


@pytest.mark.parametrize("name", NAMES)
def test_odd_tables_match_statement(spark, odd, name):
    compare(getattr(Q, name)(spark, odd), oracle.statement(name), odd)


def test_every_statement_has_a_query():
    assert all(hasattr(Q, n) for n in NAMES)
    assert os.path.isdir(os.environ["TEST_DATA_DIR"])
