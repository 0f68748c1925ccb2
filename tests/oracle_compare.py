"""Compare a Spark query result with its DuckDB statement, ignoring row order."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("search_requests", "landed_records", "postings", "posting_skills", "skill_terms")


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duckdb_rows(sql: str, folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, float(f"{v:.9g}"))
    if isinstance(v, (list, tuple)):
        return (3, tuple(_norm(x) for x in v))
    if hasattr(v, "isoformat"):
        if getattr(v, "tzinfo", None) is not None:
            v = v.replace(tzinfo=None) - (v.utcoffset() or v.utcoffset())
        return (4, v.isoformat())
    if isinstance(v, bool):
        return (5, int(v))
    if isinstance(v, int):
        return (2, float(v))
    return (6, str(v))


def normalise(rows):
    return sorted(tuple(_norm(x) for x in r) for r in rows)


def compare(df, sql: str, folder: str, float_tol: float = 1e-6):
    spark_cols = df.columns
    spark_rows = [tuple(r) for r in df.collect()]
    cols, rows = duckdb_rows(sql, folder)
    assert [c.lower() for c in cols] == [c.lower() for c in spark_cols], (cols, spark_cols)
    a, b = normalise(spark_rows), normalise(rows)
    if a != b:
        sa, sb = set(a), set(b)
        only_spark = sorted(sa - sb)[:5]
        only_duck = sorted(sb - sa)[:5]
        raise AssertionError(f"{len(a)} spark rows vs {len(b)} duckdb rows; "
                             f"only in spark: {only_spark}; only in duckdb: {only_duck}")
    return len(a)
