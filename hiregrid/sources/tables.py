"""Reading the landing and store tables from a folder of Parquet datasets.

Each table is one Parquet dataset named ``<folder>/<table>.parquet``.  Reads
are lazy, so Catalyst prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import configure

LANDING_TABLES = ("search_requests", "landed_records")
STORE_TABLES = ("postings", "posting_skills")
DICTIONARY_TABLE = "skill_terms"


# Largest side, in rows, shipped to every executor by broadcast_if_small.
# A manifest row is about a hundred bytes, so this bounds a broadcast to a
# few hundred megabytes.
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    The count is exact (one small job), so the broadcast size is proven
    rather than estimated; a larger side is returned unmarked and joined
    the ordinary way."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    configure(spark)
    return spark.read.parquet(table_path(folder, name))


class Tables:
    """Lazy handles on the five tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure(spark)
        self.folder = folder
        self._derived: dict[str, DataFrame] = {}

    def cached(self, name: str) -> DataFrame | None:
        """A DataFrame derived from these tables earlier in the same query."""
        return self._derived.get(name)

    def remember(self, name: str, df: DataFrame) -> None:
        self._derived[name] = df

    def __getattr__(self, name: str) -> DataFrame:
        if name in LANDING_TABLES + STORE_TABLES + (DICTIONARY_TABLE,):
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)
