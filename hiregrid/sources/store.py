"""The posting store: insert-only Parquet tables under one root folder.

Layout under ``root``:

* ``postings/load_id=<run>/``       postings each run added
* ``posting_skills/load_id=<run>/`` skill pairs each run added
* ``run_log/run_id=<run>/``         the run's log row (CSV with header)
* ``archive/run_id=<run>/``         every fetched record (gzipped JSON Lines)
* ``quarantine/run_id=<run>/``      rejected records
* ``arrivals/run_id=<run>/``        every arrival of the run, parsed: slot, query
                                    tags, malformed flag, posting columns, raw text
* ``validation_log/``               appended validation blocks (text)
* ``unreadable_pages/``          response pages that could not be read, and the searches they cost
* ``repairs/<repair>/``         rows that a repair removed
* ``versions/``                     which folders hold the current postings and pairs

A job that replaces a whole table writes it to a folder of its own and then
adds a row to ``versions``.  Readers see the old table until that row is there,
and the old folder stays for those still reading it.

A store may sit on top of existing tables (``base_postings`` and
``base_pairs``), which it reads but never rewrites.  Every write of a run
replaces that run's partitions (see ``clear_runs``), and the anti join that decides what is new
excludes the partitions of the runs being written, so a retried run
converges to the same tables.
"""

from __future__ import annotations

import uuid
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)

from ..operators.arrivals import POSTING_COLUMNS
from ..session import folder_exists, new_scratch_dir
from . import sinks

_TYPES = {"salary_min": DoubleType(), "salary_max": DoubleType(), "pulled_at": TimestampType()}
POSTINGS_SCHEMA = StructType([StructField(c, _TYPES.get(c, StringType()))
                              for c in [*POSTING_COLUMNS, "load_id"]])
PAIRS_SCHEMA = StructType([StructField(c, StringType()) for c in ("posting_id", "skill", "load_id")])
ARRIVALS_SCHEMA = StructType(
    [StructField("combo_idx", LongType()), StructField("page", IntegerType()),
     StructField("pos", IntegerType()), StructField("malformed", BooleanType())]
    + [StructField(c, _TYPES.get(c, StringType())) for c in POSTING_COLUMNS]
    + [StructField("record", StringType()), StructField("run_id", StringType())])
VERSION_SCHEMA = StructType([
    StructField("number", LongType()), StructField("postings", StringType()),
    StructField("pairs", StringType()), StructField("on_base_postings", BooleanType()),
    StructField("on_base_pairs", BooleanType())])


@dataclass(frozen=True)
class Version:
    """The folders of the two tables, and whether base tables lie under them."""

    number: int = 0
    postings: str = "postings"
    pairs: str = "posting_skills"
    on_base_postings: bool = True
    on_base_pairs: bool = True


class PostingStore:
    """Insert-only postings and skill pairs, plus the run's side tables."""

    def __init__(self, spark: SparkSession, root: str, base_postings: DataFrame | None = None,
                 base_pairs: DataFrame | None = None, version: Version | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base_postings = base_postings
        self.base_pairs = base_pairs
        self._version = version

    @classmethod
    def scratch(cls, spark: SparkSession, label: str, base_postings: DataFrame | None = None,
                base_pairs: DataFrame | None = None) -> "PostingStore":
        """A new store in a fresh folder under the session's checkpoint root."""
        return cls(spark, new_scratch_dir(spark, label), base_postings, base_pairs)

    # -- paths ------------------------------------------------------------------
    postings_path = property(lambda self: f"{self.root}/{self.version().postings}")
    pairs_path = property(lambda self: f"{self.root}/{self.version().pairs}")
    run_log_path = property(lambda self: f"{self.root}/run_log")
    archive_path = property(lambda self: f"{self.root}/archive")
    arrivals_path = property(lambda self: f"{self.root}/arrivals")
    quarantine_path = property(lambda self: f"{self.root}/quarantine")
    unreadable_pages_path = property(lambda self: f"{self.root}/unreadable_pages")
    validation_log_path = property(lambda self: f"{self.root}/validation_log")
    exports_path = property(lambda self: f"{self.root}/exports")
    dashboard_path = property(lambda self: f"{self.root}/dashboard")
    versions_path = property(lambda self: f"{self.root}/versions")

    # -- versions ---------------------------------------------------------------
    def version(self) -> Version:
        """The current version: the latest one adopted."""
        if self._version:
            return self._version
        last = self._read(self.versions_path, VERSION_SCHEMA).orderBy(F.desc("number")).first()
        return Version(**last.asDict()) if last else Version()

    def with_new(self, *tables: str) -> "PostingStore":
        """This store with ``tables`` ("postings", "pairs") new and empty.
        Others see what is written there once ``adopt`` is called."""
        now = self.version()
        folders = {name: f"{name}-{uuid.uuid4().hex[:12]}" for name in tables}
        bases = {f"on_base_{name}": False for name in tables}
        return PostingStore(self.spark, self.root, self.base_postings, self.base_pairs,
                            replace(now, number=now.number + 1, **folders, **bases))

    def adopt(self) -> None:
        """Make the tables of a store from ``with_new`` the current ones."""
        self.spark.createDataFrame([asdict(self.version())], VERSION_SCHEMA).coalesce(1).write.mode(
            "append").parquet(self.versions_path)

    def _read(self, path: str, schema: StructType) -> DataFrame:
        """The table at ``path``; empty where nothing has been written yet."""
        if not folder_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    # -- tables -----------------------------------------------------------------
    def postings(self, exclude_loads: list[str] | None = None) -> DataFrame:
        """Stored postings: base rows plus every appended run, optionally
        leaving out the named runs' appends."""
        version = self.version()
        added = self._read(f"{self.root}/{version.postings}", POSTINGS_SCHEMA)
        if exclude_loads:
            added = added.filter(~F.col("load_id").isin(exclude_loads))
        added = added.select(*POSTING_COLUMNS)
        if self.base_postings is not None and version.on_base_postings:
            return self.base_postings.select(*POSTING_COLUMNS).unionByName(added)
        return added

    def pairs(self, exclude_loads: list[str] | None = None) -> DataFrame:
        """Stored skill pairs: base pairs (unless replaced) plus appends."""
        version = self.version()
        added = self._read(f"{self.root}/{version.pairs}", PAIRS_SCHEMA)
        if exclude_loads:
            added = added.filter(~F.col("load_id").isin(exclude_loads))
        added = added.select("posting_id", "skill")
        if self.base_pairs is not None and version.on_base_pairs:
            return self.base_pairs.select("posting_id", "skill").unionByName(added)
        return added

    def postings_of(self, load_ids: list[str] | None = None, with_load: bool = False) -> DataFrame:
        """The postings the named loads (default: all loads) appended."""
        rows = self._read(self.postings_path, POSTINGS_SCHEMA)
        if load_ids is not None:
            rows = rows.filter(F.col("load_id").isin(load_ids))
        return rows.select(*POSTING_COLUMNS, *(["load_id"] if with_load else []))

    def pairs_of(self, load_ids: list[str]) -> DataFrame:
        """The skill pairs the named loads appended."""
        return (self._read(self.pairs_path, PAIRS_SCHEMA)
                .filter(F.col("load_id").isin(load_ids)).select("posting_id", "skill"))

    def write_postings(self, rows: DataFrame, gather: bool = True) -> None:
        """Replace the postings partitions of the runs in ``rows`` (load_id).
        Pass ``gather=False`` for rows read from a table partitioned by run."""
        (sinks.partitioned(rows.select(*POSTING_COLUMNS, "load_id"), "load_id", gather=gather)
         .parquet(self.postings_path, compression="zstd"))

    def write_pairs(self, rows: DataFrame) -> None:
        """Replace the pair partitions of the loads in ``rows`` (load_id)."""
        (rows.select("posting_id", "skill", "load_id").hint("rebalance", "load_id").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("load_id")
         .parquet(self.pairs_path))

    def clear_runs(self, run_ids: list[str]) -> None:
        """Empty what earlier loads of these runs wrote.  A write replaces
        only the partitions it has rows for, and a run that was landed again
        may have none for some tables."""
        for path, column in ((self.postings_path, "load_id"), (self.pairs_path, "load_id"),
                             (self.quarantine_path, "run_id"), (self.arrivals_path, "run_id")):
            sinks.clear_partitions(self.spark, path, column, run_ids)

    def write_arrivals(self, rows: DataFrame, run_ids: list[str]) -> DataFrame:
        """Replace the typed arrivals of the runs in ``rows`` and return
        them read back (the batch every later step of a load reads).  Rows of
        a run should come together, or every task writes a file for each run."""
        cols = [f.name for f in ARRIVALS_SCHEMA.fields]
        sinks.partitioned(rows.select(*cols), "run_id", gather=False).parquet(self.arrivals_path, compression="zstd")
        return self.arrivals().filter(F.col("run_id").isin(run_ids))

    def arrivals(self) -> DataFrame:
        """Every loaded run's arrivals, parsed once at load time: analyses
        over the store read these typed columns instead of the raw JSON."""
        return self._read(self.arrivals_path, ARRIVALS_SCHEMA)

    # -- run log ----------------------------------------------------------------
    def write_run_log(self, rows: DataFrame) -> None:
        sinks.write_run_log(rows, self.run_log_path)

    def run_log(self) -> DataFrame:
        """The run log with typed columns."""
        if not folder_exists(self.spark, self.run_log_path):
            return self.spark.createDataFrame([], sinks.RUN_LOG_SCHEMA)
        return sinks.read_run_log(self.spark, self.run_log_path)

    def logged_runs(self) -> dict[str, int]:
        """The runs already logged and how many combinations each had (one
        row per run; runs are weekly)."""
        return {r["run_id"]: r["combinations_queried"] for r in self.run_log().collect()}
