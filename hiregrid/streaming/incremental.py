"""The recurring load as a Structured Streaming query.

The stream reads run manifests (one row per run and combination) from a
landing folder.  Every micro-batch names runs; each of them is loaded whole,
from all manifest rows that have landed by then, with
:func:`hiregrid.plans.jobs.load_runs` in landing order (landed_at, then
pulled_at).  A run is skipped when the store has logged it with as many
combinations as have landed; one whose manifest has grown since is loaded
again, in place of its earlier part.  The store itself is
the state: the stream keeps only its file-source progress in the checkpoint,
and every write replaces the batch runs' partitions, so a restart after a
failure at any step converges to the same tables and never applies a run
twice.

After each batch the skill-count export is refreshed and the batch's new
postings, with their skills, are appended to a feed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ..functions.skills import SkillEntry
from ..operators import tagging as T
from ..plans import jobs
from ..sources import sinks
from ..session import folder_exists
from ..sources.store import PostingStore

FEED_COLUMNS = ["posting_id", "run_id", "pulled_at", "title_bucket", "city_query", "company",
                "skills"]
SKILL_COUNT_SCHEMA = StructType([
    StructField("skill", StringType()), StructField("posting_count", LongType()),
    StructField("data_analyst_count", LongType()), StructField("business_analyst_count", LongType())])


@dataclass
class IncrementalLoad:
    store: PostingStore
    checkpoint: str
    feed_enabled: bool = True
    export_enabled: bool = True

    @property
    def feed_path(self) -> str:
        return f"{self.store.root}/feed"

    @property
    def skill_counts_path(self) -> str:
        return f"{self.store.exports_path}/skill_counts"

    def feed(self) -> DataFrame:
        spark = self.store.spark
        # A week without new postings leaves no file to take the columns from.
        posting = self.store.postings_of([], with_load=True).withColumnRenamed("load_id", "run_id")
        schema = posting.withColumn("skills", F.array().cast("array<string>")).select(*FEED_COLUMNS).schema
        if not folder_exists(spark, self.feed_path):
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(self.feed_path).select(*FEED_COLUMNS)

    def skill_counts(self) -> DataFrame:
        return sinks.read_csv(self.store.spark, self.skill_counts_path, SKILL_COUNT_SCHEMA)


@dataclass(frozen=True)
class Manifests:
    """Run manifests landing as Parquet files under ``path`` (a folder or a
    glob, which ``base_path`` anchors)."""

    spark: SparkSession
    path: str
    schema: StructType
    base_path: str | None = None
    max_files: int | None = None

    def _open(self, reader):
        reader = reader.schema(self.schema)
        return reader.option("basePath", self.base_path) if self.base_path else reader

    def stream(self) -> DataFrame:
        """The manifest rows as they land."""
        reader = self._open(self.spark.readStream)
        if self.max_files:
            reader = reader.option("maxFilesPerTrigger", self.max_files)
        return reader.parquet(self.path)

    def landed(self) -> DataFrame:
        """All manifest rows that have landed so far."""
        return self._open(self.spark.read).parquet(self.path)


def apply_batch(load: IncrementalLoad, landed: DataFrame, manifests: Manifests,
                entries: list[SkillEntry], batch: DataFrame) -> list[str]:
    """Apply one micro-batch of manifest rows; returns the runs applied."""
    done = load.store.logged_runs()
    runs = [r["run_id"] for r in batch.select("run_id").distinct().collect()]
    manifest = manifests.landed().filter(F.col("run_id").isin(runs))
    combinations = {r["run_id"]: r["count"] for r in manifest.groupBy("run_id").count().collect()}
    todo = [run for run, count in combinations.items() if done.get(run) != count]
    if not todo:
        return []
    manifest = manifest.filter(F.col("run_id").isin(todo))
    result = jobs.load_runs(load.store, landed.filter(F.col("run_id").isin(todo)), manifest,
                            entries, order=jobs.LANDING_ORDER, write_log=False)
    if load.feed_enabled:
        added = load.store.postings_of(result.run_ids, with_load=True)
        feed = T.row_skills(added.withColumnRenamed("load_id", "run_id"), entries)
        sinks.clear_partitions(load.store.spark, load.feed_path, "run_id", todo)
        (feed.select(*FEED_COLUMNS).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("run_id").parquet(load.feed_path))
    if load.export_enabled:
        jobs.export_skill_counts(load.store)
    # Logged last: a run counts as done only when all of its outputs exist.
    load.store.write_run_log(result.run_log)
    return todo


def run_incremental(store: PostingStore, landed: DataFrame, manifests: Manifests,
                    entries: list[SkillEntry], checkpoint: str, feed: bool = True,
                    export: bool = True) -> IncrementalLoad:
    """Process every manifest available now, then stop (a scheduled trigger).
    ``feed`` and ``export`` switch the new-postings feed and the skill-count
    export on or off; postings, pairs and the run log are always written."""
    load = IncrementalLoad(store, checkpoint, feed, export)

    def each(batch: DataFrame, batch_id: int) -> None:
        apply_batch(load, landed, manifests, entries, batch)

    query = (manifests.stream().writeStream.foreachBatch(each)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return load
