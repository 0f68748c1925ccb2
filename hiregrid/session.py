"""Session settings and shared scratch storage.

The operators rely on a UTC session (week boundaries, timestamp text) and on
JSON objects with repeated keys parsing the way common JSON readers do (the
last value wins).  ``configure`` applies those runtime settings to any
session; ``build_session`` creates a session with them plus adaptive query
execution for skewed keys.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# A task keeps the files of this many partitions open at once.  It sorts rows by
# partition, which takes disk space once they outgrow memory, only beyond that.
OPEN_PARTITIONS = 32
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

RUNTIME_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.maxConcurrentOutputFileWriters": str(OPEN_PARTITIONS),
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings the operators assume."""
    for key, value in RUNTIME_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(master: str | None = None, app_name: str = "hiregrid",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or fetch) a session configured for the operators."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = builder.config("spark.ui.enabled", "false")
    # Checkpoint files of materialised intermediate results are removed once
    # nothing refers to them any more.
    builder = builder.config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    for key, value in RUNTIME_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    return configure(spark)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job scratch tables.

    This is the folder named by ``spark.checkpoint.dir`` (or the context's
    checkpoint directory).  Where neither is set, a local session gets a
    private folder; on a cluster, whose executors could not reach such a
    folder, that is an error.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local[") and context.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="hiregrid-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root.rstrip("/")


@contextmanager
def passing_shuffles(spark: SparkSession) -> Iterator[None]:
    """What is built and run inside the block deletes its shuffle files as soon
    as it ends, rather than when the driver next collects garbage.  Only for
    DataFrames that run once: a second run would have to shuffle again."""
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and return a DataFrame
    reading it back: later steps reuse the result instead of recomputing it
    (and its lineage is cut, so a lost executor costs no recomputation)."""
    checkpoint_root(df.sparkSession)
    with passing_shuffles(df.sparkSession):
        return df.select("*").checkpoint(eager=True)


def new_scratch_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never reused path under the checkpoint root for one job run;
    whoever writes there first creates the folder."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def staged(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """``df`` as a Parquet table in a fresh scratch folder, which is deleted
    at the end.  Unlike a checkpoint it is compressed, and reads take only
    the columns they need.  Whatever is built on it must be materialised
    inside the block."""
    path = new_scratch_dir(df.sparkSession, label)
    with passing_shuffles(df.sparkSession):
        df.write.parquet(path, compression="zstd")
    try:
        yield df.sparkSession.read.schema(df.schema).parquet(path)
    finally:
        delete_folder(df.sparkSession, path)


def _located(spark: SparkSession, path: str):
    """The file system of ``path`` and the path as it takes it."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder


def folder_exists(spark: SparkSession, path: str) -> bool:
    files, folder = _located(spark, path)
    return files.exists(folder)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job made itself."""
    files, folder = _located(spark, path)
    files.delete(folder, True)
