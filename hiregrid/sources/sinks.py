"""File sinks: the raw archive (JSON Lines), CSV exports, the run log and
the validation log.

Per-run outputs are written with dynamic partition overwrite, so writing a
run again replaces that run's files and never doubles rows.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

from ..session import folder_exists

ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"

ARCHIVE_SCHEMA = StructType([
    StructField("pulled_at", TimestampType()),
    StructField("combo_idx", LongType()),
    StructField("title_bucket", StringType()),
    StructField("city_query", StringType()),
    StructField("page", IntegerType()),
    StructField("pos", IntegerType()),
    StructField("record", StringType()),
    StructField("run_id", StringType()),
])

RUN_LOG_SCHEMA = StructType([
    StructField("run_timestamp", TimestampType()),
    StructField("combinations_queried", LongType()),
    StructField("postings_fetched", LongType()),
    StructField("new_inserts", LongType()),
    StructField("skipped_duplicates", LongType()),
    StructField("malformed_skipped", LongType()),
    StructField("actual_api_calls", LongType()),
    StructField("pagination_warnings", LongType()),
    StructField("run_id", StringType()),
])

# The flat postings export: every posting column but the description, and the
# skills joined by '|'.
FLAT_SCHEMA = StructType([StructField(name, kind) for name, kind in [
    *[(c, StringType()) for c in ("posting_id", "title", "company", "location")],
    ("salary_min", DoubleType()), ("salary_max", DoubleType()),
    *[(c, StringType()) for c in ("currency", "category", "contract_type", "created_date")],
    ("pulled_at", TimestampType()),
    *[(c, StringType()) for c in ("title_bucket", "city_query", "redirect_url", "skills")]]])

# CSV with doubled quotes; NULL is an empty field and empty text a quoted
# one; values, line feeds in them included, are written as they are.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "timestampFormat": ISO_MICROS,
}

CSV_READ_OPTIONS = {
    "header": "true",
    "nullValue": "\u0001",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "timestampFormat": ISO_MICROS,
}


def partitioned(df: DataFrame, *cols: str, gather: bool = True):
    """A writer that replaces the partitions in ``df``.  ``gather`` first brings
    the rows of each together, so that not every task writes a file for each;
    rows read from a table with the same partitions are together already."""
    rows = df.hint("rebalance", *cols) if gather else df
    return rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*cols)


def _folder_value(value: str) -> str:
    """A partition value as it stands in a folder's name."""
    return re.sub(r"[\x01-\x1f\x7f\"#%'*/:=?\\{\[\]^]", lambda m: f"%{ord(m[0]):02X}", value)


def clear_partitions(spark: SparkSession, path: str, column: str, values: list[str],
                     parquet: bool = True) -> None:
    """Overwrite those of the partitions ``values`` that exist with empty ones."""
    for value in values:
        folder = f"{path}/{column}={_folder_value(value)}"
        if folder_exists(spark, folder):
            schema = spark.read.parquet(folder).schema if parquet else "value string"
            (spark.createDataFrame([], schema).write.mode("overwrite")
             .format("parquet" if parquet else "text").save(folder))


def write_archive(arrivals: DataFrame, path: str, run_ids: list[str] | None = None, gather: bool = True) -> None:
    """Write arrivals as gzipped JSON Lines partitioned by run_id; re-archiving a
    run replaces its partition.  Text is written as UTF-8, non-ASCII kept.
    ``run_ids`` names the archived runs, so that one without any arrival
    loses its earlier copy too.  Pass ``gather=False`` for arrivals read from a
    table partitioned by run."""
    clear_partitions(arrivals.sparkSession, path, "run_id", run_ids or [], parquet=False)
    cols = [f.name for f in ARCHIVE_SCHEMA.fields]
    partitioned(arrivals.select(*cols), "run_id", gather=gather).option("timestampFormat", ISO_MICROS).option(
        "ignoreNullFields", "false").json(path, compression="gzip")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the archive back, one row per archived arrival."""
    df = spark.read.schema(ARCHIVE_SCHEMA).option("timestampFormat", ISO_MICROS).json(path)
    return df.select("run_id", "pulled_at", "combo_idx", "title_bucket", "city_query", "page",
                     "pos", "record")


DOCUMENT_ARCHIVE_SCHEMA = StructType([
    StructField("run_timestamp", StringType()),
    StructField("combinations", ArrayType(StructType([StructField("title", StringType()),
                                                      StructField("city", StringType())]))),
    StructField("results", ArrayType(StringType())),
])


def read_document_archive(spark: SparkSession, path: str, page_size: int = 50):
    """Arrivals and a manifest from archives written as one JSON document per
    run: ``run_timestamp``, the ordered search grid ``combinations`` and
    ``results``, every fetched record in fetch order, tagged with
    ``_title_bucket`` and ``_city_query``.

    Each record keeps its raw JSON text.  Its combination comes from its
    tags (an untagged record, such as a null entry, belongs to the
    combination of the record before it); page and position follow from its
    place among that combination's records.  The documents hold neither hit
    counts nor failures, so the manifest marks every combination as live and
    uses the number of archived records as its count, which keeps every
    archived page.  Returns ``(arrivals, manifest)``.
    """
    docs = spark.read.schema(DOCUMENT_ARCHIVE_SCHEMA).option("multiLine", "true").json(path)
    runs = docs.select(F.to_timestamp("run_timestamp").alias("pulled_at"), "combinations",
                       "results").withColumn(
        "run_id", F.date_format("pulled_at", "yyyyMMdd_HHmmss"))
    grid = runs.select("run_id", "pulled_at", F.posexplode("combinations").alias("combo_idx", "c"))
    grid = grid.select("run_id", "pulled_at", F.col("combo_idx").cast("bigint"),
                       F.col("c.title").alias("title_bucket"), F.col("c.city").alias("city_query"))
    records = runs.select("run_id", F.posexplode("results").alias("idx", "record"))
    tagged = records.withColumns({
        "title_bucket": F.get_json_object("record", "$._title_bucket"),
        "city_query": F.get_json_object("record", "$._city_query")})
    located = tagged.join(grid.select("run_id", "combo_idx", "title_bucket", "city_query"),
                          ["run_id", "title_bucket", "city_query"], "left")
    # Per run: the records of one weekly search (grid size x page cap).  A
    # multi-line JSON document is read by one task in any case, so ordering
    # a run's records in one window adds no imbalance of its own.
    in_run = Window.partitionBy("run_id").orderBy("idx").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    located = located.withColumn("combo_idx", F.last("combo_idx", ignorenulls=True).over(in_run))
    # Per combination: at most a few pages of records.
    in_combo = Window.partitionBy("run_id", "combo_idx").orderBy("idx")
    n = F.row_number().over(in_combo) - 1
    arrivals = located.filter(F.col("combo_idx").isNotNull()).select(
        "run_id", "combo_idx", (F.floor(n / page_size) + 1).cast("int").alias("page"),
        (n % page_size).cast("int").alias("pos"), "record")
    counts = arrivals.groupBy("run_id", "combo_idx").agg(F.count(F.lit(1)).alias("total_count"))
    manifest = (grid.join(counts, ["run_id", "combo_idx"], "left")
                .select("run_id", "pulled_at", "combo_idx", "title_bucket", "city_query",
                        F.coalesce(F.col("total_count"), F.lit(0).cast("bigint")).alias("total_count"),
                        F.lit(False).alias("failed"),
                        F.lit(None).cast("timestamp").alias("landed_at")))
    return arrivals, manifest


def write_csv(df: DataFrame, path: str, single_file: bool = True) -> int:
    """Overwrite ``path`` with ``df`` as CSV (header, row order kept) and
    return the number of rows written, counted during the write.

    ``single_file`` writes one file from one task, which keeps a sorted
    export in order; for very large exports pass False to get ordered part
    files written in parallel.
    """
    obs = Observation("csv_rows")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    out = observed.coalesce(1) if single_file else observed
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return int(obs.get["rows"])


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)


def write_run_log(rows: DataFrame, path: str) -> None:
    """Write each run's eight logged counters as CSV with a header, one
    partition per run; a rerun replaces its row."""
    cols = [f.name for f in RUN_LOG_SCHEMA.fields]
    partitioned(rows.select(*cols), "run_id").options(**CSV_OPTIONS).csv(path)


def read_run_log(spark: SparkSession, path: str) -> DataFrame:
    """The run log with typed columns."""
    return read_csv(spark, path, RUN_LOG_SCHEMA).select("run_id", *[
        f.name for f in RUN_LOG_SCHEMA.fields if f.name != "run_id"])


def append_text_block(spark: SparkSession, text: str, path: str) -> None:
    """Append one multi-line text block as its own file under ``path``."""
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("append").text(path)


def read_text_blocks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path, wholetext=True)


__all__ = ["ARCHIVE_SCHEMA", "RUN_LOG_SCHEMA", "write_archive", "read_archive", "write_csv",
           "read_csv", "write_run_log", "read_run_log", "append_text_block", "read_text_blocks",
           "read_document_archive", "partitioned"]
