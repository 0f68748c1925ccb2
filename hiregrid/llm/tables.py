"""Reading the tables of a corpus folder and settings for Python tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources.tables import read_table

# Rows handed to a Python function at once.  Texts of a hundred kilobytes are
# common, so a batch holds far fewer rows than Spark's default.
ROWS_PER_BATCH = 1000
BYTES_PER_BATCH = 16 << 20


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BYTES_PER_BATCH))
    return read_table(spark, folder, name)
