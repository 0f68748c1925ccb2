"""From the search service's raw response pages to arrivals.

A page is one JSON document with ``count``, the number of hits, and ``results``,
a list of records.  Page 1 always counts, later ones only as far as page 1's
count reaches within the page cap.  A search is loaded whole or not at all: if
a page that counts cannot be read, the combination is left out of that run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import records as R
from .arrivals import ARRIVAL_COLUMNS, MAX_PAGES, PAGE_SIZE

SEARCH = ["run_id", "combo_idx"]


def read_pages(pages: DataFrame, max_pages: int = MAX_PAGES, page_size: int = PAGE_SIZE) -> DataFrame:
    """Parsed pages (``run_id``, ``pulled_at``, ``combo_idx``, ``title_bucket``,
    ``city_query``, ``page``, ``document``) that count, with ``readable`` and
    ``complete``, whether all counting pages of the search can be read.

    A document is readable if it is one JSON object whose ``results`` are a list,
    null or missing.  A missing or odd ``count`` is 0."""
    v = F.col("_page")
    results = R.json_type(v, "$.results")
    readable = R.is_object(v, F.col("document")) & F.coalesce(results.startswith("ARRAY") | (results == "VOID"), F.lit(True))
    hits = F.coalesce(F.try_variant_get(v, "$.count", "bigint"), F.lit(0))
    parsed = pages.withColumn("_page", R.parse_record("document")).withColumns(
        {"readable": F.coalesce(readable, F.lit(False)), "hits": hits}).drop("_page")
    # The few pages of a search are brought together once; a page landed twice changes no maximum.
    search = Window.partitionBy(*SEARCH)
    total = F.max(F.when(F.col("page") == 1, F.col("hits"))).over(search)
    counting = parsed.withColumn("total", total).filter(
        (F.col("page") == 1) | F.col("page").between(2, max_pages) & (F.col("total") > (F.col("page") - 1) * page_size))
    complete = F.bool_and("readable").over(search) & F.bool_or(F.col("page") == 1).over(search)
    return counting.drop("hits", "total").withColumn("complete", complete).withColumn("_page", R.parse_record("document"))


def page_arrivals(read: DataFrame) -> DataFrame:
    """One row for each record on the pages of complete searches, parsed (``_v``)."""
    records = F.try_variant_get("_page", "$.results", "array<variant>")
    return (read.filter("complete").select(*[c for c in ARRIVAL_COLUMNS if c not in ("pos", "record")],
                                           F.posexplode(records).alias("pos", "_v")))


def unreadable_pages(read: DataFrame) -> DataFrame:
    """The counting pages that cost a search: its run, combination and page."""
    return read.filter("not readable").select("run_id", "combo_idx", "title_bucket", "city_query", "page").distinct()
