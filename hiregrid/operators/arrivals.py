"""From landed result pages to typed arrivals.

A weekly run searches a grid of (title, city) combinations and lands the
result pages of each.  The run's manifest (one row per combination) says
which combinations failed and the hit count page 1 reported.  Only pages the
search API is asked for count: page 1 always, page 2 when
more than one page of hits was reported, nothing beyond the cap.  A run
without manifest rows is not complete and is not read.

Arrival order, the dedup priority, is (pulled_at, combo_idx, page, pos).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import records as R
from ..session import materialize
from ..sources.tables import BROADCAST_MAX_ROWS, broadcast_if_small

PAGE_SIZE = 50
MAX_PAGES = 2
CURRENCY = "INR"

SLOT_KEY = ["run_id", "combo_idx", "page", "pos"]
ARRIVAL_ORDER = ["pulled_at", "combo_idx", "page", "pos", "run_id"]
ARRIVAL_COLUMNS = ["run_id", "pulled_at", "combo_idx", "title_bucket", "city_query",
                   "page", "pos", "record"]
POSTING_COLUMNS = ["posting_id", "title", "company", "location", "salary_min", "salary_max",
                   "currency", "category", "contract_type", "created_date", "pulled_at",
                   "description", "redirect_url", "title_bucket", "city_query"]


def with_page_cap(manifest: DataFrame, max_pages: int = MAX_PAGES,
                  page_size: int = PAGE_SIZE) -> DataFrame:
    """Add calls, kept_pages and truncated to each manifest row.

    With c the reported count (NULL read as 0): a live combination makes
    one call per page up to ``max_pages``, at least one; results are
    truncated when c exceeds what those pages hold.  A failed combination
    makes no calls and keeps no pages.
    """
    c = F.coalesce(F.col("total_count"), F.lit(0))
    wanted = F.greatest(F.lit(1), F.ceil(c / F.lit(page_size)))
    calls = F.least(F.lit(max_pages), wanted).cast("int")
    live = ~F.coalesce(F.col("failed"), F.lit(False))
    return manifest.withColumns({
        "calls": F.when(live, calls).otherwise(F.lit(0)),
        "kept_pages": F.when(live, calls).otherwise(F.lit(0)),
        "truncated": live & (c > F.lit(max_pages * page_size)),
    })


def page_cap(manifest: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Per run and combination: calls made, pages kept and the truncation flag."""
    return with_page_cap(manifest, max_pages).select(
        "run_id", "combo_idx", "calls", "kept_pages", "truncated")


def landed_arrivals(landed: DataFrame, manifest: DataFrame,
                    max_pages: int = MAX_PAGES) -> DataFrame:
    """Landed slots on kept pages of live combinations of complete runs.

    A page landed twice appears twice here; callers that count or list
    arrivals use :func:`scan_landed_records`, while first-wins operators can
    skip that shuffle because exact copies never change a minimum.
    """
    # The kept manifest has one row per run and combination; it is broadcast
    # (after an exact size check) so the raw records are never shuffled to
    # meet it.
    kept = broadcast_if_small(
        with_page_cap(manifest, max_pages)
        .filter(F.col("kept_pages") > 0)
        .select("run_id", "combo_idx", "pulled_at", "title_bucket", "city_query", "kept_pages"))
    slots = landed.select("run_id", "combo_idx", "page", "pos", "record")
    return (slots.join(kept, ["run_id", "combo_idx"], "inner")
            .filter((F.col("page") >= 1) & (F.col("page") <= F.col("kept_pages")))
            .select(*ARRIVAL_COLUMNS))


def drop_copies(rows: DataFrame, key: list[str] = SLOT_KEY,
                max_copied_keys: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """One row per ``key``, where rows equal in ``key`` are copies.

    Copies are rare (a page landed twice), so the keys are counted first on
    the key columns alone, which the scan reads without the record text.
    Use it on rows that are cheap to read twice (a scan, not a parse): the
    input is evaluated once for the count and once for the rows.
    When at most ``max_copied_keys`` keys have copies, the other rows pass
    through without any shuffle (an anti join against the broadcast copied
    keys) and only the copied rows are de-duplicated; otherwise every row is
    de-duplicated by a shuffle on the key.
    """
    copied = (rows.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
              .filter(F.col("_n") > 1).select(*key))
    n = copied.limit(max_copied_keys + 1).count()
    if n == 0:
        return rows
    if n > max_copied_keys:
        return rows.dropDuplicates(key)
    copied = F.broadcast(copied)
    unique = rows.join(copied, key, "left_anti")
    once = rows.join(copied, key, "left_semi").dropDuplicates(key)
    return unique.unionByName(once).select(*rows.columns)


def scan_landed_records(landed: DataFrame, manifest: DataFrame,
                        max_pages: int = MAX_PAGES) -> DataFrame:
    """One row per arrival (run_id, combo_idx, page, pos), copies removed."""
    return drop_copies(landed_arrivals(landed, manifest, max_pages))


# Fields read from a record, with their JSON paths.
FIELD_PATHS = {
    "id": "$.id",
    "title": "$.title",
    "company": "$.company.display_name",
    "location": "$.location.display_name",
    "salary_min": "$.salary_min",
    "salary_max": "$.salary_max",
    "category": "$.category.label",
    "contract_type": "$.contract_type",
    "created": "$.created",
    "description": "$.description",
    "redirect_url": "$.redirect_url",
}


def _type_col(name: str) -> Column:
    return F.col("_t_" + name)


def with_field_types(df: DataFrame, names) -> DataFrame:
    """Add ``_t_<name>``, the JSON type of each named field of ``_v``,
    computed once so the typed reads below do not repeat it."""
    v = F.col("_v")
    return df.withColumns({"_t_" + n: R.json_type(v, FIELD_PATHS[n]) for n in names})


def valid_flag(v: Column, text: Column | None = None) -> Column:
    """The required-field rule: an object with a truthy id and a truthy title."""
    t_id = _type_col("id") if text is not None else None
    t_title = _type_col("title") if text is not None else None
    return (R.is_object(v, text) & R.is_truthy(v, "$.id", t_id)
            & R.is_truthy(v, "$.title", t_title))


def with_validity(arrivals: DataFrame) -> DataFrame:
    """Add ``malformed`` and ``posting_id`` (NULL for malformed rows); keeps
    the parsed record in ``_v`` for later field reads.  Rows that come with
    ``_v`` are not parsed again."""
    parsed = "_v" in arrivals.columns
    df = arrivals if parsed else arrivals.withColumn("_v", R.parse_record(F.col("record")))
    df = with_field_types(df, ["id", "title"])
    v = F.col("_v")
    ok = (R.is_object(v) & R.is_truthy(v, "$.id", _type_col("id")) & R.is_truthy(v, "$.title", _type_col("title"))
          if parsed else valid_flag(v, F.col("record")))
    df = df.withColumn("malformed", ~ok)
    df = df.withColumn("posting_id", F.when(~F.col("malformed"),
                                            R.id_text(v, "$.id", _type_col("id"))))
    return df.drop("_t_id", "_t_title")


def arrival_flags(landed: DataFrame, manifest: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """One row per arrival slot with its run and query tags, posting_id and
    malformed, materialised in the checkpoint folder.

    Records are parsed where they are read and page copies are removed
    afterwards, so only these narrow columns cross the shuffle.  The result
    is written once because every consumer reads it more than once (the
    first-wins aggregate and the join back to slots); without that, each
    read would parse the JSON again, and filters on the flags would be
    pushed into the scan with the parse inlined."""
    flagged = with_validity(landed_arrivals(landed, manifest, max_pages))
    narrow = flagged.select(*SLOT_KEY, "pulled_at", "title_bucket", "city_query", "posting_id",
                            "malformed").distinct()
    return materialize(narrow)


def split_malformed(arrivals: DataFrame) -> DataFrame:
    """Flag each arrival valid or malformed, before any dedup."""
    return with_validity(arrivals).select(*SLOT_KEY, "posting_id", "malformed")


def _text_or_json(v: Column, path: str, t: Column | None = None) -> Column:
    t = R.json_type(v, path) if t is None else t
    return F.when(t == "STRING", F.try_variant_get(v, path, "string")).otherwise(
        F.to_json(R.field(v, path)))


TYPED_FIELDS = ["title", "company", "location", "salary_min", "salary_max", "category",
                "contract_type", "created", "description", "redirect_url"]


def posting_fields(v: Column, typed: bool = False) -> dict[str, Column]:
    """The stored posting columns read from a parsed valid record.  With
    ``typed`` the field types must already be present (with_field_types)."""
    def t(name):
        return _type_col(name) if typed else None
    return {
        "title": _text_or_json(v, "$.title", t("title")),
        "company": R.string_field(v, "$.company.display_name", t("company")),
        "location": R.string_field(v, "$.location.display_name", t("location")),
        "salary_min": R.number_field(v, "$.salary_min", t("salary_min")),
        "salary_max": R.number_field(v, "$.salary_max", t("salary_max")),
        "currency": F.lit(CURRENCY),
        "category": R.string_field(v, "$.category.label", t("category")),
        "contract_type": R.string_field(v, "$.contract_type", t("contract_type")),
        "created_date": R.string_field(v, "$.created", t("created")),
        "description": R.string_field(v, "$.description", t("description")),
        "redirect_url": R.string_field(v, "$.redirect_url", t("redirect_url")),
    }


def with_posting_fields(flagged: DataFrame) -> DataFrame:
    """Add the posting columns to rows of :func:`with_validity` (NULL for
    malformed rows)."""
    df = with_field_types(flagged, TYPED_FIELDS)
    fields = posting_fields(F.col("_v"), typed=True)
    df = df.withColumns({c: F.when(~F.col("malformed"), e) for c, e in fields.items()})
    return df.drop(*["_t_" + n for n in TYPED_FIELDS])


def normalized_arrivals(arrivals: DataFrame) -> DataFrame:
    """Every arrival as slot key, ``malformed`` and the fifteen posting
    columns (NULL fields and posting_id for malformed rows).

    Malformed rows are not filtered out here: a filter on a column derived
    from the parsed record would be pushed into the scan with the parse
    inlined, parsing every record twice.  Consumers drop them after an
    aggregate instead (see :func:`normalize_postings` and
    ``dedup.first_arrivals``).  Input may hold page copies; so does the
    output.
    """
    df = with_posting_fields(with_validity(arrivals))
    return df.select(*SLOT_KEY, "malformed", *POSTING_COLUMNS)


def normalize_postings(arrivals: DataFrame) -> DataFrame:
    """One normalised row per valid arrival, keyed by its slot.

    ``arrivals`` may hold page copies: records are parsed where they are
    read and copies are removed on the normalised columns, which are smaller
    than the raw JSON; malformed rows are dropped after that."""
    # One shuffle of the parsed rows: splitting off the few copies here
    # would evaluate, and parse, the input once per branch.
    return (normalized_arrivals(arrivals).dropDuplicates(SLOT_KEY)
            .filter(~F.col("malformed")).select(*SLOT_KEY, *POSTING_COLUMNS))
