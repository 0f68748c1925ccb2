"""Positions of pattern matches, with SQL functions only.

Spark's regular expression functions return texts, not positions.  Splitting a
text by a pattern gives what stands between its matches, so the lengths of
both parts, added up, tell where each match lies.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "array<struct<start: int, end: int, kind: string, value: string>>"


def matches(text: Column, pattern: str, kind: str) -> Column:
    """All leftmost non-overlapping matches as structs of ``start`` and
    ``end`` (code points, end exclusive), ``kind`` and ``value``.  No match may
    be empty.  Texts without a match are read once only."""
    gaps = F.split(text, pattern, -1)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(gaps.alias("gap"), found.alias("value"))

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        span = F.struct(start.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    begin = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))
    listed = F.aggregate(F.slice(pairs, 1, F.size(found)), begin, add, lambda state: state["spans"])
    return F.when(text.rlike(pattern), listed).otherwise(F.array().cast(SPAN))


def joined(spans: Column, kinds: list[str]) -> Column:
    """``kind:start:end`` of all spans, by start and then in the order of ``kinds``."""
    order = F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.array_position(F.lit(kinds), s["kind"]).alias("place"),
        F.concat_ws(":", s["kind"], s["start"], s["end"]).alias("name")))
    return F.array_join(F.transform(F.array_sort(order), lambda s: s["name"]), ",")


def count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")
