"""Column expressions over raw, schemaless JSON records.

Records arrive as JSON text whose fields have loose types: an id may be a
number or a string, a salary a number, a numeric string or "NaN", a nested
object may be missing, null or empty.  The record is parsed once into a
``VARIANT`` and each field is read with its JSON type checked, so no input
can abort a job and no ill-typed value slips through as another type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Casting alone would also take "12d" and hexadecimal numbers.
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
NUMERIC_PREFIXES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DECIMAL", "DOUBLE", "FLOAT")


def parse_record(record: Column | str) -> Column:
    """Parse JSON text into a VARIANT; NULL for NULL or unparseable text.

    The parser stops after the first value.  Inside an array, followed by one
    more element, a text is the first of exactly two only if nothing follows
    its value."""
    col = F.col(record) if isinstance(record, str) else record
    pair = F.try_parse_json(F.concat(F.lit("["), col, F.lit(",7]")))
    alone = (F.try_variant_get(pair, "$[1]", "string") == "7") & F.try_variant_get(pair, "$[2]", "variant").isNull()
    return F.when(alone, F.try_variant_get(pair, "$[0]", "variant"))


def field(v: Column, path: str) -> Column:
    """The VARIANT at ``path`` ($-rooted), NULL when the path is absent."""
    return F.try_variant_get(v, path, "variant")


def json_type(v: Column, path: str = "$") -> Column:
    """JSON type name of the value at ``path``: STRING, BIGINT, DECIMAL(p,s),
    DOUBLE, BOOLEAN, OBJECT<...>, ARRAY<...>, VOID (JSON null), or NULL when
    the path is absent."""
    return F.schema_of_variant(field(v, path))


def _is_numeric(t: Column) -> Column:
    cond = F.lit(False)
    for prefix in NUMERIC_PREFIXES:
        cond = cond | t.startswith(prefix)
    return cond


def is_object(v: Column, text: Column | None = None) -> Column:
    """True when the whole record is a JSON object.  Given the record's
    text, the test is that it parsed and starts with '{', which avoids
    describing the whole record's schema."""
    if text is not None:
        return v.isNotNull() & F.coalesce(text.rlike(r"^\s*\{"), F.lit(False))
    return F.coalesce(json_type(v).startswith("OBJECT"), F.lit(False))


def is_truthy(v: Column, path: str, t: Column | None = None) -> Column:
    """Truthiness of a JSON value the way a dynamic language reads it.

    Missing, null, "", numeric 0, false, [] and {} are falsy; everything else,
    including the strings "0" and " ", is truthy.  Never NULL.  ``t`` is the
    value's JSON type when already computed (see :func:`json_type`).
    """
    t = json_type(v, path) if t is None else t
    f = field(v, path)
    as_json = F.to_json(f)
    return (
        F.when(t.isNull() | (t == "VOID"), F.lit(False))
        .when(t == "STRING", F.try_variant_get(v, path, "string") != F.lit(""))
        .when(t == "BOOLEAN", F.try_variant_get(v, path, "boolean"))
        .when(t.startswith("OBJECT") | t.startswith("ARRAY"), ~as_json.isin("{}", "[]"))
        .when(_is_numeric(t), F.try_variant_get(v, path, "double") != F.lit(0.0))
        .otherwise(F.lit(True))
    )


def id_text(v: Column, path: str = "$.id", t: Column | None = None) -> Column:
    """The id as text: a JSON string as is, a number in its plain decimal
    form (so 2 and "2" are one id), booleans as True/False, anything else as
    its JSON text."""
    t = json_type(v, path) if t is None else t
    return (
        F.when(t.isNull() | (t == "VOID"), F.lit(None).cast("string"))
        .when(t == "STRING", F.try_variant_get(v, path, "string"))
        .when(t == "BOOLEAN",
              F.when(F.try_variant_get(v, path, "boolean"), F.lit("True")).otherwise(F.lit("False")))
        .when(t.startswith("BIGINT") | t.startswith("INT") | t.startswith("DECIMAL")
              | t.startswith("SMALLINT") | t.startswith("TINYINT"),
              F.try_variant_get(v, path, "string"))
        .otherwise(F.to_json(field(v, path)))
    )


def string_field(v: Column, path: str, t: Column | None = None) -> Column:
    """The value at ``path`` when it is a JSON string, else NULL."""
    t = json_type(v, path) if t is None else t
    return F.when(t == "STRING", F.try_variant_get(v, path, "string"))


def number_field(v: Column, path: str, t: Column | None = None) -> Column:
    """A finite double from a JSON number or a numeric string; NULL for
    anything else, for "NaN" and for infinities."""
    t = json_type(v, path) if t is None else t
    text = F.trim(F.try_variant_get(v, path, "string"))
    value = (
        F.when(_is_numeric(t), F.try_variant_get(v, path, "double"))
        .when((t == "STRING") & text.rlike(NUMBER), text.try_cast("double"))
    )
    return F.when(~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))), value)
