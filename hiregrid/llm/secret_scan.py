"""Secrets in texts: known forms, and strings too random to be words.

Assignments to names such as ``password``, access keys and long hexadecimal
numbers are found by their form.  For any other secret, a window slides over
every long string of key characters; the Shannon entropy of the characters in
the window is updated from the counts of the one that enters and the one that
leaves.  A string whose window reaches the threshold of its character class is
reported, unless an allow-list pattern explains it or a known form covers it.

A null text holds no secret.  Only SQL functions are used.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .spans import SPAN, matches

ASSIGNMENT = (r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
KINDS = ["assign", "access", "hex", "entropy"]
LEAST_VALUE = 12

WINDOW = 20
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
# Entropy in bits per character that a window must reach, by the characters
# that the string is made of.
THRESHOLDS = [(r"^[0-9]+$", 3.1), (r"^[0-9A-Fa-f-]+$", 3.3), (r"^[A-Za-z]+$", 4.1), (r"^.*$", 3.9)]
# Strings that look random and are no secrets.
ALLOWED = [
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",  # UUID
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T_-]?[0-9-]*$",  # time stamp
    r"(?i)example|sample|placeholder|x{6,}",
    r"^[a-z]+([-_/][a-z]+)+$",  # words in a path or an identifier
]


def _weight(count: Column) -> Column:
    """count * log2(count), 0 for 0."""
    return F.when(count > 1, count * F.log2(count)).otherwise(F.lit(0.0))


def highest_entropy(value: Column, window: int = WINDOW) -> Column:
    """The highest entropy of any window over the characters of a string."""
    def step(state: Column, new: Column) -> Column:
        held = state["held"]
        old = F.when(F.size(held) == window, F.get(held, F.lit(0)))
        rest = F.when(old.isNotNull(), F.slice(held, 2, window)).otherwise(held)
        # Counts of the leaving and of the entering character without it.
        left = F.size(F.filter(rest, lambda c: c == old))
        come = F.size(F.filter(rest, lambda c: c == new))
        total = (state["total"] - F.when(old.isNotNull(), _weight(left + 1) - _weight(left)).otherwise(F.lit(0.0))
                 + _weight(come + 1) - _weight(come))
        full = F.size(rest) + 1 == window
        entropy = F.when(full, F.lit(math.log2(window)) - total / window).otherwise(F.lit(0.0))
        return F.struct(F.concat(rest, F.array(new)).alias("held"), total.alias("total"),
                        F.greatest(state["best"], entropy).alias("best"))

    begin = F.struct(F.array().cast("array<string>").alias("held"), F.lit(0.0).alias("total"), F.lit(0.0).alias("best"))
    # Folds over the characters themselves: a text split anew for each of them takes quadratic time.
    return F.aggregate(F.slice(F.split(value, ""), F.lit(1), F.length(value)), begin, step, lambda state: state["best"])


def _random(value: Column) -> Column:
    """Whether a string's entropy reaches the threshold of its class."""
    least = F.coalesce(*(F.when(value.rlike(pattern), F.lit(bits)) for pattern, bits in THRESHOLDS))
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | value.rlike(pattern)
    return ~allowed & (highest_entropy(value) >= least)


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``known`` and ``secrets``: the spans of known forms, and
    those together with the random strings outside them."""
    body = F.coalesce(F.col(text), F.lit(""))
    assigned = F.filter(matches(body, ASSIGNMENT, "assign"),
                        lambda s: F.length(F.regexp_extract(s["value"], ASSIGNMENT, 1)) >= LEAST_VALUE)
    known = F.concat(assigned, matches(body, r"AKIA[A-Z0-9]{14,}", "access"), matches(body, r"[0-9a-f]{16,}", "hex"))
    docs = docs.withColumns({"known": known, "_candidates": matches(body, CANDIDATE, "entropy")})
    outside = F.filter("_candidates", lambda s: ~F.exists(
        "known", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])))
    docs = docs.withColumn("_outside", outside)
    random = F.when(F.size("_outside") > 0, F.filter("_outside", lambda s: _random(s["value"])))
    return (docs.withColumn("secrets", F.concat("known", F.coalesce(random, F.array().cast(SPAN))))
            .drop("_candidates", "_outside"))
