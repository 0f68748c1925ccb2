"""Sampling a corpus towards target shares of sources, languages and topics.

Documents are counted into cells of equal source, language and topic.
Iterative proportional fitting rakes the cells' token weights: each margin in
turn is scaled to its target shares, until all of them hold at once.  A cell's
weight over its tokens then gives the probability to keep each of its
documents, so the expected tokens of the sample have the target shares.  The
sample holds a stated part of all tokens: a cell too small for its weight is
kept whole, and the others share the rest.

Null values are a value of their own.  The choice depends on doc_id alone, so
a repeated run keeps the same documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize

MARGINS = ("source", "lang", "topic")
# Without stated shares, a value's target is its own share to this power,
# scaled: large sources shrink a little and small ones grow.
FLATTENING = 0.9
# The part of the tokens that a sample holds.
KEPT = 0.6
TOLERANCE = 1e-3
BYTES_PER_TOKEN = 4

# Words that tell a text's topic, in order of preference.
TOPICS = {
    "legal": ["icense", "opyright", "arranty"],
    "software": ["token", "password", "api_key", "function"],
    "contact": ["@", "phone"],
}


def topic(text: Column, topics: dict[str, list[str]] = TOPICS, other: str = "general") -> Column:
    """The first topic of which the text holds a word."""
    found = [F.when(text.contains(word), F.lit(name)) for name, words in topics.items() for word in words]
    return F.coalesce(*found, F.lit(other))


def tokens(text: Column) -> Column:
    """About how many tokens a text has; 0 for null."""
    return F.coalesce(F.ceil(F.octet_length(text) / BYTES_PER_TOKEN), F.lit(0))


def _stated(margin: str, shares: dict[str, float]) -> Column:
    """The stated share of a margin's value, 0 if it has none."""
    return F.coalesce(*(F.when(F.col(margin) == k, F.lit(float(v))) for k, v in shares.items()), F.lit(0.0))


def _fill(rows: DataFrame, total: Column, *group: str) -> DataFrame:
    """Scale ``weight`` by one factor in each group, so that the weights add
    up to ``total`` when each is cut at its row's ``room``: what one row
    cannot take goes to the others.  A null room has no limit."""
    whole = Window.partitionBy(*group)
    # Rows that fill up last come first.  If just the rows up to this one had
    # room left, the factor would be this; the largest one is right.
    roomy = whole.orderBy(F.desc(F.col("room") / F.col("weight")))
    left = F.sum("room").over(roomy) - (F.sum("room").over(whole) - total)
    rows = rows.withColumn("_factor", left / F.sum("weight").over(roomy))
    factor = F.coalesce(F.max("_factor").over(whole), total / F.sum("weight").over(whole))
    return rows.withColumn("weight", F.col("weight") * factor).drop("_factor")


def _targets(cells: DataFrame, margin: str, shares: dict[str, float] | None) -> DataFrame:
    """The target share of each value of a margin: the stated one, or its
    flattened present one.  A value without room for its share is taken whole."""
    wanted = F.pow(F.sum("tokens"), F.lit(FLATTENING)) if shares is None else F.first(_stated(margin, shares))
    values = cells.groupBy(F.col(margin).alias("_value")).agg(wanted.alias("weight"), F.sum("room").alias("room"))
    return _fill(values, F.lit(1.0)).select("_value", F.least("weight", "room").alias(f"_{margin}"))


def rake(cells: DataFrame, targets: dict[str, dict[str, float]] | None = None, kept: float | None = None) -> DataFrame:
    """``cells`` (the margins and ``tokens``) with ``weight``: shares of the
    sample's tokens that have every margin's target shares.  Where targets
    contradict each other, they are met as nearly as they can be.  Cells with
    a value that the stated shares leave out are dropped.

    If the sample is to hold the part ``kept`` of the tokens, ``room`` is the
    weight of a cell taken whole.  No weight exceeds it, and the other cells
    make up for what is missing."""
    targets = {margin: (targets or {}).get(margin) for margin in MARGINS}
    cells = cells.filter("tokens > 0")
    for margin, shares in targets.items():
        if shares is not None:
            cells = cells.filter(_stated(margin, shares) > 0)
    cells = materialize(cells)
    total = cells.agg(F.sum("tokens")).first()[0]
    room = F.col("tokens") / F.lit(kept * total) if kept and total else F.lit(None)
    cells = cells.withColumns({"weight": F.col("tokens").cast("double"), "room": room.cast("double")})
    for margin, shares in targets.items():
        cells = cells.join(_targets(cells, margin, shares), F.col(margin).eqNullSafe(F.col("_value"))).drop("_value")
    share = F.least("weight", "room")
    last = float("inf")
    while True:
        cells = cells.withColumn("_error", F.lit(0.0))
        for margin in MARGINS:
            ratio = F.sum(share).over(Window.partitionBy(margin)) / F.col(f"_{margin}")
            cells = _fill(cells.withColumn("_error", F.greatest("_error", F.abs(ratio - 1))), F.col(f"_{margin}"), margin)
        cells = materialize(cells)
        error = cells.agg(F.max("_error")).first()[0]
        if error is None or error < TOLERANCE or error > 0.99 * last:
            return cells.select(*MARGINS, "tokens", share.alias("weight"), "room")
        last = error


def sample(docs: DataFrame, targets: dict[str, dict[str, float]] | None = None, seed: int = 0,
           kept: float = KEPT) -> DataFrame:
    """The rows of ``docs`` (with the columns of MARGINS, ``doc_id`` and
    ``tokens``) that are kept, with ``probability``.  They hold about the part
    ``kept`` of the tokens that have target shares; rows without tokens are
    left out."""
    rates = rake(docs.groupBy(*MARGINS).agg(F.sum("tokens").alias("tokens")), targets, kept)
    rates = rates.select(*(F.col(m).alias(f"_{m}") for m in MARGINS), (F.col("weight") / F.col("room")).alias("probability"))
    same = [F.col(m).eqNullSafe(F.col(f"_{m}")) for m in MARGINS]
    drawn = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) / F.lit(float(1 << 52))
    return (docs.filter("tokens > 0").drop("probability").join(rates, same).drop(*(f"_{m}" for m in MARGINS))
            .filter(drawn < F.col("probability")))
