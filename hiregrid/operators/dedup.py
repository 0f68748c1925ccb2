"""First-wins deduplication and the insert-only store.

The store keeps the first copy of each posting id and never updates it.
"First" is arrival order.  Every first-wins step here is a grouped minimum
over an ordering struct that carries the whole row, so Spark combines it
map-side before the shuffle: a posting id that recurs across every run and
city (a featured posting) costs one row per map task, not one huge group.
Rows are matched back to arrivals by their slot key, which is unique, so no
join ever meets a hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import broadcast_if_small
from .arrivals import ARRIVAL_ORDER, POSTING_COLUMNS, SLOT_KEY

ID = "posting_id"


def not_stored(rows: DataFrame, stored: DataFrame, key: tuple[str, ...] = (ID,)) -> DataFrame:
    """The rows whose ``key`` is not in ``stored``.

    A load is small and the store is huge, so the load's keys go to the stored
    ones: when few enough to broadcast (counted exactly), they filter the stored
    keys where these are read, and only the matches move.  Neither an anti join
    nor a hint can do that, as its right side must be the stored keys.  Larger
    batches take the ordinary anti join."""
    key = list(key)
    wanted = rows.select(*key).distinct()
    sent = broadcast_if_small(wanted)
    if sent is wanted:
        return rows.join(stored.select(*key), key, "left_anti")
    found = stored.select(*key).join(sent, key, "left_semi").distinct()
    return rows.join(F.broadcast(found), key, "left_anti")


def at_slots(rows: DataFrame, slots: DataFrame) -> DataFrame:
    """The arrivals in ``rows`` whose slot is in ``slots``.

    The slots are sent to the rows as bit masks, one for up to 64 positions of a
    page, so that the rows' text is not shuffled; only when even the masks are
    too many to broadcast (counted exactly) does the ordinary join take over."""
    block, bit = F.shiftright("pos", 6), F.expr("shiftleft(1L, pos & 63)")
    page = [c for c in SLOT_KEY if c != "pos"]
    masks = slots.groupBy(*page, block.alias("_block")).agg(F.bit_or(bit).alias("_mask"))
    sent = broadcast_if_small(masks)
    if sent is masks:
        return rows.join(slots.select(*SLOT_KEY), SLOT_KEY, "left_semi")
    found = rows.withColumn("_block", block).join(sent, [*page, "_block"])
    return found.filter(F.col("_mask").bitwiseAND(bit) != 0).select(*rows.columns)


def first_by(rows: DataFrame, order: list[str], payload: list[str], key: str = ID) -> DataFrame:
    """For each ``key``, the row first in ``order`` (whole row intact).

    Ties on the full order only happen between exact copies, which are
    identical, so the result is deterministic.
    """
    cols = list(order) + [c for c in payload if c not in order and c != key]
    first = rows.groupBy(key).agg(F.min(F.struct(*[F.col(c) for c in cols])).alias("_first"))
    return first.select(key, *[F.col("_first").getField(c).alias(c) for c in cols])


def first_arrivals(normalized: DataFrame, order: list[str] = ARRIVAL_ORDER) -> DataFrame:
    """Earliest normalised valid arrival of each posting id, in posting columns.

    Rows with a ``malformed`` column may include malformed arrivals: their
    NULL posting_id forms one group, combined map-side to a row per task,
    which is dropped after the aggregate (where the filter cannot be pushed
    back into the parse)."""
    payload = [c for c in POSTING_COLUMNS if c != ID] + ["run_id", "combo_idx", "page", "pos"]
    if "malformed" not in normalized.columns:
        return first_by(normalized, order, payload)
    firsts = first_by(normalized, order, payload + ["malformed"])
    return firsts.filter(~F.col("malformed")).drop("malformed")


def dedup_first_wins(normalized: DataFrame, run_id: str) -> DataFrame:
    """Within one run, the earliest valid arrival of each posting id."""
    one_run = normalized.filter(F.col("run_id") == F.lit(run_id))
    return first_arrivals(one_run, ["combo_idx", "page", "pos"]).select(*POSTING_COLUMNS)


def new_postings(normalized: DataFrame, stored: DataFrame,
                 order: list[str] = ARRIVAL_ORDER) -> DataFrame:
    """Postings an insert-only load adds: first arrivals of ids not stored.

    Keeps the winning slot (run_id, combo_idx, page, pos) next to the
    posting columns so callers can trace which arrival was inserted.
    """
    winners = first_arrivals(normalized, order)
    return not_stored(winners, stored)


def insert_if_absent(stored: DataFrame, added: DataFrame) -> DataFrame:
    """The postings table after appending ``added``, the postings not yet
    stored; stored rows, repeats included, are unchanged."""
    return stored.select(*POSTING_COLUMNS).unionByName(added.select(*POSTING_COLUMNS))


def new_slots(flags: DataFrame, stored: DataFrame, order: list[str] = ARRIVAL_ORDER,
              keep: tuple[str, ...] = ()) -> DataFrame:
    """The arrivals that an insert-only load adds, as :func:`new_postings`
    finds them, from narrow columns alone: posting_id, ``order``, the slot
    key and ``keep``.  No text is sorted or shuffled."""
    winners = first_by(flags.filter(~F.col("malformed")), order, [*SLOT_KEY, *keep])
    return not_stored(winners, stored)


def classify_arrivals(flags: DataFrame, stored: DataFrame,
                      order: list[str] = ARRIVAL_ORDER) -> DataFrame:
    """Label each arrival 'malformed', 'new' or 'duplicate'.

    ``flags`` holds one row per arrival slot with pulled_at, posting_id and
    malformed.  An arrival is new when it is the first valid arrival of an
    id that is not stored.  Returns the input columns plus ``status``.
    """
    added = new_slots(flags, stored, order).select(*SLOT_KEY, F.lit(True).alias("_is_new"))
    labelled = flags.join(added, SLOT_KEY, "left")
    status = (F.when(F.col("malformed"), F.lit("malformed"))
              .when(F.col("_is_new"), F.lit("new"))
              .otherwise(F.lit("duplicate")))
    return labelled.withColumn("status", status).drop("_is_new")


def new_skill_pairs(tagged_pairs: DataFrame, stored_pairs: DataFrame) -> DataFrame:
    """Pairs of newly added postings not already in the stored pair table."""
    return not_stored(tagged_pairs.select(ID, "skill").distinct(), stored_pairs, (ID, "skill"))


def enforce_skill_parent(pairs: DataFrame, postings: DataFrame) -> DataFrame:
    """Distinct pairs whose posting exists (the foreign key with cascade).

    The semi join shuffles pairs by posting_id, which already clusters the
    following distinct, so only one exchange is needed per side.
    """
    return (pairs.select(ID, "skill")
            .join(postings.select(ID), ID, "left_semi")
            .distinct())


def orphan_skill_pairs(pairs: DataFrame, postings: DataFrame) -> DataFrame:
    """Distinct pairs whose posting_id matches no posting, with their row counts."""
    return (pairs.select(ID, "skill")
            .join(postings.select(ID), ID, "left_anti")
            .groupBy(ID, "skill").agg(F.count(F.lit(1)).alias("rows")))
