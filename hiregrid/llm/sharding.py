"""Documents dealt out to shards of equal row counts, linked ones together.

Documents that share a link (here: the same text) should land in one shard, so
that later steps can work shard by shard.  Balanced label propagation does it:
linked documents start in shards drawn at random; in every round each of them
asks for the shard that holds most of its neighbours and has room, and a quota
for each shard lets in those that gain most.  A group larger than a shard fills
one shard after another.  Documents without neighbours come last and fill up
every shard to the same count.

Neighbours are counted per link and shard, never as pairs, so a link shared by
a third of all documents costs one row for each task and shard.

Defined results: no documents give no rows; documents without links (null or
an empty list) and repeated rows are dealt out like any others; the given
columns come back unchanged, whatever their names, unless they are called
``shard`` or ``slot``, which are replaced.
"""

from __future__ import annotations

from math import gcd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from ..sources.tables import broadcast_if_small

# Rounds of propagation at most, and the part of the linked documents that
# must still move for another one.
ROUNDS = 16
LEAST_MOVED = 0.005
# A group with more neighbours than this part of a shard moves document by
# document, a smaller one as a whole.
LARGE_GROUP = 0.125
# A shard where less than this part of its size is free or lately became free
# counts as full, so that nobody keeps asking for the last few places.
LEAST_ROOM = 0.02


def _unit(value: Column, turn: int) -> Column:
    """A number from 0 to 1 drawn from a value's hash, another one in each round."""
    return F.pmod(F.xxhash64(value, F.lit(turn)), F.lit(1 << 30)) / (1 << 30)


def _array(values: list) -> Column:
    return F.array(*[F.lit(v).cast("bigint") for v in values])


def _counts(rows: DataFrame, column: str, size: int) -> list[int]:
    """How many rows have each value 0 to ``size`` - 1 in ``column``."""
    found = dict(rows.groupBy(column).agg(F.count(F.lit(1))).collect())
    return [found.get(value, 0) for value in range(size)]


def _wishes(state: DataFrame, is_open: list[bool], large: float, turn: int) -> DataFrame:
    """For every linked document the shard with most of its neighbours among
    its own and the open ones, and how many more it finds there."""
    shards = len(is_open)
    members = state.select("row", "shard", F.explode("links").alias("link"))
    places = range(shards)
    votes = members.groupBy("link").agg(F.array(*[F.count_if(F.col("shard") == s) for s in places]).alias("votes"))
    near = members.join(votes, "link").groupBy("row", "shard").agg(
        F.collect_list("link").alias("links"), F.min("link").alias("first_link"),
        F.array(*[F.sum(F.col("votes")[s]) for s in places]).alias("votes"))
    # A document counts as one of its own neighbours, once, however many links it has.
    own = F.size("links") - 1
    near = near.withColumn("votes", F.transform("votes", lambda n, s: F.when(s == F.col("shard"), n - own).otherwise(n)))
    # Equal votes are decided by the link, so that neighbours decide alike.
    open_places = F.transform("votes", lambda n, s: F.struct(
        F.when((s == F.col("shard")) | (_array([int(x) for x in is_open])[s] > 0), n).otherwise(-1).alias("n"),
        F.pmod(s + F.col("first_link"), F.lit(shards)).alias("turn"), s.alias("shard")))
    best = near.withColumn("best", F.array_max(open_places))
    neighbours = F.aggregate("votes", F.lit(0).cast("bigint"), lambda a, b: a + b)
    one_by_one = neighbours > large
    return best.select(
        "row", "links", "shard", F.col("best.shard").alias("wish"),
        F.floor(F.log2(F.col("best.n") - F.col("votes")[F.col("shard")] + 1)).cast("int").alias("gain"),
        F.when(one_by_one, _unit(F.col("row"), turn)).otherwise(_unit(F.col("first_link"), turn)).alias("draw"))


def _quotas(asked: list, rooms: list[int]) -> tuple[dict[tuple[int, int], float], list[float]]:
    """The share of the requests let in for each shard and gain, the highest
    gains first, and how many documents then leave each shard.

    Who leaves makes room for others, so shards that are full can exchange
    documents.  The shares begin at one and fall until they agree with the room
    that they make."""
    requests: dict[tuple[int, int], int] = {}
    for _, wish, gain, n in asked:
        requests[wish, gain] = requests.get((wish, gain), 0) + n
    shares = dict.fromkeys(requests, 1.0)
    for _ in range(50):
        leaving = [0.0] * len(rooms)
        for shard, wish, gain, n in asked:
            leaving[shard] += n * shares[wish, gain]
        left = [room + more for room, more in zip(rooms, leaving)]
        for wish, gain in sorted(requests, key=lambda request: -request[1]):
            n = requests[wish, gain]
            shares[wish, gain] = min(1.0, max(0.0, left[wish]) / n)
            left[wish] -= n
    return shares, leaving


def propagate(rows: DataFrame, shards: int, room: int) -> DataFrame:
    """``row`` and ``shard`` of every document of ``rows`` (``row``, ``links``)
    that shares a link with another one; no shard gets many more than ``room``."""
    members = rows.select("row", F.explode(F.array_distinct("links")).alias("link")).filter("link is not null")
    shared = members.groupBy("link").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("link")
    linked = members.join(shared, "link", "left_semi").groupBy("row").agg(F.collect_list("link").alias("links"))
    state = materialize(linked.select("row", "links", F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int").alias("shard")))
    leaving = [float(room)] * shards
    for turn in range(ROUNDS):
        sizes = _counts(state, "shard", shards)
        rooms = [room - n for n in sizes]
        is_open = [free + out > LEAST_ROOM * room for free, out in zip(rooms, leaving)]
        wishes = materialize(_wishes(state, is_open, LARGE_GROUP * room, turn))
        asked = wishes.filter("wish != shard").groupBy("shard", "wish", "gain").agg(F.count(F.lit(1))).collect()
        shares, leaving = _quotas(asked, rooms)
        # One row for each shard and doubling of the gain.
        quotas = F.broadcast(rows.sparkSession.createDataFrame([(*key, share) for key, share in shares.items()],
                                                               "wish int, gain int, share double"))
        state = wishes.join(quotas, ["wish", "gain"], "left").select(
            "row", "links", F.when(F.col("draw") < F.col("share"), F.col("wish")).otherwise(F.col("shard")).alias("shard"))
        if sum(leaving) <= LEAST_MOVED * sum(sizes):
            break
    return state.select("row", "shard")


def _spread(index: Column, n: int) -> Column:
    """The numbers 0 to ``n`` - 1 in another order, neighbours far apart."""
    step = max(1, min(int(n * 0.618), (1 << 62) // max(1, n)))
    while gcd(step, max(1, n)) > 1:
        step -= 1
    return F.pmod(index * step, F.lit(max(1, n)))


def deal(docs: DataFrame, links: Column, shards: int = 24) -> DataFrame:
    """``docs`` with ``shard`` (from 0) and ``slot``, its place in the shard
    (from 0, without gaps).  Row counts of the shards differ by one at most.

    ``links`` is a list of whole numbers for each document; documents that have
    one in common are linked.  Pass narrow rows: all columns are shuffled."""
    given = [c for c in docs.columns if c not in ("shard", "slot")]
    rows = materialize(docs.select(F.struct(*[docs[c] for c in given]).alias("given"), links.alias("links"))
                       .withColumn("row", F.monotonically_increasing_id()))
    n = rows.count()
    sizes = [n // shards + (s < n % shards) for s in range(shards)]
    labels = propagate(rows.select("row", "links"), shards, sizes[-1])
    # Rows keep the number of the part that they were written in, which bounds
    # every count and order below to one part.
    part = F.shiftright("row", 33)
    placed = materialize(rows.drop("links").join(labels, "row", "left").select(
        "row", "given", part.alias("part"), F.coalesce("shard", F.lit(shards)).alias("label")))
    counts = placed.groupBy("part", "label").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("label").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("part", "label", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("part", "label").orderBy("row")
    ranked = placed.join(broadcast_if_small(offsets), ["part", "label"]).withColumn(
        "place", F.col("offset") + F.row_number().over(within) - 1)

    # Documents beyond a shard's size join those without neighbours; together
    # they fill what is free.
    *labelled, loose = _counts(placed, "label", shards + 1)
    kept = [min(a, b) for a, b in zip(labelled, sizes)]
    beyond = [sum(labelled[:s]) - sum(kept[:s]) for s in range(shards + 1)]
    filled = [sum(sizes[:s]) - sum(kept[:s]) for s in range(shards + 1)]
    label = F.col("label")
    stays = F.col("place") < _array([*kept, 0])[label]
    number = F.when(label == shards, F.col("place")).otherwise(
        loose + _array([*beyond])[label] + F.col("place") - _array([*kept, 0])[label])
    ranked = ranked.select("given", "label", "place", stays.alias("stays"),
                           _spread(number, loose + beyond[-1]).alias("number"))
    free = F.size(F.filter(_array(filled[1:]), lambda end: end <= F.col("number")))
    shard = F.when(F.col("stays"), label).otherwise(free)
    slot = F.when(F.col("stays"), F.col("place")).otherwise(
        _array([*kept, 0])[free] + F.col("number") - _array(filled)[free])
    return ranked.select("given.*", shard.cast("int").alias("shard"), slot.cast("bigint").alias("slot"))
