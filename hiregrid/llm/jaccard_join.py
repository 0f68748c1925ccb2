"""Near-duplicate texts by the Jaccard similarity of their word shingles.

The join is exact.  Two sets that are similar enough must share one of the
first shingles of each, in any order common to all sets; frequent shingles
come last in that order.  Looking a little further, they must share several;
sets that share fewer with all others together drop out early, as most texts
with a common passage do.  The sets that share a first shingle form a tile, and
tiles are banded by set size, since similar sets have similar sizes.  Every
set carries a bitmap as wide as its band asks for, in which each shingle flips
one bit: the bits in which two bitmaps differ bound their overlap from above,
and only pairs that may still be similar are compared shingle by shingle.

Groups of near copies would make a pair of every two members.  So a first pass
compares the rows of a large tile with a few leading ones only, and joins what
is similar.  In the next passes each row meets the one of another group that
seems nearest, and groups grow together.  The last pass compares all rows that
are still in different groups, so no link is lost.  Small tiles are compared
whole in the first pass, and no pair is compared twice.

Equal sets are one set throughout.  A text without words, or null, has an
empty set and is linked with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.graph import component_labels
from ..session import materialize, staged
from ..sources.tables import broadcast_if_small
from .words import in_buffers, mix, split_words, window_hashes

# A shingle is a hash of 48 bits.
SPARED_BITS = np.uint64(16)
WORDS = 5
PERCENT = 80
# Rows of a tile that are compared in one task; larger tiles are cut up.
TILE_ROWS = 4096
# A shingle is frequent if more than one in so many sets has it.  There are at
# most so many times the mean set size of them, however many sets there are.
FREQUENT_ONE_IN = 1000
COUNTED_SHINGLES = 1 << 22
SMALL_TILE = 8
# Passes in which groups grow together, at most; they end when none does.
MERGING_PASSES = 3
NAMED_SETS = 1_000_000
# So many more leading shingles are looked at, and must be shared: one in this
# many of the set.
MORE_ONE_IN = 10


def shingle_sets(texts: list[bytes], size: int = WORDS) -> Iterator[np.ndarray]:
    """For each text the sorted hashes of its distinct runs of ``size`` words,
    letters A to Z in lower case; of all its words if there are fewer."""
    for begin, end in in_buffers(texts):
        words = split_words([t.lower() for t in texts[begin:end]])
        values, _ = words.windows(size)
        for first, stop in zip(words.first[:-1], words.first[1:]):
            if stop - first >= size:
                yield np.unique(values[first:stop - size + 1] >> SPARED_BITS)
            else:
                yield window_hashes(words.hashes[first:stop], stop - first) >> SPARED_BITS if stop > first else values[:0]


def pack(shingles: np.ndarray) -> bytes:
    """Six bytes for each shingle."""
    return shingles.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def unpack(stored: bytes) -> np.ndarray:
    wide = np.zeros((len(stored) // 6, 8), dtype=np.uint8)
    wide[:, :6] = np.frombuffer(stored, np.uint8).reshape(-1, 6)
    return wide.view("<u8")[:, 0]


def bitmap(shingles: np.ndarray) -> bytes:
    """Parity bits: the least power of two over the set's size, at least 64."""
    width = max(64, 1 << len(shingles).bit_length())
    flips = np.bincount((shingles >> np.uint64(20)).astype(np.int64) & (width - 1), minlength=width)
    return np.packbits(flips & 1, bitorder="little").tobytes()


def folded(bits: bytes, size: int) -> bytes:
    """The bitmap of the same set at a smaller width of ``size`` bytes."""
    while len(bits) > size:
        half = np.frombuffer(bits, np.uint64).reshape(2, -1)
        bits = (half[0] ^ half[1]).tobytes()
    return bits


def _read_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size and id of every document's set; the set itself once per task."""
    seen: set[int] = set()
    for batch in batches:
        keys, texts = batch.columns
        sizes, ids, stored, bits = [], [], [], []
        for s in shingle_sets([(t or "").encode() for t in texts.to_pylist()]):
            # The id is a hash of the whole set.
            set_id = int((mix(s).sum() ^ mix(s ^ np.uint64(len(s))).sum()).view(np.int64)) if len(s) else None
            new = set_id is not None and set_id not in seen
            seen.add(set_id)
            sizes.append(len(s))
            ids.append(set_id)
            stored.append(pack(s) if new else None)
            bits.append(bitmap(s) if new else None)
        yield pa.RecordBatch.from_arrays(
            [keys.cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()),
             pa.array(stored, pa.binary()), pa.array(bits, pa.binary())], ["doc_id", "n", "set_id", "shingles", "bits"])


def _count_frequent(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Shingles frequent within some thousand sets, with their counts: what is
    frequent among all sets is so in at least one such part."""
    held: list[np.ndarray] = []
    size = 0

    def counted() -> pd.DataFrame:
        shingles, times = np.unique(np.concatenate(held), return_counts=True)
        often = times > max(3, len(held) // FREQUENT_ONE_IN)
        return pd.DataFrame({"shingle": shingles[often].view(np.int64), "times": times[often]})

    for batch in batches:
        for s in batch["shingles"]:
            held.append(unpack(s))
            size += len(held[-1])
        if size > COUNTED_SHINGLES:
            yield counted()
            held, size = [], 0
    if held:
        yield counted()


def _leading(frequent: np.ndarray, percent: int):
    """The leading shingles of each set.  Similar sets share one of those that
    are ``early``, and a number in proportion to their size of all."""
    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles, owners, early = [], [], []
            for key, stored in zip(*(c.to_pylist() for c in batch.columns)):
                s = unpack(stored)
                spare = len(s) + (-percent * len(s)) // 100
                count = spare + max(1, len(s) // MORE_ONE_IN)
                if len(frequent):
                    at = np.minimum(np.searchsorted(frequent, s), len(frequent) - 1)
                    common = frequent[at] == s
                    s = np.concatenate([s[~common], s[common]])
                shingles.append(s[:count])
                owners.append(np.full(count, key))
                early.append(np.arange(count) <= spare)
            if shingles:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(shingles).view(np.int64)),
                                                  pa.array(np.concatenate(owners)),
                                                  pa.array(np.concatenate(early))], ["shingle", "set_id", "early"])
    return lead


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of sorted (shingle, set) rows, those whose shingle has another set."""
    last: list = []  # the row before the batch
    sent = False  # whether it has gone out
    for batch in batches:
        if not batch.num_rows:
            continue
        shingle, owner, early = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
        if last:
            shingle, owner, early = (np.r_[x, y] for x, y in zip(last, (shingle, owner, early)))
        new = np.r_[True, (shingle[1:] != shingle[:-1]) | (owner[1:] != owner[:-1])]
        shingle, owner, early = shingle[new], owner[new], early[new]
        same = shingle[1:] == shingle[:-1]
        found = np.r_[False, same] | np.r_[same, False]
        before, sent = sent, bool(found[-1]) or (sent and len(found) == 1)
        found[0] &= not before
        last = [shingle[-1], owner[-1], early[-1]]
        yield pa.RecordBatch.from_arrays([pa.array(x[found]) for x in (shingle, owner, early)], batch.schema.names)


def _pairs(percent: int, choice: str):
    """Pairs of a tile's rows of different groups that may be similar.  In
    large tiles ``choice`` says which: ``all``, each row with the ``nearest``
    before it, or each with the nearest of some ``leaders``."""

    def similar(n: np.ndarray, m: np.ndarray, differ: np.ndarray) -> np.ndarray:
        return (100 + percent) * (n + m - differ.astype(np.int64)) >= 2 * percent * (n + m)

    def in_tile(n, bits, group, part) -> tuple[np.ndarray, np.ndarray]:
        left, right = [], []
        leaders: list[int] = []
        for i in range(len(n)):
            others = np.array(leaders, dtype=np.int64) if choice == "leaders" else np.arange(i)
            if choice != "leaders":
                others = others[(group[others] != group[i]) & (100 * n[others] >= percent * n[i])]
                if part[0]:  # rows of two different parts of a large tile
                    others = others[part[1][others] != part[1][i]]
            differ = np.bitwise_count(bits[others] ^ bits[i]).sum(1, dtype=np.int64)
            fits = np.flatnonzero(similar(n[others], n[i], differ))
            if choice != "all":
                if not len(fits):
                    leaders.append(i)
                    continue
                fits = fits[[np.argmin(differ[fits])]]
            left.append(others[fits])
            right.append(np.full(len(fits), i))
        return (np.concatenate(left), np.concatenate(right)) if left else (np.zeros(0, int), np.zeros(0, int))

    def compare(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        """All tiles of one band, whose bitmaps have one width."""
        ids, n, group, tile = (rows[c].to_numpy() for c in ("set_id", "n", "group", "tile"))
        part, crossed = rows["part"].to_numpy(), rows["crossed"].to_numpy()
        size = max(8, (1 << int(rows["band"].iloc[0])) // 8)
        bits = np.frombuffer(b"".join(folded(b, size) for b in rows["bits"]), np.uint64).reshape(len(rows), -1)
        edges = np.flatnonzero(np.r_[True, tile[1:] != tile[:-1], True])
        sizes = np.diff(edges)
        small = np.repeat(sizes <= SMALL_TILE, sizes)
        pairs = []
        for k in range(1, SMALL_TILE):
            i = np.flatnonzero(small[:-k] & (tile[:-k] == tile[k:])) if k < len(rows) else np.zeros(0, int)
            i = i[(group[i] != group[i + k]) & (100 * n[i] >= percent * n[i + k])
                  & (~crossed[i] | (part[i] != part[i + k]))]
            if len(i):
                differ = np.bitwise_count(bits[i] ^ bits[i + k]).sum(1, dtype=np.int64)
                i = i[similar(n[i], n[i + k], differ)]
                pairs.append((ids[i], ids[i + k]))
        for t in np.flatnonzero(sizes > SMALL_TILE):
            r = slice(edges[t], edges[t + 1])
            i, j = in_tile(n[r], bits[r], group[r], (crossed[r][0], part[r]))
            pairs.append((ids[r][i], ids[r][j]))
        for i, j in pairs:
            yield pd.DataFrame({"a": np.minimum(i, j), "b": np.maximum(i, j)})

    def tiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None  # the last tile may go on in the next batch
        for batch in batches:
            rest = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            if not len(rest):
                continue
            tile = rest["tile"].to_numpy()
            last = np.flatnonzero(tile != tile[-1])
            whole = last[-1] + 1 if len(last) else 0
            done, rest = rest[:whole], rest[whole:]
            for _, band in done.groupby("band", sort=False):
                yield from compare(band)
        if rest is not None and len(rest):
            yield from compare(rest)

    return tiles


def _similar_pairs(tiles: DataFrame, bitmaps: DataFrame, choice: str, percent: int) -> DataFrame:
    """Distinct pairs (a, b) from the tiles.  A very large tile is cut into
    parts.  If all pairs are asked for, every two parts meet; else every part
    also gets the tile's first row, so that near copies meet in it."""
    key = ["band", "shingle"]
    facts = tiles.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / TILE_ROWS).alias("parts"),
                                   F.min(F.struct("n", "set_id")).alias("first"),
                                   (F.min("group") != F.max("group")).alias("mixed")).filter("mixed").drop("mixed")
    rows = tiles.join(facts, key).withColumn("part", F.pmod(F.xxhash64("set_id"), "parts"))
    every = F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)
    if choice == "all":
        meets = F.transform(every, lambda x: F.struct(F.least(x, "part").alias("x"), F.greatest(x, "part").alias("y")))
    else:
        own = F.array(F.struct(F.col("part").alias("x"), F.col("part").alias("y")))
        meets = F.when(F.col("first.set_id") == F.col("set_id"),
                       F.transform(every, lambda x: F.struct(x.alias("x"), x.alias("y")))).otherwise(own)
    rows = (rows.withColumn("meet", F.explode(meets))
            .select("band", F.xxhash64("band", "shingle", "meet").alias("tile"), "set_id", "n", "group", "part",
                    (F.col("meet.x") != F.col("meet.y")).alias("crossed")).join(bitmaps, "set_id"))
    return (rows.repartition("band", "tile").sortWithinPartitions("band", "tile", "n", "set_id")
            .mapInPandas(_pairs(percent, choice), "a bigint, b bigint").distinct())


def _overlap(left: str, right: str) -> Column:
    """Common elements of two sorted arrays of distinct shingles."""

    @F.arrow_udf("bigint")
    def count_batch(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array([len(np.intersect1d(unpack(a), unpack(b), True))
                         for a, b in zip(left.to_pylist(), right.to_pylist())], pa.int64())

    return count_batch(left, right)


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sets are similar, by exact comparison."""
    # Few sets are in a pair; while their ids are few enough to send to every
    # task, no other set has to be shuffled.
    named = broadcast_if_small(pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct(), NAMED_SETS)
    named = sets.select("set_id", "n", "shingles").join(named, "set_id", "left_semi").dropDuplicates(["set_id"])
    with staged(named, "compared-sets") as chosen:
        left, right = (chosen.select(F.col("set_id").alias(x), F.col("n").alias(f"n_{x}"),
                                     F.col("shingles").alias(f"s_{x}")) for x in "ab")
        common = pairs.join(left, "a").join(right, "b").withColumn("common", _overlap("s_a", "s_b"))
        return materialize(common.filter((100 + percent) * F.col("common") >= percent * (F.col("n_a") + F.col("n_b")))
                           .select("a", "b"))


def near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id,
    text): the size of its shingle set, and the least doc_id that a chain of
    links leads to.  Two documents are linked if their sets' intersection has
    at least ``percent`` hundredths of the union's size."""
    with ExitStack() as scratch:
        all_sets = scratch.enter_context(staged(docs.select("doc_id", "text").mapInArrow(
            _read_sets, "doc_id bigint, n bigint, set_id bigint, shingles binary, bits binary"), "sets"))
        sets = all_sets.filter("shingles is not null")
        total = sets.count()
        frequent = (sets.select("shingles").mapInPandas(_count_frequent, "shingle bigint, times bigint")
                    .groupBy("shingle").agg(F.sum("times").alias("times"))
                    .filter(F.col("times") * FREQUENT_ONE_IN > total).select("shingle").toPandas())
        frequent = np.sort(frequent["shingle"].to_numpy(dtype=np.int64).view(np.uint64))
        leading = (sets.select("set_id", "shingles")
                   .mapInArrow(_leading(frequent, percent), "shingle bigint, set_id bigint, early boolean")
                   .repartition("shingle").sortWithinPartitions("shingle", "set_id")
                   .mapInArrow(_shared, "shingle bigint, set_id bigint, early boolean"))
        with staged(leading, "shared-shingles") as shared:
            needed = F.greatest(F.lit(1), F.floor(F.ceil(F.col("n") * percent / 100) / MORE_ONE_IN))
            marked = materialize(sets.select("set_id", "n", "bits")
                                 .join(shared.groupBy("set_id").agg(F.count("*").alias("common")), "set_id")
                                 .filter(F.col("common") >= needed).select("set_id", "n", "bits").dropDuplicates(["set_id"]))
            bitmaps = marked.select("set_id", "bits")
            # A band holds the sets whose size has that many binary digits, and of
            # the next larger ones those that may be similar to one of them.
            digits = F.length(F.bin("n"))
            below = F.col("n") * percent <= 100 * (F.expr("shiftleft(1L, length(bin(n)) - 1)") - 1)
            sizes = broadcast_if_small(marked.select("set_id", "n"), NAMED_SETS)
            banded = (shared.filter("early").select("shingle", "set_id").join(sizes, "set_id")
                      .withColumn("band", F.explode(F.when(below, F.array(digits, digits - 1)).otherwise(F.array(digits)))))
            tiles = scratch.enter_context(staged(banded, "tiles"))
        pairs = materialize(_similar_pairs(tiles.withColumn("group", F.col("set_id")), bitmaps, "leaders", percent))
        compared, links = pairs, _linked(pairs, sets, percent)
        labels = component_labels(links, "a", "b")
        key = ["band", "shingle"]
        large = materialize(tiles.join(tiles.groupBy(key).count().filter(F.col("count") > SMALL_TILE).select(key), key))
        merging = True
        for choice in ["nearest"] * MERGING_PASSES + ["all"]:
            if choice == "nearest" and not merging:
                continue
            grouped = (large.join(labels.select(F.col("node").alias("set_id"), "label"), "set_id", "left")
                       .withColumn("group", F.coalesce("label", "set_id")).drop("label"))
            pairs = materialize(_similar_pairs(grouped, bitmaps, choice, percent).join(compared, ["a", "b"], "left_anti"))
            found = _linked(pairs, sets, percent)
            compared = compared.union(pairs)
            merging = not found.isEmpty()
            if merging:
                links = links.union(found)
                labels = component_labels(links, "a", "b")
        labels = labels.withColumnsRenamed({"node": "set_id", "label": "_label"})
        found = materialize(all_sets.select("doc_id", "n", "set_id").join(labels, "set_id", "left")
                            .withColumn("_label", F.coalesce("_label", "set_id")))
    least = found.filter("_label is not null").groupBy("_label").agg(F.min("doc_id").alias("_least"))
    return found.join(least, "_label", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("_least", "doc_id").alias("component_id"))
