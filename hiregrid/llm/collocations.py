"""Phrases whose words stand together more often than chance, by sampled mining.

Frequent phrases are found after Toivonen.  A sample of the texts proposes
phrases.  A pass over all texts then counts exactly every proposed phrase, and
watches the negative border: the phrases that are not proposed although both of
their parts are (the words without the last and without the first; a single
word has none).  Border phrases that may be frequent were missed by the sample
and may be part of longer ones: they are proposed for a further pass, which
counts them and watches the border that they open, until none is left.  The
result is exact whatever the sample holds.

The border is far larger than what is frequent in it, and most of it occurs once
in a task.  While the tasks are fewer than the limit, each keeps one occurrence
of a border phrase to itself: all of these together stay below the limit, so no
frequent phrase can hide in them.  With more tasks the whole border is summed up.
Nearly every task knows the same phrases, so their counts are shuffled packed:
sorted, and compressed in slices of phrases that begin alike.

Proposals reach the tasks as a bit field of fixed size.  Phrases that share a
bit with a proposed one are counted as well, which changes no result.

Texts are lower-cased (A to Z only) and cut into pieces at punctuation and
line ends; a phrase never crosses a piece.  A null text counts as empty, a
null language as ``und``; repeated rows count as often as they occur.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from ..sources.tables import broadcast_if_small
from .words import in_buffers, mix, range_hasher

MOST_WORDS = 5
# The part of the rows that the sample takes, the parts of the texts whose
# samples one task mines together, and the bytes that it takes at once.
SAMPLE = 0.25
SAMPLED_PARTS = 4
SAMPLED_BYTES = 32 << 20
FILTER_BITS = 1 << 25
# The part of the limit that all allowances together make up at most.  More
# would take more phrases for frequent that are not.
ALLOWED = 0.6
# Distinct phrases that a task holds before it hands them on.
HELD_PHRASES = 2_000_000
# Longer texts are cut after a piece.
LONG_TEXT = 1 << 20
_CUTS = b".,;:!?\n\x0b\x0c\r"
# For bytes.translate: A to Z in lower case and white space and cuts as spaces;
# 0 for a character of a word, 1 for white space, 2 for a cut.
_SPACED = bytes(32 if c in b" \t" + _CUTS else c + 32 if 65 <= c <= 90 else c for c in range(256))
_KIND = bytes(2 if c in _CUTS else int(c in b" \t") for c in range(256))
_CUT = re.compile(b"[" + _CUTS + b"]")
_NAMED = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("hash", pa.int64()), ("n", pa.int64())])
SLICES = 256
_COMPRESSED = pa.ipc.IpcWriteOptions(compression="zstd")


def _in_parts(text: bytes) -> Iterator[bytes]:
    """A text, or parts of a long one that end with a piece."""
    begin = 0
    while len(text) - begin > LONG_TEXT and (cut := _CUT.search(text, begin + LONG_TEXT)):
        yield text[begin:cut.end()]
        begin = cut.end()
    yield text[begin:] if begin else text


class Phrases:
    """The words of consecutive texts, laid out so that each phrase is one
    range of bytes with a single space between words."""

    def __init__(self, texts: Sequence[bytes], langs: np.ndarray):
        joined = b"\n".join([*texts, b""])
        kind = np.frombuffer(joined.translate(_KIND), dtype=np.uint8)
        kept = kind == 0
        edges = np.flatnonzero(np.diff(kept.view(np.int8), prepend=np.int8(0)))
        starts, ends = edges[::2], edges[1::2]
        kept[ends] = True
        self.data = np.frombuffer(joined.translate(_SPACED), dtype=np.uint8)[kept]
        self.offsets = np.r_[0, np.cumsum(ends - starts + 1)]
        self.pieces = np.searchsorted(np.flatnonzero(kind == 2), starts)
        first = np.searchsorted(starts, np.r_[0, np.cumsum([len(t) + 1 for t in texts])])
        self.langs = np.repeat(langs, np.diff(first))
        self._hash = range_hasher(self.data)

    def whole(self, size: int) -> np.ndarray:
        """Whether the ``size`` words from each word on stand in one piece."""
        n = max(0, len(self.pieces) - size + 1)
        return self.pieces[:n] == self.pieces[size - 1:size - 1 + n]

    def hashes(self, at: np.ndarray, size: int) -> np.ndarray:
        """Hash of language and phrase for phrases of ``size`` words."""
        return mix(self._hash(self.offsets[at], self.offsets[at + size] - 1) ^ self.langs[at])

    def strings(self, at: np.ndarray, size: int) -> pa.Array:
        begins, ends = self.offsets[at], self.offsets[at + size] - 1
        places = np.r_[0, np.cumsum(ends - begins)]
        taken = np.arange(places[-1]) + np.repeat(begins - places[:-1], ends - begins)
        return pa.StringArray.from_buffers(len(at), pa.py_buffer(places.astype(np.int32)),
                                           pa.py_buffer(self.data[taken]))


def _has(bits: np.ndarray | None, hashes: np.ndarray) -> np.ndarray:
    if bits is None:
        return np.zeros(len(hashes), dtype=bool)
    place = hashes % np.uint64(FILTER_BITS)
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 > 0


def _lang_hashes(langs: Sequence[str]) -> np.ndarray:
    """A number for each language name, for the phrases' hashes.  It differs
    from the hash of a word of the same letters."""
    data = np.frombuffer("\n".join([*langs, ""]).encode(), dtype=np.uint8)
    ends = np.cumsum([len(x.encode()) + 1 for x in langs]) - 1
    return mix(range_hasher(data)(np.r_[0, ends[:-1] + 1], ends))


def _due(words: Phrases, known: np.ndarray, before: np.ndarray | None, most: int,
         burst: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """The phrases of each size that a pass looks at: size, word positions,
    hashes, and whether they are proposed.  These are proposed phrases and their
    border, without what an earlier pass with the bits ``before`` looked at.

    Last come the hashes of phrases that nobody proposed but that occur about
    ``burst`` times in these texts alone, such as a line repeated in one document.
    They open longer phrases at once, not one word in each pass."""
    now = then = wide = np.ones(0, dtype=bool)
    for size in range(1, most + 1):
        whole = words.whole(size)
        opened = whole & now[:-1] & now[1:] if size > 1 else whole
        known_parts = whole & then[:-1] & then[1:] if size > 1 else whole & (before is not None)
        at = np.flatnonzero(whole & wide[:-1] & wide[1:] if size > 1 else whole)
        hashes, opened, known_parts = words.hashes(at, size), opened[at], known_parts[at]
        proposed, old = _has(known, hashes), known_parts & _has(before, hashes)
        new = opened & np.where(proposed, ~old, ~known_parts)
        place = (hashes & np.uint64(0xFFFFF)).astype(np.int64)
        bursts = ~proposed & (np.bincount(place, minlength=1)[place] >= burst)
        yield size, at[new], hashes[new], proposed[new], hashes[bursts]
        now, then, wide = (np.zeros(len(whole), dtype=bool) for _ in range(3))
        now[at], then[at], wide[at] = opened & proposed, old, proposed | bursts


def _buffers(batch: pa.RecordBatch) -> Iterator[tuple[list[bytes], list[str]]]:
    """The texts of a batch, long ones in parts, and their languages, as many as fit a buffer."""
    parts = [(part, name) for text, name in zip(batch["text"].to_pylist(), batch["lang"].to_pylist())
             for part in _in_parts(text.encode())]
    for begin, end in in_buffers([part for part, _ in parts]):
        yield [part for part, _ in parts[begin:end]], [name for _, name in parts[begin:end]]


def _phrases(texts: list[bytes], names: list[str]) -> tuple[Phrases, dict[int, str]]:
    """The phrases of a buffer, and the language of each number that stands for one."""
    langs = list(dict.fromkeys(names))
    seeds = dict(zip(langs, _lang_hashes(langs)))
    return Phrases(texts, np.array([seeds[name] for name in names])), {int(v): k for k, v in seeds.items()}


class Sums:
    """Counts by hash, added up whenever many have come in."""

    def __init__(self):
        self.hashes, self.counts, self.waiting = np.zeros(0, np.uint64), np.zeros(0, np.int64), []

    def add(self, hashes: np.ndarray) -> None:
        self.waiting.append(np.unique(hashes, return_counts=True))
        if sum(len(x) for x, _ in self.waiting) > max(HELD_PHRASES // 2, len(self.hashes)):
            self.total()

    def total(self) -> tuple[np.ndarray, np.ndarray]:
        hashes, counts = (np.concatenate(x) for x in zip((self.hashes, self.counts), *self.waiting))
        order = np.argsort(hashes)
        hashes, counts = hashes[order], counts[order]
        first = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]][:len(hashes)])
        self.hashes, self.waiting = hashes[first], []
        self.counts = np.add.reduceat(counts, first) if len(first) else counts
        return self.hashes, self.counts


def _packed(counts: pa.Table) -> Iterator[pa.RecordBatch]:
    """Counts in slices by their hash, each sorted and compressed."""
    part = pc.bit_wise_and(pc.fill_null(counts["hash"], 0), SLICES - 1)
    # A name needs its hash no longer, and compresses better without.
    counts = counts.set_column(2, "hash", pc.if_else(pc.is_valid(counts["phrase"]), 0, counts["hash"]))
    counts = counts.append_column("slice", part).sort_by([("slice", "ascending"), ("phrase", "ascending"), ("hash", "ascending")])
    part = counts["slice"].to_numpy()
    edges = np.flatnonzero(np.r_[True, part[1:] != part[:-1], True]) if len(part) else np.zeros(1, int)
    packed = []
    for begin, end in zip(edges, edges[1:]):
        with pa.ipc.new_stream(sink := pa.BufferOutputStream(), _NAMED, options=_COMPRESSED) as stream:
            stream.write_table(counts.slice(begin, end - begin).select(_NAMED.names).combine_chunks())
        packed.append(sink.getvalue().to_pybytes())
    yield pa.record_batch([pa.array(part[edges[:-1]], pa.int64()), pa.array(packed, pa.binary())], ["slice", "packed"])


def _rows(hashes: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Counts of phrases that are known by their hash alone."""
    none = pa.nulls(len(hashes), pa.string())
    yield from _packed(pa.table([none, none, hashes.view(np.int64), counts], schema=_NAMED))


def _add_up(least: int, enough: int):
    """The sums of packed counts, sorted by slice: of phrases that come to
    ``least`` or, known by their hash alone, to ``enough``, and of what is no phrase."""
    def summed(tables: list[pa.Table]) -> Iterator[pa.RecordBatch]:
        if tables:
            sums = _merged(tables)
            needed = pc.if_else(pc.is_null(sums["phrase"]), enough, least)
            other = pc.or_(pc.is_null(sums["hash"]), pc.fill_null(pc.equal(sums["phrase"], ""), False))
            yield from sums.filter(pc.or_(other, pc.greater_equal(sums["n"], needed))).to_batches(100_000)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, tables, rows = None, [], 0
        for batch in batches:
            for part, packed in zip(*(c.to_pylist() for c in batch.columns)):
                if part != current:
                    yield from summed(tables)
                    current, tables, rows = part, [], 0
                tables.append(pa.ipc.open_stream(packed).read_all())
                rows += tables[-1].num_rows
                if rows > HELD_PHRASES // 4 and rows > 2 * tables[0].num_rows:
                    tables = [_merged(tables)]
                    rows = tables[0].num_rows
        yield from summed(tables)
    return add


def _propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Phrases that occur more than once in the task's sample, level by level."""
    def mine(texts: list[tuple[list[bytes], list[str]]]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(FILTER_BITS // 8, dtype=np.uint8)
        for size in range(1, MOST_WORDS):
            sums = Sums()
            for buffer in texts:
                *_, (_, _, hashes, _, _) = _due(_phrases(*buffer)[0], bits, None, size, len(bits))
                sums.add(hashes)
            hashes, counts = sums.total()
            hashes, counts = hashes[counts > 1], counts[counts > 1]
            yield from _rows(hashes, counts)
            place = hashes % np.uint64(FILTER_BITS)
            np.bitwise_or.at(bits, place >> np.uint64(3), np.uint8(1) << (place & np.uint64(7)).astype(np.uint8))

    held, size = [], 0
    for batch in batches:
        for texts, names in _buffers(batch):
            held.append((texts, names))
            size += sum(map(len, texts))
            if size > SAMPLED_BYTES:
                yield from mine(held)
                held, size = [], 0
    yield from mine(held)


def _merged(tables: list[pa.Table]) -> pa.Table:
    summed = pa.concat_tables(tables).group_by(["lang", "phrase", "hash"], use_threads=False).aggregate([("n", "sum")])
    return summed.rename_columns(_NAMED.names).cast(_NAMED)


def _count(known, before, allowance: int, least: int):
    """Counts the proposed phrases by name, with the hash of their first words.  Border phrases come as hashes with
    what they have beyond the allowance, which comes as one row without a hash.
    Bursts come with the full limit, to be proposed for the next pass."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, old = (x and np.frombuffer(x.value, dtype=np.uint8) for x in (known, before))
        named, rows, border, bursts = [], 0, Sums(), [np.zeros(0, np.uint64)]
        for batch in batches:
            for buffer in _buffers(batch):
                words, names = _phrases(*buffer)
                if before is None:
                    langs, n = np.unique(words.langs, return_counts=True)
                    named.append(pa.table([[names[x] for x in langs.tolist()], [""] * len(n), [0] * len(n), n], schema=_NAMED))
                for size, at, hashes, proposed, more in _due(words, bits, old, MOST_WORDS, max(4, least // 4)):
                    border.add(hashes[~proposed])
                    bursts.append(np.unique(more))
                    _, first, n = np.unique(hashes[proposed], return_index=True, return_counts=True)
                    at = at[proposed][first]
                    langs, place = np.unique(words.langs[at], return_inverse=True)
                    langs = pa.array([names[x] for x in langs.tolist()], pa.string()).take(pa.array(place))
                    start = words.hashes(at, min(size, 2)).view(np.int64)
                    named.append(pa.table([langs, words.strings(at, size), start, n], schema=_NAMED))
                    rows += len(at)
                if rows > HELD_PHRASES // 4:
                    named = [_merged(named)]
                    rows = named[0].num_rows
                    if rows > HELD_PHRASES // 8:
                        yield from _packed(named.pop())
                        rows = 0
                if len(border.hashes) > HELD_PHRASES:
                    yield from _rows(*border.total())
                    border = Sums()
        if named:
            yield from _packed(_merged(named))
        hashes, counts = border.total()
        yield from _rows(hashes[counts > allowance], counts[counts > allowance] - allowance)
        bursts = np.unique(np.concatenate(bursts))
        yield from _rows(bursts, np.full(len(bursts), least))
        yield from _packed(pa.table([[None], [None], [None], [allowance]], schema=_NAMED))
    return count


def _sums(texts: DataFrame, function, least: int, enough: int) -> DataFrame:
    """What the tasks report, added up (see ``_add_up``)."""
    return (texts.mapInArrow(function, "slice bigint, packed binary").repartition("slice").sortWithinPartitions("slice")
            .mapInArrow(_add_up(least, enough), "lang string, phrase string, hash bigint, n bigint"))


def _with(known: np.ndarray, hashes: DataFrame) -> np.ndarray:
    """The bit field with the bits of ``hash`` set, too.  What comes to the
    driver is never larger than the field."""
    place = F.col("hash").bitwiseAND(F.lit(FILTER_BITS - 1))
    blocks = hashes.groupBy(F.shiftright(place, 15).alias("block")).agg(
        F.bitmap_construct_agg(place.bitwiseAND(F.lit(32767))).alias("bits"))
    known = known.copy()
    for block, bits in blocks.collect():
        known[block * 4096:(block + 1) * 4096] |= np.frombuffer(bits, dtype=np.uint8)
    return known


def frequent_phrases(docs: DataFrame, lang: Column, text: Column, least: int = 100) -> DataFrame:
    """``lang``, ``phrase`` and ``n`` of every phrase of up to five words that
    occurs ``least`` times or more in a language, and each language's number of
    words with the phrase ``''``."""
    context = docs.sparkSession.sparkContext
    texts = docs.select(F.coalesce(lang, F.lit("und")).alias("lang"), F.coalesce(text, F.lit("")).alias("text"))
    parts = max(1, texts.rdd.getNumPartitions())
    expected = SAMPLE * least
    lowered = max(2, round(expected - 3 * expected ** 0.5))
    sample = texts.sample(SAMPLE, seed=1).coalesce(-(-parts // SAMPLED_PARTS))
    known = _with(np.zeros(FILTER_BITS // 8, dtype=np.uint8), _sums(sample, _propose, lowered, lowered))

    found, before, allowance = [], None, int(parts <= ALLOWED * (least - 1))
    while True:
        sent = context.broadcast(known.tobytes())
        sums = materialize(_sums(texts, _count(sent, before, allowance, least), least, least - allowance * parts))
        unseen = sums.filter("hash is null").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
        if unseen > allowance * parts:  # the texts came in more parts than planned
            allowance = 0
            continue
        found.append(sums.filter("phrase is not null").select("lang", "phrase", "n"))
        if before is not None and found[-1].isEmpty():
            break  # none of the phrases missed before is frequent, so none that holds one is
        more = _with(known, sums.filter("phrase is null and hash is not null"))
        if np.array_equal(more, known):
            break
        before, known = sent, more
    everything = found[0]
    for part in found[1:]:
        everything = everything.union(part)
    return everything


def collocations(docs: DataFrame, lang: Column, text: Column, least: int = 100, best: int = 2000) -> DataFrame:
    """Each language's ``best`` phrases of two to five words by score.

    With ``a`` occurrences of the phrase, ``l`` and ``r`` of the parts before and
    after a cut, and ``n`` words, a cut scores 1000 * a * n / (l * r), rounded down;
    the weakest cut counts, the earlier one of equals.  A phrase that only occurs
    inside one longer phrase is left out."""
    counted = frequent_phrases(docs, lang, text, least)
    totals = counted.filter("phrase = ''").groupBy("lang").agg(F.sum("n").alias("n"))
    phrases = counted.filter("phrase != ''").select("lang", F.split("phrase", " ").alias("words"), F.col("n").alias("a"))
    size = F.size("words")

    # A longer phrase as frequent as one inside it has a part, shorter by a
    # word, that is as frequent, too: one word more is all there is to look at.
    inner = phrases.filter(size > 2).select("lang", "a", F.explode(F.array(
        F.slice("words", F.lit(1), size - 1), F.slice("words", F.lit(2), size - 1))).alias("words"))
    inside = inner.groupBy("lang", "words").agg(F.max("a").alias("longer"))
    free = phrases.filter(size > 1).join(inside, ["lang", "words"], "left").filter("longer is null or longer < a")

    cuts = free.select("lang", "words", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select("*", F.slice("words", F.lit(1), F.col("k")).alias("left"),
                       F.slice("words", F.col("k") + 1, size - F.col("k")).alias("right"))
    parts = broadcast_if_small(phrases.filter(size < MOST_WORDS))
    cuts = (cuts.join(parts.select("lang", F.col("words").alias("left"), F.col("a").alias("l")), ["lang", "left"])
            .join(parts.select("lang", F.col("words").alias("right"), F.col("a").alias("r")), ["lang", "right"])
            .join(broadcast_if_small(totals), "lang"))
    # Products of counts outgrow 64 bits.
    score = F.expr("(cast(1000 * a as decimal(19, 0)) * cast(n as decimal(19, 0)))"
                   " div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))")
    weakest = cuts.groupBy("lang", "words", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    scored = weakest.select("lang", F.array_join("words", " ").alias("phrase"), "a", "cut.l", "cut.r", "n", "cut.score")
    place = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.withColumn("rank", F.row_number().over(place)).filter(F.col("rank") <= best)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
