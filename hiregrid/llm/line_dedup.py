"""Removal of passages that several documents share.

A text is cut into lines: at line feeds, and in running text after clauses.
A rolling hash over the hashes of neighbouring lines decides where a chunk
ends, so the chunks of a passage are the same wherever it stands.  A chunk is
known by its own lines and those before it that decided where it begins, so a
single common line repeats nothing.

Most chunks occur once.  A first pass over the texts fills a filter of fixed
size with the chunks seen twice, and only those are listed and shuffled; what
passes the filter by chance is dropped later, so its size never changes a
result.  Chunks seen before (in the order of doc_id and position) are compared
byte by byte with their first copy.  The chunks at a passage's ends hold
neighbouring text too and differ, so a repeat is extended word by word as far
as the text around it equals that around the first copy.  Neighbouring repeats
are joined, and those of several lines and at least ``LEAST_WORDS`` words are
taken out; the first copy stays.

Rows with a null doc_id or text stay as they are.  Rows that are equal in
doc_id and text count as one document.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize, passing_shuffles, staged
from .words import in_buffers, mix, sequence_hasher, split_words

LEAST_LINES = 2
LEAST_WORDS = 20
# Lines whose hashes decide on a boundary together, and how often they do not
# make one: once in so many.  Short chunks leave little of a passage uncovered.
WINDOW = 2
JOINED_ONE_IN = 4
# Text that a repeat can share beyond its ends without another chunk being
# repeated as well: less than one chunk after it, and before it less than one
# chunk and the lines that decided where that one begins.
CHUNKS_BEFORE = 1 + WINDOW

# The filter of repeated chunks has 2 ** 27 bits, in 256 slices that are filled
# apart.  Within a slice, 2 ** 25 places tell whether a chunk was seen before.
SLICE_BITS, PLACE_BITS, FILTER_BITS = 8, 25, 27
# Chunks that a task holds before it sends them to their slices.  Of these, a
# very common one is sent twice only.
HELD_CHUNKS = 1 << 18
# Rows of one chunk that are compared with its first copy in one task.
COMPARED_ROWS = 10_000

_CLAUSE_END = np.isin(np.arange(256), list(b".,;:!?"))
_LINE_ENDS = re.compile(rb"(?<=\n)|(?<=[.,;:!?] )")
_WORD = re.compile(rb"[^ \t-\r]+")
_CHUNKS = "row bigint, doc_id bigint, begin int, end int, low int, high int, chunk bigint"
_PARTS = ("row bigint, begin int, end int, chunk bigint, times bigint, is_first boolean, "
          "part binary, before binary, after binary")


@dataclass
class Chunks:
    """Chunks of some texts: the index of each one's text, its first and last
    byte there, the range that its passage may reach, and a hash."""

    text: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    low: np.ndarray
    high: np.ndarray
    hashes: np.ndarray


def chunks(texts: Sequence[bytes]) -> Iterator[Chunks]:
    """The content-defined chunks of lines, for a buffer of texts at a time."""
    for first_text, stop in in_buffers(texts):
        words = split_words(texts[first_text:stop])
        if not len(words.starts):
            continue
        feeds = np.r_[0, np.cumsum(words.data == 10)]
        following = np.r_[words.starts[1:], len(words.data)]
        ends = _CLAUSE_END[words.data[words.ends - 1]] | (feeds[following] > feeds[words.ends])
        # Lines as ranges of words, and the text of each.
        line_end = np.flatnonzero(ends) + 1
        line_begin = np.r_[0, line_end[:-1]]
        owner = np.searchsorted(words.first, line_begin, "right") - 1
        hash_of = sequence_hasher(words.hashes)
        lines = hash_of(line_begin, line_end)
        rolling = lines.copy()
        for k in range(1, WINDOW):
            rolling[k:] += np.where(owner[k:] == owner[:-k], mix(lines[:-k] + np.uint64(k)), np.uint64(0))
        joined = (mix(rolling) >> np.uint64(32)) % np.uint64(JOINED_ONE_IN) == 0
        # Chunks as ranges of lines.
        last = np.flatnonzero(~joined | np.r_[owner[1:] != owner[:-1], True])
        begin = np.r_[0, last[:-1] + 1]
        text = owner[last]
        known_from = np.maximum(begin - WINDOW, np.searchsorted(owner, text))
        hashes = mix(hash_of(line_begin[known_from], line_end[last]) + (line_end[last] - line_begin[begin]).astype(np.uint64))
        start = words.starts[line_begin[begin]] - words.text_starts[text]
        end = words.ends[line_end[last] - 1] - words.text_starts[text]
        place = np.arange(len(text))
        low = start[np.maximum(place - CHUNKS_BEFORE, np.searchsorted(text, text))]
        high = end[np.minimum(place + 1, np.searchsorted(text, text, "right") - 1)]
        yield Chunks(text + first_text, start, end, low, high, hashes)


def _encoded(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.binary()).to_pylist()


def _send_to_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The places of all chunks in their slices of the filter, packed."""
    held: list[np.ndarray] = []

    def packed() -> pa.RecordBatch:
        found = np.sort(np.concatenate(held))
        found = found[np.r_[True, True, found[2:] != found[:-2]][:len(found)]]
        edges = np.searchsorted(found >> np.uint64(64 - SLICE_BITS), np.arange((1 << SLICE_BITS) + 1, dtype=np.uint64))
        places = (found >> np.uint64(64 - SLICE_BITS - PLACE_BITS) & np.uint64((1 << PLACE_BITS) - 1)).astype("<u4")
        rows = [(k, places[a:b].tobytes()) for k, (a, b) in enumerate(zip(edges, edges[1:])) if a < b]
        return _batch(rows, pa.schema([("slice", pa.int32()), ("places", pa.binary())]))

    for batch in batches:
        for found in chunks(_encoded(batch.column(0))):
            held.append(found.hashes)
            if sum(map(len, held)) > HELD_CHUNKS:
                yield packed()
                held = []
    if held:
        yield packed()


def _fill_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by slice, the bits of each slice: one for every place
    (several share a bit) that came up twice."""
    schema = pa.schema([("slice", pa.int32()), ("bits", pa.binary())])
    spared = PLACE_BITS + SLICE_BITS - FILTER_BITS
    current, seen, twice = None, np.zeros(0, bool), np.zeros(0, bool)
    for batch in batches:
        for key, packed in zip(*(c.to_pylist() for c in batch.columns)):
            if key != current:
                if current is not None:
                    yield _batch([(current, np.packbits(twice, bitorder="little").tobytes())], schema)
                current, seen, twice = key, np.zeros(1 << PLACE_BITS, bool), np.zeros(1 << PLACE_BITS - spared, bool)
            places = np.frombuffer(packed, "<u4")
            twice[places[seen[places]] >> spared] = True
            twice[places[1:][places[1:] == places[:-1]] >> spared] = True
            seen[places] = True
    if current is not None:
        yield _batch([(current, np.packbits(twice, bitorder="little").tobytes())], schema)


def seen_twice(texts: DataFrame) -> np.ndarray:
    """The filter: a bit for the leading ``FILTER_BITS`` of each chunk's hash,
    set for all chunks that occur several times and, by chance, a few others."""
    with passing_shuffles(texts.sparkSession):
        slices = (texts.select("text").mapInArrow(_send_to_slices, "slice int, places binary").repartition("slice")
                  .sortWithinPartitions("slice").mapInArrow(_fill_slices, "slice int, bits binary").collect())
    bits = np.zeros((1 << SLICE_BITS, (1 << FILTER_BITS - SLICE_BITS) // 8), np.uint8)
    for row in slices:
        bits[row.slice] = np.frombuffer(row.bits, np.uint8)
    return bits.reshape(-1)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _list_chunks(repeated: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Lists the chunks that pass the filter.  The text around a chunk that
    may belong to its passage reaches from ``low`` to ``high``."""
    def list_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, ids = (c.to_numpy() for c in batch.columns[:2])
            for found in chunks(_encoded(batch.column(2))):
                bit = found.hashes >> np.uint64(64 - FILTER_BITS)
                listed = np.flatnonzero(repeated[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1)
                text = found.text[listed]
                spans = [pa.array(x[listed].astype(np.int32)) for x in (found.begin, found.end, found.low, found.high)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[text]), pa.array(ids[text]), *spans, pa.array(found.hashes[listed].view(np.int64))],
                    ["row", "doc_id", "begin", "end", "low", "high", "chunk"])
    return list_batches


def _list_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of each chunk that occurs several times, with the text before
    it (read backwards) and after it.  Next to another repeat there is none."""
    last = None
    for batch in batches:
        # Of equal rows, which follow one another, the first one is enough.
        rows = batch.column(0).to_numpy()
        new = np.r_[rows[:1] != last, rows[1:] != rows[:-1]]
        last = rows[-1] if len(rows) else last
        batch = batch.filter(pa.array(new[:len(rows)]))
        texts, found = _encoded(batch.column(1)), batch.column(2)
        owner = np.repeat(np.arange(len(texts)), found.value_lengths().to_numpy())
        begin, end, low, high, chunk, times, is_first = (c.to_numpy(zero_copy_only=False) for c in found.flatten().flatten())
        # Equal rows list the same chunks.
        order = np.lexsort((begin, owner))
        order = order[np.r_[True, (np.diff(begin[order]) != 0) | (np.diff(owner[order]) != 0)][:len(order)]]
        owner, begin, end, low, high, chunk, times, is_first = (
            x[order] for x in (owner, begin, end, low, high, chunk, times, is_first))
        # Two repeats with nothing but white space between them.
        near = (owner[1:] == owner[:-1]) & ~is_first[1:] & ~is_first[:-1]
        for i in np.flatnonzero(near).tolist():
            near[i] = begin[i + 1] - end[i] < 2 or not texts[owner[i]][end[i]:begin[i + 1]].strip()
        places = zip(owner.tolist(), begin.tolist(), end.tolist(), low.tolist(), high.tolist(),
                     [False, *near.tolist()], [*near.tolist(), False])
        parts = [(texts[k][i:j], None if inner_begin else texts[k][first:i][::-1], None if inner_end else texts[k][j:last])
                 for k, i, j, first, last, inner_begin, inner_end in places]
        yield pa.RecordBatch.from_arrays(
            [pa.array(batch.column(0).to_numpy()[owner]), *map(pa.array, (begin, end, chunk, times, is_first)),
             *(pa.array(c, pa.binary()) for c in (zip(*parts) if parts else ((), (), ())))],
            ["row", "begin", "end", "chunk", "times", "is_first", "part", "before", "after"])


def shared_start(text: bytes, other: bytes) -> int:
    """The length of the words with which both texts begin."""
    length = 0
    for a, b in zip(_WORD.finditer(text), _WORD.finditer(other)):
        if a[0] != b[0]:
            break
        length = a.end()
    return length


def _shared(text: Column, other: Column) -> Column:
    """``shared_start`` of two columns; 0 where one is null."""

    @F.arrow_udf("int")
    def compare_batch(texts: pa.Array, others: pa.Array) -> pa.Array:
        lengths = np.zeros(len(texts), np.int32)
        given = np.flatnonzero(pc.and_(texts.is_valid(), others.is_valid()).to_numpy(zero_copy_only=False))
        lengths[given] = [shared_start(a, b) for a, b in zip(texts.take(given).to_pylist(), others.take(given).to_pylist())]
        return pa.array(lengths)

    return compare_batch(text, other)


def _without(text: Column, repeats: Column) -> Column:
    """The text without its repeated passages."""

    @F.arrow_udf("string")
    def cut_batch(texts: pa.Array, found: pa.Array) -> pa.Array:
        return pa.array([t if r is None or t is None else remove_passages(t, [(x["begin"], x["end"]) for x in r])
                         for t, r in zip(_encoded(texts), found.to_pylist())], pa.binary()).cast(pa.string())

    return cut_batch(text, repeats)


def remove_passages(text: bytes, repeats: list[tuple[int, int]]) -> bytes:
    """Join neighbouring repeats and take the long ones out of the text."""
    passages: list[list[int]] = []
    for begin, end in sorted(set(repeats)):
        if passages and not text[passages[-1][1]:begin].strip():
            passages[-1][1] = max(end, passages[-1][1])
        else:
            passages.append([begin, end])
    kept, at = [], 0
    for begin, end in passages:
        passage = text[begin:end]
        if len(passage.split()) >= LEAST_WORDS and len(_LINE_ENDS.split(passage.strip())) >= LEAST_LINES:
            kept.append(text[at:begin])
            at = end
    return b"".join([*kept, text[at:]])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with ``text`` freed of passages that an earlier document, or
    an earlier place of the same one, holds as well.  All rows and other
    columns stay."""
    row = F.xxhash64("doc_id", "text").alias("row")
    texts = docs.filter("doc_id is not null and text is not null").select(row, F.col("doc_id").cast("bigint"), "text")
    with ExitStack() as later:
        with staged(texts.mapInArrow(_list_chunks(seen_twice(texts)), _CHUNKS), "chunks") as listed:
            # Written first, so that a join on a very common chunk can be split.
            firsts = materialize(
                listed.groupBy("chunk").agg(F.min(F.struct("doc_id", "row", "begin")).alias("first"), F.count("*").alias("times"))
                .filter("times > 1").select("chunk", "times", F.col("first.row").alias("first_row"),
                                            F.col("first.begin").alias("first_begin")))
            is_first = (F.col("row") == F.col("first_row")) & (F.col("begin") == F.col("first_begin"))
            chunk = F.struct("begin", "end", "low", "high", "chunk", "times", is_first.alias("is_first"))
            found = listed.drop("doc_id").join(firsts, "chunk").groupBy("row").agg(F.collect_list(chunk).alias("found"))
            # A merge join, as it leaves equal rows next to one another.
            parts = texts.join(found.hint("merge"), "row").select("row", "text", "found").mapInArrow(_list_parts, _PARTS)
            repeated = later.enter_context(staged(parts, "repeated-chunks"))
        # The first copy of a very common chunk goes to several tasks, each with a share of the others.
        shares = F.floor(F.col("times") / COMPARED_ROWS)
        kept = (repeated.filter("is_first")
                .select("chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), shares)).alias("share"),
                        *(F.col(c).alias(f"first_{c}") for c in ("part", "before", "after"))))
        others = (repeated.filter("not is_first").withColumn("share", F.pmod(F.xxhash64("row", "begin"), shares + 1))
                  .drop("times", "is_first"))
        spans = materialize(
            others.join(kept, ["chunk", "share"]).filter("part = first_part")
            .select("row", (F.col("begin") - _shared("before", "first_before")).alias("begin"),
                    (F.col("end") + _shared("after", "first_after")).alias("end"))
            .groupBy("row").agg(F.collect_list(F.struct("begin", "end")).alias("repeats")))
    given = docs.select(row, F.struct("*").alias("given")).join(spans, "row", "left")
    return given.select(*((_without(F.col("given.text"), F.col("repeats")) if c == "text" else F.col("given")[c]).alias(c)
                          for c in docs.columns))
