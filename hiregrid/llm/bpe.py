"""Byte-level BPE encoding and decoding.

``encode`` turns a text column into packed token ids.  Every character gets a
symbol from a table of character classes; a small automaton over these symbols
tells where the pieces of the split pattern begin.  Each symbol is a function
from state to state, and composing functions is associative, so the states of
a whole buffer come from a blocked prefix scan over a composition table, with
no regular expression and no loop over characters.  Pieces are then merged by
rank, with a cache of pieces already merged.

The pieces are those of the pattern
``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``.

A null text is encoded as an empty one.  Token ids and their end offsets in
the UTF-8 text are packed as little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import base64
import functools
import heapq
import itertools
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Ranks = dict[bytes, int]

# What a task holds at once: characters, pieces whose tokens it remembers (some
# 250 bytes each), and rows of its input and output.
BUFFER_CHARS = 1 << 18
CACHED_PIECES = 1 << 17
BATCH_ROWS = 1000
SCAN_WIDTH = 256
SHORT_PIECE = 200

# Symbols of the automaton.  A space right before a visible character joins
# the piece that follows; an apostrophe before s, t, m, d (short) or re, ve,
# ll (long) may begin a contraction.
BREAK, LETTER, NUMBER, OTHER, SHORT, LONG, JOINING, BLANK, LAST_BLANK = range(9)
END_OF_TEXT = 0x110000
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
               0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

# States: what the piece that holds the last character is.
START, IN_LETTERS, IN_NUMBERS, IN_OTHERS, AFTER_JOINING, IN_BLANKS, CLOSED, ONE_MORE, TWO_MORE = range(9)


def _step(state: int, symbol: int) -> tuple[int, bool]:
    """The state after a symbol, and whether a new piece begins at it."""
    if symbol == BREAK:
        return START, True
    if symbol == LETTER:
        if state == TWO_MORE:
            return ONE_MORE, False
        if state == ONE_MORE:
            return CLOSED, False
        return IN_LETTERS, state not in (IN_LETTERS, AFTER_JOINING)
    if symbol == NUMBER:
        return IN_NUMBERS, state not in (IN_NUMBERS, AFTER_JOINING)
    if symbol in (OTHER, SHORT, LONG):
        if state in (IN_OTHERS, AFTER_JOINING):
            return IN_OTHERS, False
        return {OTHER: IN_OTHERS, SHORT: ONE_MORE, LONG: TWO_MORE}[symbol], True
    if symbol == BLANK:
        return IN_BLANKS, state != IN_BLANKS
    return (AFTER_JOINING if symbol == JOINING else CLOSED), True


@functools.cache
def _machine() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The composition table of all functions that sequences of symbols make
    (the first nine are the symbols' own), the state each function leads to
    from the start, and whether a piece begins by state and symbol."""
    functions = [tuple(_step(s, x)[0] for s in range(9)) for x in range(9)]
    # Symbols with equal functions keep their own number, so that numbers of
    # symbols can be used as numbers of functions.
    known = {f: i for i, f in reversed(list(enumerate(functions)))}
    for f in functions:
        for g in functions[:9]:
            h = tuple(g[s] for s in f)
            if h not in known:
                known[h] = len(functions)
                functions.append(h)
    composed = np.array([[known.get(tuple(g[s] for s in f), -1) for g in functions] for f in functions])
    assert composed.min() >= 0
    begins = np.array([[_step(s, x)[1] for x in range(9)] for s in range(9)])
    return composed.astype(np.uint8), np.array([f[START] for f in functions], dtype=np.uint8), begins


@functools.cache
def _classes() -> np.ndarray:
    """The symbol of every code point, contractions and lookahead aside."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(END_OF_TEXT)),
                        dtype=np.uint8, count=END_OF_TEXT)
    table[WHITE_SPACE] = BLANK
    return np.r_[table, np.uint8(BREAK)]


def _scan(functions: np.ndarray, composed: np.ndarray) -> np.ndarray:
    """Prefix compositions: entry i is functions 0 to i, applied in order."""
    n = len(functions)
    if n <= SCAN_WIDTH:
        return np.fromiter(itertools.accumulate(functions.tolist(), lambda f, g: composed[f, g]),
                           dtype=np.uint8, count=n)
    rows = -(-n // SCAN_WIDTH)
    grid = np.zeros(rows * SCAN_WIDTH, dtype=np.uint8)
    grid[:n] = functions
    grid = np.ascontiguousarray(grid.reshape(rows, SCAN_WIDTH).T)
    for k in range(1, SCAN_WIDTH):
        grid[k] = composed[grid[k - 1], grid[k]]
    before = _scan(grid[-1], composed)[:-1]
    grid[:, 1:] = composed[before, grid[:, 1:]]
    return grid.T.reshape(-1)[:n]


def piece_starts(chars: np.ndarray) -> np.ndarray:
    """Whether a piece begins at each code point; texts end with END_OF_TEXT."""
    composed, reached, begins = _machine()
    symbols = _classes()[chars]
    after = np.r_[symbols[1:], np.uint8(BREAK)]
    last = (symbols == BLANK) & (after != BLANK) & (after != BREAK)
    symbols[last] = np.where(chars[last] == 0x20, JOINING, LAST_BLANK)
    marks = np.flatnonzero(chars == ord("'"))
    if len(marks):
        padded = np.r_[chars, np.uint32(END_OF_TEXT), np.uint32(END_OF_TEXT)]
        one, two = padded[marks + 1], padded[marks + 2]
        letter = {c: one == ord(c) for c in "stmdrvl"}
        symbols[marks[letter["s"] | letter["t"] | letter["m"] | letter["d"]]] = SHORT
        symbols[marks[(letter["r"] | letter["v"]) & (two == ord("e")) | letter["l"] & (two == ord("l"))]] = LONG
    states = reached[_scan(symbols, composed)]
    return begins[np.r_[np.uint8(START), states[:-1]], symbols]


def merge_piece(piece: bytes, ranks: Ranks) -> list[int]:
    """Token ids of one piece: the adjacent pair of lowest rank, leftmost
    first, is merged until no pair has a rank."""
    if piece in ranks:
        return [ranks[piece]]
    return (_merge_short if len(piece) <= SHORT_PIECE else _merge_long)(piece, ranks)


def _merge_short(piece: bytes, ranks: Ranks) -> list[int]:
    """Keeps the pairs' ranks in a list and takes its least entry each time."""
    get, none = ranks.get, 1 << 32
    cuts = list(range(len(piece) + 1))
    pairs = [get(piece[i:i + 2], none) for i in cuts[:-2]]
    while pairs and (least := min(pairs)) < none:
        i = pairs.index(least)
        del cuts[i + 1], pairs[i]
        if i < len(pairs):
            pairs[i] = get(piece[cuts[i]:cuts[i + 2]], none)
        if i:
            pairs[i - 1] = get(piece[cuts[i - 1]:cuts[i + 1]], none)
    return [ranks[piece[a:b]] for a, b in itertools.pairwise(cuts)]


def _merge_long(piece: bytes, ranks: Ranks) -> list[int]:
    """Keeps the pairs in a heap, for time in proportion to length."""
    n = len(piece)
    after, before, ends = list(range(1, n + 1)), list(range(-1, n - 1)), list(range(1, n + 1))
    heap = [(r, i, i + 2) for i in range(n - 1) if (r := ranks.get(piece[i:i + 2])) is not None]
    heapq.heapify(heap)
    while heap:
        _, i, end = heapq.heappop(heap)
        j = after[i]
        if ends[i] < 0 or j >= n or ends[j] != end:
            continue  # one of the two parts has been merged meanwhile
        ends[i], ends[j] = end, -1
        after[i] = k = after[j]
        if k < n:
            before[k] = i
            if (r := ranks.get(piece[i:ends[k]])) is not None:
                heapq.heappush(heap, (r, i, ends[k]))
        if (h := before[i]) >= 0 and (r := ranks.get(piece[h:end])) is not None:
            heapq.heappush(heap, (r, h, end))
    return [ranks[piece[i:e]] for i, e in enumerate(ends) if e > 0]


class Encoder:
    """Encodes texts by a table of ranks; keeps the tokens of pieces it has seen."""

    def __init__(self, ranks: Ranks):
        self.ranks = ranks
        self._clear()

    def _clear(self) -> None:
        self.slots: dict[bytes, int] = {}
        self.tokens: list[list[int]] = []

    def _slot(self, piece: bytes) -> int:
        self.tokens.append(merge_piece(piece, self.ranks))
        self.slots[piece] = slot = len(self.tokens) - 1
        return slot

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The token ids of each text."""
        if len(self.slots) > CACHED_PIECES:
            self._clear()
        stop = np.array([END_OF_TEXT], dtype=np.uint32)
        chars = np.concatenate([x for t in texts for x in (np.frombuffer(t.encode("utf-32-le"), np.uint32), stop)])
        starts = np.flatnonzero(piece_starts(chars))
        # The end mark takes one byte in the joined text.
        size = 1 + (chars >= 0x80) + (chars >= 0x800) + ((chars >= 0x10000) & (chars < END_OF_TEXT))
        size[chars == END_OF_TEXT] = 1
        at = np.r_[0, np.cumsum(size)]
        data = "\0".join([*texts, ""]).encode()
        ends_of_text = np.flatnonzero(chars[starts] == END_OF_TEXT)
        bounds = at[np.r_[starts, len(chars)]].tolist()
        get, slot = self.slots.get, self._slot
        found = [s if (s := get(p := data[a:b])) is not None else slot(p)
                 for a, b in itertools.pairwise(bounds)]
        tokens, begin = self.tokens, 0
        for end in ends_of_text.tolist():
            yield np.fromiter(itertools.chain.from_iterable([tokens[s] for s in found[begin:end]]), dtype="<u4")
            begin = end + 1


def load_ranks(path: str) -> Ranks:
    """Ranks from a file with a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _groups(texts: list[str]) -> Iterator[list[str]]:
    """Consecutive texts of about a buffer together; a longer text comes alone."""
    group: list[str] = []
    size = 0
    for text in texts:
        if group and size + len(text) > BUFFER_CHARS:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


def _slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The batches in parts, so that few rows' tokens are held at once."""
    for batch in batches:
        yield from (batch.slice(begin, BATCH_ROWS) for begin in range(0, len(batch), BATCH_ROWS))


def encoded(text: Column, ranks: Ranks) -> Column:
    """A struct of ``ids`` and ``ends``: the packed token ids of a text and
    the end of each token in its UTF-8 bytes."""

    @F.arrow_udf("struct<ids: binary, ends: binary>")
    def encode_batch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(ranks)
        sizes = np.zeros(max(ranks.values()) + 1, dtype=np.uint32)
        for token, rank in ranks.items():
            sizes[rank] = len(token)
        for rows in _slices(batches):
            ids, ends = [], []
            for group in _groups([t or "" for t in rows.to_pylist()]):
                for tokens in encoder.encode(group):
                    ids.append(tokens.tobytes())
                    ends.append(np.cumsum(sizes[tokens], dtype="<u4").tobytes())
            yield pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(ends, pa.binary())], ["ids", "ends"])

    return encode_batch(text)


def decoded(ids: Column, ends: Column, ranks: Ranks) -> Column:
    """The UTF-8 bytes that packed token ids stand for, each token placed by
    its end offset; null ids give null."""

    @F.arrow_udf("binary")
    def decode_batch(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        tokens = sorted(ranks, key=ranks.get)
        known = np.array(sorted(ranks.values()))
        blob = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        begins = np.zeros(known[-1] + 1, dtype=np.int64)
        sizes = np.zeros(known[-1] + 1, dtype=np.int64)
        sizes[known] = [len(t) for t in tokens]
        begins[known] = np.r_[0, np.cumsum(sizes[known])[:-1]]
        for packed, offsets in batches:
            texts = []
            for ids_, ends_ in zip(packed.to_pylist(), offsets.to_pylist()):
                if ids_ is None:
                    texts.append(None)
                    continue
                x, e = np.frombuffer(ids_, "<u4"), np.frombuffer(ends_, "<u4").astype(np.int64)
                n = sizes[x]
                source = np.repeat(begins[x] - (e - n), n) + np.arange(e[-1] if len(e) else 0)
                texts.append(blob[source].tobytes())
            yield pa.array(texts, pa.binary())

    return decode_batch(ids, ends)


def encode(docs: DataFrame, ranks: Ranks, text: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` and ``token_ends``; columns of these names
    are replaced, all others and all rows stay."""
    return (docs.withColumn("_encoded", encoded(F.col(text), ranks))
            .withColumns({"token_ids": F.col("_encoded.ids"), "token_ends": F.col("_encoded.ends")})
            .drop("_encoded"))


def decode(docs: DataFrame, ranks: Ranks) -> DataFrame:
    """``docs`` with ``decoded``: the bytes of the text behind the token columns."""
    return docs.withColumn("decoded", decoded(F.col("token_ids"), F.col("token_ends"), ranks))
