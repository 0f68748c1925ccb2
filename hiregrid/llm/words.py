"""Words of many texts at once, as numpy arrays.

A word is a run of characters other than the space and the control characters
tab to carriage return.  Texts are laid end to end in one byte buffer; word
boundaries, word hashes and hashes of word windows are then found with a few
array operations instead of a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

BUFFER_BYTES = 1 << 21
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_WINDOW = np.uint64(0xD6E8FEB86659FD93)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _MULTIPLIER)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse, 0 to n - 1."""
    if n > BUFFER_BYTES + 1:
        return tuple(np.cumprod(np.r_[np.uint64(1), np.full(n - 1, m)]) for m in (_MULTIPLIER, _INVERSE))
    if not _powers:
        _powers["up"], _powers["down"] = (np.cumprod(np.r_[np.uint64(1), np.full(BUFFER_BYTES, m)])
                                          for m in (_MULTIPLIER, _INVERSE))
    return _powers["up"][:n], _powers["down"][:n]


@dataclass
class Words:
    """The words of consecutive texts: byte ranges in ``data``, a hash each,
    and ``first``: the index of each text's first word, with the total last."""

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of ``size`` consecutive words beginning at each word, and
        whether the window lies within one text."""
        n = len(self.hashes)
        whole = np.zeros(n, dtype=bool)
        value = np.zeros(n, dtype=np.uint64)
        if n >= size:
            value[:n - size + 1] = window_hashes(self.hashes, size)
            left = np.repeat(self.first[1:], np.diff(self.first)) - np.arange(n)
            whole = left >= size
        return value, whole


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive values (there must be that many)."""
    n = len(hashes) - size + 1
    value = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        value = value * _WINDOW + hashes[k:k + n]
    return mix(value)


def split_words(texts: Sequence[bytes]) -> Words:
    """Words of the given UTF-8 texts."""
    data = np.frombuffer(b"\n".join([*texts, b""]), dtype=np.uint8)
    lengths = np.fromiter((len(t) + 1 for t in texts), dtype=np.int64, count=len(texts))
    text_starts = np.r_[0, np.cumsum(lengths)]
    edges = np.flatnonzero(np.diff(np.r_[True, _SPACE[data]].view(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    up, down = _power_tables(len(data) + 1)
    total = np.r_[np.uint64(0), np.cumsum(_BYTE_VALUES[data] * up[:-1])]
    hashes = mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))
    return Words(data, text_starts, starts, ends, hashes, np.searchsorted(starts, text_starts))


def in_buffers(texts: Sequence[bytes]) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts that fit a buffer; a longer text comes alone."""
    begin, size = 0, 0
    for i, text in enumerate(texts):
        if i > begin and size + len(text) + 1 > BUFFER_BYTES:
            yield begin, i
            begin, size = i, 0
        size += len(text) + 1
    if begin < len(texts):
        yield begin, len(texts)


def sequence_hasher(values: np.ndarray):
    """A function that gives the hash of each of many ranges of the 64-bit
    ``values``.  Equal ranges have equal hashes, wherever they stand."""
    up, down = _power_tables(len(values) + 1)
    total = np.r_[np.uint64(0), np.cumsum(values * up[:-1])]
    return lambda starts, ends: mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def range_hasher(data: np.ndarray):
    """The same for ranges of bytes."""
    return sequence_hasher(_BYTE_VALUES[data])
