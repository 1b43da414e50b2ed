"""Words of many texts at once, as flat numpy arrays.

Functions that run inside Arrow tasks take the raw UTF-8 buffer of a text column and find all
words of all rows with a few vectorised passes, instead of splitting one string at a time. A word
is a run of anything but the ASCII white space ``[\\x20\\x09-\\x0D]``; A-Z count as a-z. White
space is ASCII, so bytes and characters give the same words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20      # text handled at once; bounds a task's memory, except for one longer row
PIECE_BYTES = 1 << 20      # text hashed at once

U64 = np.uint64
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_BASE = U64(0x9E3779B97F4A7C15)
_BASE_INVERSE = U64(pow(int(_BASE), -1, 1 << 64))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others (the SplitMix64 finaliser)."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


_BYTE_CODES = mixed(np.arange(1, 257, dtype=U64) * _BASE)


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row offsets) of consecutive rows with about ``limit`` bytes of text.

    Null texts count as empty. A row longer than the limit comes alone.
    """
    wide = column.cast(pa.large_binary())
    if len(wide) == 0:
        return
    _, places, data = wide.buffers()
    offsets = np.frombuffer(places, np.int64)[wide.offset:wide.offset + len(wide) + 1]
    flat = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(wide):
        end = int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1
        end = min(max(end, row + 1), len(wide))
        yield row, flat[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


@dataclass
class Words:
    """Words of consecutive rows: byte positions, and for each row its first word's number."""

    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray       # length rows + 1: the words of row i are rows[i]..rows[i + 1]

    def row_numbers(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.rows) - 1), np.diff(self.rows))


def find_words(text: np.ndarray, offsets: np.ndarray) -> Words:
    """All words of the rows whose bytes are ``text[offsets[i]:offsets[i + 1]]``."""
    n = len(text)
    inside = np.zeros(n + 2, dtype=bool)
    inside[1:n + 1] = ~_SPACE[text]
    edge = np.zeros(n + 1, dtype=bool)     # a row's first byte begins a word even after a letter
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:n + 1] & (~inside[:n] | edge[:n]))
    ends = np.flatnonzero(inside[1:n + 1] & (~inside[2:] | edge[1:])) + 1
    return Words(starts, ends, np.searchsorted(starts, offsets))


def hash_words(text: np.ndarray, words: Words, any_case: bool = True) -> np.ndarray:
    """A 64-bit hash of each word, the same wherever the word stands.

    Without ``any_case``, A-Z and a-z differ.

    Sums of byte codes times powers of an odd base are taken once over the text; a word's sum is
    the difference of two of them, shifted back to the word's start by the inverse power.
    """
    out = np.empty(len(words.starts), U64)
    codes = _BYTE_CODES[_LOWER] if any_case else _BYTE_CODES
    first = 0
    while first < len(out):
        at = words.starts[first]
        last = max(first + 1, int(np.searchsorted(words.ends, at + PIECE_BYTES, side="right")))
        size = int(words.ends[last - 1] - at)
        powers, inverses = _powers(size)
        sums = np.zeros(size + 1, U64)
        np.cumsum(codes[text[at:at + size]] * powers[:size], out=sums[1:])
        start, end = words.starts[first:last] - at, words.ends[first:last] - at
        out[first:last] = mixed((sums[end] - sums[start]) * inverses[start] + (end - start).astype(U64))
        first = last
    return out


_KNOWN: dict[str, tuple[np.ndarray, np.ndarray]] = {}


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse; those for one piece are kept."""
    if size > PIECE_BYTES:
        return _series(_BASE, size), _series(_BASE_INVERSE, size)
    if "piece" not in _KNOWN:
        _KNOWN["piece"] = _series(_BASE, PIECE_BYTES), _series(_BASE_INVERSE, PIECE_BYTES)
    return _KNOWN["piece"]


def _series(base: np.uint64, size: int) -> np.ndarray:
    steps = np.full(size, base, U64)
    steps[0] = 1
    return np.multiply.accumulate(steps)
