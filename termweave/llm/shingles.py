"""Sets of word shingles, as sorted 64-bit hashes.

A text's set holds its distinct runs of ``SIZE`` words. A text with fewer words has one shingle,
the whole sequence; a text without words has the empty set. Two different shingles share a hash
with a chance of about 1 in 2**64.
"""

from __future__ import annotations

import numpy as np

from termweave.llm.flat_text import U64, Words, mixed

SIZE = 5
_FACTORS = mixed(np.arange(101, 101 + SIZE, dtype=U64)) | U64(1)


def shingle_sets(hashes: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, rows): each row's distinct shingle hashes in ascending order, row after row."""
    counts = np.diff(words.rows)
    sizes = np.where(counts >= SIZE, counts - SIZE + 1, np.minimum(counts, 1))
    rows = np.concatenate(([0], np.cumsum(sizes)))
    number = np.repeat(np.arange(len(counts)), sizes)
    first = np.arange(rows[-1]) - rows[number] + words.rows[number]
    left = words.rows[number + 1] - first
    summed = np.zeros(len(first), U64)
    for k in range(SIZE):
        if len(hashes):
            value = hashes[np.minimum(first + k, len(hashes) - 1)] * _FACTORS[k]
            summed += value if k == 0 else np.where(left > k, value, U64(0))
    summed = mixed(summed)
    out, kept = [], np.zeros(len(counts) + 1, np.int64)
    for i in range(len(counts)):
        own = summed[rows[i]:rows[i + 1]]
        own.sort()
        if len(own) > 1:
            own = own[np.concatenate(([True], own[1:] != own[:-1]))]
        out.append(own)
        kept[i + 1] = kept[i] + len(own)
    return (np.concatenate(out) if out else np.zeros(0, U64)), kept
