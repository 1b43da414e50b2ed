"""Find texts that hold a benchmark item, also one with edits.

Edit distance is hard to look up; Hamming distance is not. A CGK embedding (Chakraborty,
Goldenberg, Koucky, 2016) walks through a text and repeats each character a random number of times,
by a random function that all texts share, so that a few edits change few places of the result.
Sampled places of it make a key: repeated samples of several walks make similar texts share a key.

Windows begin at pairs of characters that a random table picks, about every third one, in items and texts alike. Each window
is embedded by every walk and gives a key per walk. Where two separate windows share keys with an item's and agree on where it would begin,
the edit distance of the whole item to the text around decides, exactly. It may be at most ``EDITS`` of the item's length.
Letter case A-Z and the kind of white space don't count.

Windows are short, so that some of an item's have few edits even where every fifth character of it has changed; the item's many
windows make up for each one's small chance. Items below ``SHORT`` bytes have too few windows and are found only word for word.
Those with fewer than ``MIN_WORDS`` words are left out: ordinary prose holds such runs. Null and empty texts hold nothing, and
repeated rows give repeated results. Items go to the tasks in blocks of ``ITEM_BLOCK``, and each block is held against
all texts, which are read whole. Columns other than those named are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.llm.flat_text import U64, find_words, hash_words, mixed, text_slices

SHORT = 64
MIN_WORDS = 5
EDITS = 0.2
WALKS = 4                  # one key each
STEPS = 32                 # of a walk: about 16 characters, at most 32
PLACES = 15                # of a walk's steps, in its key
DRIFT = 16                 # bytes by which two windows may disagree on an item's beginning
APART = 24                 # bytes between two windows that count as two: common phrases give several close together
ITEM_BLOCK = 5000
WINDOWS_AT_ONCE = 16384    # few enough for a processor's cache
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[9:14] = 32
_RANDOM = np.random.default_rng(20160619)
_MOVES = _RANDOM.integers(0, 2, (WALKS, STEPS, 256)).astype(np.int64)
_SAMPLED = [set(_RANDOM.choice(STEPS, PLACES, replace=False).tolist()) for _ in range(WALKS)]
_BEGINS = _RANDOM.random(1 << 16) < 1 / 3


def window_starts(text: np.ndarray) -> np.ndarray:
    """Where windows begin in a plain text."""
    return np.flatnonzero(_BEGINS[text[:-1].astype(np.uint16) << 8 | text[1:]])


def window_keys(text: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Keys of the windows of a plain text that begin at ``starts``: one row per window, a column per walk."""
    padded, out = np.concatenate((text, np.zeros(STEPS + 1, np.uint8))), np.empty((len(starts), WALKS), U64)
    for first in range(0, len(starts), WINDOWS_AT_ONCE):
        part = starts[first:first + WINDOWS_AT_ONCE]
        for w in range(WALKS):
            at, key = part.copy(), np.full(len(part), w + 1, U64)
            for step in range(STEPS):
                letters = padded.take(at, mode="wrap")      # never out of range; this mode is the fastest
                if step in _SAMPLED[w]:
                    key *= U64(257)
                    key += letters
                at += _MOVES[w, step].take(letters, mode="wrap")
            out[first:first + len(part), w] = mixed(key)
    return out


def _sequences(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each ``size`` words in a row."""
    total = np.zeros(max(0, len(hashes) - size + 1), U64)
    for k in range(size):
        total = mixed(total + hashes[k:k + len(total)])
    return total


def edits_within(item: bytes, text: bytes) -> int:
    """The least edit distance of ``item`` to any part of ``text`` (Myers' bit vectors, 1999)."""
    masks: dict[int, int] = {}
    for i, c in enumerate(item):
        masks[c] = masks.get(c, 0) | 1 << i
    full, top = (1 << len(item)) - 1, 1 << len(item) - 1
    up, down, score = full, 0, len(item)
    least = score
    for c in text:
        same = masks.get(c, 0)
        x = ((same & up) + up ^ up) | same | down
        rise, fall = down | ~(x | up) & full, up & x
        score += bool(rise & top) - bool(fall & top)
        rise, fall = rise << 1 & full, fall << 1 & full
        up, down = fall | ~(same | down | rise) & full, rise & (same | down)
        least = min(least, score)
    return least


class Items:
    """A block of benchmark items: the keys of their windows, or for short ones the hash of all words."""

    def __init__(self, items: list[tuple[int, str]]):
        self.ids, self.texts, keys, owners = [], [], [np.zeros(0, U64)], [np.zeros((0, 2), np.int64)]
        self.short: dict[int, dict[int, list[int]]] = {}       # number of words, hash, items
        for item, text in items:
            plain = b" ".join(_PLAIN[np.frombuffer((text or "").encode(), np.uint8)].tobytes().split())
            flat, number = np.frombuffer(plain, np.uint8), len(self.ids)
            words = find_words(flat, np.array([0, len(flat)]))
            size = len(words.starts)
            if size < MIN_WORDS:
                continue
            if len(flat) < SHORT:
                whole = int(_sequences(hash_words(flat, words), size)[0])
                self.short.setdefault(size, {}).setdefault(whole, []).append(number)
            else:
                starts = window_starts(flat)
                keys.append(window_keys(flat, starts).ravel())
                owners.append(np.stack([np.full(len(starts), number), starts], axis=1).repeat(WALKS, axis=0))
            self.ids.append(item)
            self.texts.append(plain)
        every = np.concatenate(keys)
        order = np.argsort(every, kind="stable")
        self.keys, self.owners = every[order], np.concatenate(owners)[order]
        self.marked = np.zeros(1 << 24, bool)
        self.marked[every & U64((1 << 24) - 1)] = True

    def candidates(self, text: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(row, item, where the item would begin) wherever two windows point to an item."""
        plain = _PLAIN[text]
        starts = window_starts(plain)
        keys = window_keys(plain, starts).ravel()
        seen = np.flatnonzero(self.marked[keys & U64((1 << 24) - 1)])
        low, high = np.searchsorted(self.keys, keys[seen]), np.searchsorted(self.keys, keys[seen], side="right")
        counts = high - low
        which = np.repeat(low - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
        at = starts[np.repeat(seen, counts) // WALKS]
        item, begin = self.owners[which, 0], at - self.owners[which, 1]
        row = np.searchsorted(offsets, at, side="right") - 1
        hits = np.unique(np.stack([row, item, begin, at], axis=1), axis=0)
        # Sorted, so windows that agree on the beginning stand close together.
        agree = np.zeros(len(hits), bool)
        for ahead in (1, 2, 4, 8, 16):
            gap = hits[ahead:] - hits[:-ahead]
            agree[:len(gap)] |= (gap[:, 0] == 0) & (gap[:, 1] == 0) & (gap[:, 2] <= DRIFT) & (np.abs(gap[:, 3]) >= APART)
        found = hits[agree][:, :3]
        found[:, 2] //= DRIFT
        found = np.unique(found, axis=0)
        found[:, 2] *= DRIFT
        yield from found.tolist()

    def word_for_word(self, text: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int]]:
        """(row, item) of short items that a text holds as they are."""
        if not self.short:
            return
        words = find_words(text, offsets)
        hashes, rows = hash_words(text, words), words.row_numbers()
        for size, items in self.short.items():
            sequences = _sequences(hashes, size)
            at = np.flatnonzero(np.isin(sequences, np.array(list(items), U64)))
            for i in at[rows[at] == rows[at + size - 1]].tolist():
                yield from ((int(rows[i]), item) for item in items[int(sequences[i])])


def _held_items(items: Items):
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, text, offsets in text_slices(batch.column(1)):
                least: dict[tuple[int, int], int] = {found: 0 for found in items.word_for_word(text, offsets)}
                for row, item, begin in items.candidates(text, offsets):
                    whole = items.texts[item]
                    slack = DRIFT + int(EDITS * len(whole))
                    if least.get((row, item), len(whole)) > 0:
                        near = text[max(offsets[row], begin - slack):min(offsets[row + 1], begin + len(whole) + slack + DRIFT)]
                        edits = edits_within(whole, b" ".join(_PLAIN[near].tobytes().split()))
                        if edits <= EDITS * len(whole):
                            least[row, item] = min(edits, least.get((row, item), edits))
                ids = batch.column(0).take(pa.array([first + row for row, _ in least], pa.int64()))
                yield pa.RecordBatch.from_arrays([ids, pa.array([items.ids[i] for _, i in least], pa.int64()), pa.array(least.values(), pa.int64())], ["id", "item_id", "edits"])

    return found


def find_benchmark_items(docs: DataFrame, items: DataFrame, id_col: str, text_col: str, item_id_col: str, item_text_col: str) -> DataFrame:
    """``(id, item_id, edits)``: every text and benchmark item it holds, with the least edit distance."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    items = items.select(F.col(item_id_col).cast("long").alias("i"), F.col(item_text_col).alias("t"))
    kind, blocks = texts.schema["id"].dataType.simpleString(), max(1, -(-items.count() // ITEM_BLOCK))
    found = None
    for block in range(blocks):
        held = Items([tuple(r) for r in items.where(F.pmod(F.xxhash64("t"), F.lit(blocks)) == block).collect()])
        part = texts.mapInArrow(_held_items(held), f"id {kind}, item_id long, edits long")
        found = part if found is None else found.unionAll(part)
    return found.withColumnRenamed("id", id_col)
