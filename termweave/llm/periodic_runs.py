"""Find runs of periodically repeated words in texts, and collapse each to its first period.

A run is a longest stretch of consecutive words in which words one period apart are identical. Its period is the smallest
possible, and it is at least ``REPEATS`` periods and ``SHORTEST`` words long. Words are
``[^\\x20\\x09-\\x0D]+``, upper and lower case apart, numbered from 0.

The search seeds and extends diagonals, for one band of periods after another:

* A run with a period of the band repeats at least so many words one period later. Stretches of that guaranteed length
  (k-grams) are indexed by their hashes.
* Each k-gram is paired with its next occurrence in the text. Bands are so narrow that a k-gram spans nearly two periods,
  so that within a run the next occurrence is one period away, never less: no other pairs are needed, and a text of one
  repeated word gives no more pairs than words.
* A pair whose distance (lag) is in the band is extended word by word to the end of the match. For each lag, what the last extension
  covered is remembered, and pairs within it are skipped.

All texts of a slice are searched together on flat arrays. Words are compared by 64-bit hashes. A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.llm.flat_text import U64, find_words, hash_words, mixed, text_slices

REPEATS = 4
SHORTEST = 6
_BASE = U64(0x9E3779B97F4A7C15)
RUNS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def period_bands(longest: int) -> Iterator[tuple[int, int, int]]:
    """(smallest period, greatest period, k) up to the greatest period of a text with ``longest`` words."""
    smallest = 1
    while max(SHORTEST, REPEATS * smallest) <= longest:
        k = max(SHORTEST, REPEATS * smallest) - smallest       # words that such a run repeats one period later
        greatest = max(smallest, (k + 2) // 2)                 # two periods less 2 words fit in k
        yield smallest, greatest, k
        smallest = greatest + 1


def _window_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """A hash of the ``k`` words from each word on; doubling keeps it at a few passes for any ``k``."""
    total, size, place, power = None, 1, 0, words
    while True:
        if k & size:
            part = power[place:]
            if total is None:
                total = part
            else:
                total = total[:len(part)] * _BASE ** U64(size) + part[:len(total)]
            place += size
        size *= 2
        if size > k:
            return total[:max(0, len(words) - k + 1)]
        half = size // 2
        power = power[:len(power) - half] * _BASE ** U64(half) + power[half:]


def _match_length(words: np.ndarray, start: int, lag: int, end: int) -> int:
    """How many words from ``start`` on equal those ``lag`` later, up to the text's end."""
    length, step = 0, 64
    while start + length + lag < end:
        upto = min(start + length + step, end - lag)
        differ = np.flatnonzero(words[start + length:upto] != words[start + length + lag:upto + lag])
        if len(differ):
            return length + int(differ[0])
        length, step = upto - start, step * 4
    return length


def find_runs(words: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """(start, length, period) rows of all runs, by start and period, from word hashes and each text's first word's number."""
    sizes, runs = np.diff(texts), []
    owner = np.repeat(np.arange(len(sizes)), sizes)
    repeated = None
    for smallest, greatest, k in period_bands(int(sizes.max(initial=0))):
        # A run repeats at least k words, thus k - first_k + 1 k-grams of the first band.
        open_texts = sizes >= smallest + k
        if repeated is not None:
            open_texts &= repeated >= k - first_k + 1
        if not open_texts.any():
            continue
        at = np.flatnonzero(np.repeat(open_texts, sizes))
        at = at[at + k <= texts[owner[at] + 1]]
        grams = mixed(_window_hashes(words, k))[at] if len(at) else np.zeros(0, U64)
        order = np.argsort(grams, kind="stable")
        here, there = order[:-1], order[1:]
        same = (grams[here] == grams[there]) & (owner[at[here]] == owner[at[there]])
        here, there = at[here[same]], at[there[same]]
        if repeated is None:
            repeated, first_k = np.bincount(owner[here], minlength=len(sizes)), k
        lags = there - here
        seeds = (lags >= smallest) & (lags <= greatest)
        here, lags = here[seeds], lags[seeds]
        order = np.lexsort((here, lags))
        here, lags = here[order], lags[order]
        i = 0
        while i < len(here):
            start, lag = int(here[i]), int(lags[i])
            length = _match_length(words, start, lag, int(texts[owner[start] + 1]))
            if length + lag >= max(SHORTEST, REPEATS * lag):
                runs.append((start, length + lag, lag))
            covered = start + max(length, 1)
            of_lag = np.searchsorted(lags, lag, side="right")
            i += int(np.searchsorted(here[i:of_lag], covered))
    runs = np.array(runs, np.int64).reshape(-1, 3)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _kept_words(runs: np.ndarray, n: int) -> np.ndarray:
    """Whether each of ``n`` words lies outside every run, apart from the run's first period."""
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(edges)[:n] == 0


def _collapsed(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, rows: np.ndarray) -> pa.Array:
    """The given words of each row joined by one space."""
    sizes = ends - starts + 1
    offsets = np.concatenate(([0], np.cumsum(sizes)))
    joined = np.full(offsets[-1], 32, np.uint8)
    take = np.arange(offsets[-1]) - np.repeat(offsets[:-1] - starts, sizes)
    letters = np.ones(len(joined), bool)
    letters[offsets[1:] - 1] = False
    joined[letters] = data[take[letters]]
    begin, end = offsets[rows[:-1]], offsets[rows[1:]] - (np.diff(rows) > 0)
    return pa.array([joined[a:b].tobytes() for a, b in zip(begin.tolist(), end.tolist())], pa.binary()).cast(pa.string())


def collapse_runs(docs: DataFrame, text_col: str, keep: list[str]) -> DataFrame:
    """The ``keep`` columns of every row, its ``runs`` and its text without their repetitions, ``collapsed``.

    ``runs`` is an array of structs (start, length, period), ordered by start, then period. Rows are handled one by one, so that
    repeated rows give repeated results. ``keep`` may not hold the names ``runs`` and ``collapsed``.
    """
    schema = ", ".join([f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep])
    schema += (", " if keep else "") + "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(batch.num_columns - 1)):
                words = find_words(data, offsets)
                runs = find_runs(hash_words(data, words, any_case=False), words.rows)
                kept = _kept_words(runs, len(words.starts))
                text = np.searchsorted(words.rows, runs[:, 0], side="right") - 1
                values = pa.StructArray.from_arrays([pa.array(runs[:, 0] - words.rows[text]), pa.array(runs[:, 1]), pa.array(runs[:, 2])], ["start", "length", "period"])
                lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(offsets))), pa.int32()), values)
                collapsed = _collapsed(data, words.starts[kept], words.ends[kept], np.concatenate(([0], np.cumsum(kept)))[words.rows])
                others = [batch.column(i).slice(first, len(offsets) - 1) for i in range(len(keep))]
                yield pa.RecordBatch.from_arrays([*others, lists.cast(RUNS_TYPE), collapsed], [*keep, "runs", "collapsed"])

    return docs.select(*[f"`{c}`" for c in keep], f"`{text_col}`").mapInArrow(run, schema)


def summarize_runs(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Each row's number of runs, its strongest run and digests of all runs and of the collapsed text.

    The strongest run has the most periods (``exponent_milli`` thousandths); ties go to the first start, then the
    smallest period. ``runs_sha256`` digests a line ``start,length,period`` for every run.
    """
    best = F.array_max(F.transform("runs", lambda r: F.struct((r.length / r.period).alias("periods"), (-r.start).alias("start"),
                                                              (-r.period).alias("period"), r.length.alias("length"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return collapse_runs(docs, text_col, [id_col]).withColumn("best", best).select(
        id_col, F.size("runs").cast("long").alias("n_runs"), (-F.col("best.start")).alias("start"), F.col("best.length").alias("length"),
        (-F.col("best.period")).alias("period"), F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
