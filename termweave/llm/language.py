"""Tell the languages of texts, also of mixed ones.

Each language is a table of four-byte gram frequencies, learned from labelled texts: at most about
``TRAINING_TEXTS`` of each language, chosen by a hash of the text. A text is taken as a mixture: every
word comes from one of its languages, and expectation-maximisation estimates their shares from the
words' likelihoods. Languages are added in the order of their shares as long as the likelihood,
less a penalty for each, grows; the largest share in the chosen set names the text's language.

Texts are read whole. Null texts and those without a letter are ``und`` with score 0, and so are all
texts when nothing could be learned from.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweave.llm.flat_text import Words, find_words, text_slices

UNKNOWN = "und"
TRAINING_TEXTS = 4000
BINS = 1 << 16
ROUNDS = 8
_LETTERS = np.where(np.arange(256) < 128, 32, np.arange(256)).astype(np.uint8)
_LETTERS[97:123] = _LETTERS[65:91] = np.arange(97, 123)


def _grams(text: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, Words]:
    """A bin for the gram that ends at each byte, and the words: runs of letters.

    Other characters count as spaces, and so does what stands before a text.
    """
    plain = _LETTERS[text]
    gram = plain.astype(np.uint32)
    begins = np.minimum(offsets[:-1], max(len(text) - 1, 0))
    for back in (1, 2, 3):
        earlier = np.full(len(plain), 32, np.uint32)
        earlier[back:] = plain[:-back]
        for place in range(back):
            inside = offsets[:-1] + place < offsets[1:]
            earlier[begins[inside] + place] = 32
        gram |= earlier << np.uint32(8 * back)
    return (gram * np.uint32(2654435761)) >> np.uint32(16), find_words(plain, offsets)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = batch.column(0).to_pylist()
        for first, text, offsets in text_slices(batch.column(1)):
            grams, _ = _grams(text, offsets)
            for i in range(len(offsets) - 1):
                own = counts.setdefault(langs[first + i], np.zeros(BINS, np.int64))
                own += np.bincount(grams[offsets[i]:offsets[i + 1]], minlength=BINS)
    for lang, own in counts.items():
        bins = np.flatnonzero(own)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(bins), pa.string()), pa.array(bins), pa.array(own[bins])], ["lang", "bin", "n"])


def learn_languages(texts: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages, and a table of log likelihoods by gram and language, from columns ``text`` and ``lang``."""
    texts = texts.where("lang IS NOT NULL AND text IS NOT NULL")
    known = {r.lang: r.n for r in texts.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not known:
        return [], np.zeros((BINS, 0), np.float32)
    share = F.element_at(F.create_map(*[F.lit(x) for lang, n in known.items() for x in (lang, min(1.0, TRAINING_TEXTS / n))]), F.col("lang"))
    chosen = texts.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * (1 << 20)).select("lang", "text")
    counts = chosen.mapInArrow(_counted, "lang string, bin long, n long").groupBy("lang", "bin").agg(F.sum("n").alias("n")).toPandas()
    langs = sorted(counts["lang"].unique())
    table = np.full((BINS, len(langs)), 0.5)
    table[counts["bin"], [langs.index(x) for x in counts["lang"]]] += counts["n"]
    return langs, np.log(table / table.sum(axis=0)).astype(np.float32)


def _shares(likelihood: np.ndarray, rows: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the chosen languages in each text, and the mixture's log likelihood.

    ``likelihood`` has a row per word, ``rows`` each text's first word, ``chosen`` a flag per text and language.
    """
    counts = np.diff(rows)
    text = np.repeat(np.arange(len(counts)), counts)
    shares = chosen / chosen.sum(axis=1, keepdims=True)
    for _ in range(ROUNDS):
        part = likelihood * shares.astype(np.float32)[text]
        whole = part.sum(axis=1, keepdims=True) + 1e-30
        shares = np.add.reduceat(part / whole, rows[:-1], axis=0) / counts[:, None]
    return shares, np.add.reduceat(np.log((likelihood * shares.astype(np.float32)[text]).sum(axis=1) + 1e-30, dtype=np.float64), rows[:-1])


def mixtures(table: np.ndarray, text: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(language, score) of each text: the number of the largest share in the best set, -1 without words."""
    grams, words = _grams(text, offsets)
    best, score = np.full(len(offsets) - 1, -1), np.zeros(len(offsets) - 1)
    full = np.flatnonzero(np.diff(words.rows))
    if not len(full) or not table.shape[1]:
        return best, score
    rows = np.concatenate((words.rows[:-1][full], words.rows[-1:]))
    bounds = np.stack([words.starts, words.ends], axis=1).ravel()
    logs = np.add.reduceat(np.concatenate((table[grams], np.zeros((1, table.shape[1]), np.float32))), bounds, axis=0)[::2]
    likelihood = np.exp(np.maximum(logs - logs.max(axis=1, keepdims=True), -60))
    counts = np.diff(rows)
    shares, _ = _shares(likelihood, rows, np.ones((len(full), table.shape[1])))
    rank = np.argsort(np.argsort(-shares, axis=1, kind="stable"), axis=1)
    value = np.full(len(full), -np.inf)
    growing, top = np.arange(len(full)), shares.copy()
    for size in range(1, table.shape[1] + 1):
        number = np.repeat(np.isin(np.arange(len(full)), growing), counts)
        part_rows = np.concatenate(([0], np.cumsum(counts[growing])))
        own, fit = _shares(likelihood[number], part_rows, (rank[growing] < size).astype(float))
        fit -= size * (3 + 0.5 * np.log(counts[growing]))
        better = fit > value[growing]
        growing, own = growing[better], own[better]
        value[growing], top[growing] = fit[better], own
        if not len(growing):
            break
    kept = top.argmax(axis=1)
    best[full] = kept
    score[full] = (shares[np.arange(len(full)), kept] * counts + 0.05) / (counts + 0.05 * table.shape[1])
    return best, score


def identify_languages(docs: DataFrame, text_col: str, model: tuple[list[str], np.ndarray], keep: list[str]) -> DataFrame:
    """The columns named in ``keep``, ``lang_pred`` and ``score`` (0 to 1) for every row."""
    langs, table = model
    letters = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    texts = docs.select(F.when(letters, F.col(text_col)).cast("string").alias("_text"), *[F.col(c).alias(f"_{i}") for i, c in enumerate(keep)])
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in texts.schema[1:]] + ["lang_pred string", "score double"])

    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array([*langs, UNKNOWN], pa.string())
        for batch in batches:
            for first, text, offsets in text_slices(batch.column(0)):
                best, score = mixtures(table, text, offsets)
                rest = batch.slice(first, len(best)).columns[1:]
                yield pa.RecordBatch.from_arrays([*rest, names.take(pa.array(np.where(best < 0, len(langs), best))), pa.array(score)], [*batch.schema.names[1:], "lang_pred", "score"])

    return texts.mapInArrow(identified, schema).select(*[F.col(f"_{i}").alias(c) for i, c in enumerate(keep)], "lang_pred", "score")


def fold(id_col: str, folds: int) -> Column:
    """A row's fold for learning and testing, from its id as text."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds
