"""Score texts for toxic language by a learned lexicon that also finds misspelled terms.

The lexicon comes from labelled texts, at most about ``TRAINING_TEXTS`` of each label, chosen by a
hash of the text. An entry is a word or a stem that toxic texts hold and others hardly ever do. What
counts is how many different words follow it, so that copies of one text are no further evidence.
Its weight is the chance that this is no accident, given how many words and stems there are. Entries make a trie,
and a Levenshtein automaton runs over it: together they are one table of states and bytes that
accepts every entry and every word one edit away, and all words of a batch pass through it at
once. A lexicon of any size is split into blocks of ``BLOCK_ENTRIES`` with a table each. Words of clean texts that are that near by
chance are learned too and left out. How many of them were seen only once tells how many more there are, and from that follows
how much a misspelled term counts: nearly as much as an exact one, unless clean texts often come near by accident.

A hit counts in full as an insult and less where the words around it quote or report it. A text's
score is the chance that at least one hit is abuse. Texts are read whole; null and empty texts and
those without a hit score 0. Repeated rows get equal scores. Other columns are returned only if named, and none may
be called ``score`` or ``hits``.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.llm.flat_text import find_words, text_slices

TRAINING_TEXTS = 8000
SHORTEST = 3               # letters of a word
SHORTEST_STEM = 4
LONGEST = 40               # letters of an entry
FUZZY_FROM = 5             # letters from which a whole word may have one edit
FUZZY_STEM_FROM = 7        # and a stem, which matches more by chance
EXPECTED_MISSPELLED = 0.01     # share of toxic texts thought to hold a misspelled term, before looking
REPORTED = 0.4             # weight of a hit that the words around it quote or report
EXPECTED_TERMS = 50        # as many entries are thought to exist, before looking
SURE = 0.9
BLOCK_ENTRIES = 400        # of one automaton
CONTEXT = 48               # bytes before and after a hit
_WORD = "[^a-z0-9\\x{80}-\\x{10FFFF}]+"
_PLAIN = np.where(np.arange(256) < 128, 32, np.arange(256)).astype(np.uint8)
_PLAIN[97:123] = _PLAIN[65:91] = np.arange(97, 123)
_PLAIN[48:58] = np.arange(48, 58)
_REPORTING = re.compile(rb"\b(said|says|word|term|called|quot\w*|wrote|insult\w*|slur\w*|nannte|sagte|wort|dijo|palabra|dit|mot)\b[^.!?]*$", re.I)
_QUOTES = (("\"", "\""), ("“", "”"), ("„", "“"), ("«", "»"), ("»", "«"), ("‘", "’"))


@dataclass(frozen=True)
class Lexicon:
    """``weights`` by entry; a stem also accepts what follows it. ``innocent``: words near an entry in clean texts.

    ``misspelled`` is what a hit with an edit counts, compared with an exact one: in a whole word, in a stem.
    """

    weights: dict[str, float]
    stems: frozenset[str]
    innocent: frozenset[str] = frozenset()
    misspelled: tuple[float, float] = (1.0, 1.0)

    def automata(self) -> list[Automaton]:
        entries = sorted(self.weights)
        blocks = [entries[i:i + BLOCK_ENTRIES] for i in range(0, len(entries), BLOCK_ENTRIES)]
        return [Automaton(replace(self, weights={e: self.weights[e] for e in block})) for block in blocks]


class Automaton:
    """Levenshtein automata of all entries, intersected with their trie, as one table.

    A state is a set of (entry, letters matched, edits). State 0 accepts nothing any more.
    """

    def __init__(self, lexicon: Lexicon):
        entries = [e.encode() for e in sorted(lexicon.weights)]
        weights = [lexicon.weights[e.decode()] for e in entries]
        stem = [e.decode() in lexicon.stems for e in entries]
        fuzzy = [len(e) >= (FUZZY_STEM_FROM if s else FUZZY_FROM) for e, s in zip(entries, stem)]
        alphabet = sorted({c for e in entries for c in e})

        def closed(places: set) -> frozenset:
            """Also skip a letter of the entry; of two places alike the one with fewer edits stays."""
            least: dict = {}
            for e, at, edits in places | {(e, at + 1, 1) for e, at, edits in places if not edits and fuzzy[e] and at < len(entries[e])}:
                least[e, at] = min(edits, least.get((e, at), edits))
            return frozenset((*k, v) for k, v in least.items())

        def after(state: frozenset, c: int | None) -> frozenset:
            out = set()
            for e, at, edits in state:
                if at == len(entries[e]) and stem[e]:
                    out.add((e, at, edits))
                elif at < len(entries[e]) and entries[e][at] == c:
                    out.add((e, at + 1, edits))
                if not edits and fuzzy[e]:
                    out |= {(e, at, 1)} | ({(e, at + 1, 1)} if at < len(entries[e]) else set())
            return closed(out)

        start = closed({(e, 0, 0) for e in range(len(entries))})
        numbers, waiting, rows = {frozenset(): 0, start: 1}, [start], {0: np.zeros(256, np.int32)}
        while waiting:
            state = waiting.pop()
            reach = lambda c: numbers.setdefault(to, len(numbers)) if (to := after(state, c)) in numbers or not waiting.append(to) else 0
            row = np.full(256, reach(None), np.int32)
            for c in alphabet:
                row[c] = reach(c)
            rows[numbers[state]] = row
        self.table = np.stack([rows[i] for i in range(len(rows))])
        self.exact, self.near, self.near_word = np.zeros(len(rows)), np.zeros(len(rows)), np.zeros(len(rows), bool)
        for state, i in numbers.items():
            for e, at, edits in state:
                if at == len(entries[e]):
                    if edits:
                        self.near[i] = max(self.near[i], weights[e] * lexicon.misspelled[stem[e]])
                        self.near_word[i] |= not stem[e]
                    else:
                        self.exact[i] = max(self.exact[i], weights[e])

    def run(self, text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The state that each word ends in."""
        out, who = np.zeros(len(starts), np.int32), np.arange(len(starts))
        state, at = np.ones(len(starts), np.int32), starts.copy()
        while len(who):
            state = self.table[state, text[at]]
            at = at + 1
            over = at == ends[who]
            out[who[over]] = state[over]
            go = ~over & (state > 0)
            who, state, at = who[go], state[go], at[go]
        return out


def _reported(text: bytes, start: int, end: int) -> bool:
    before, after = text[max(0, start - CONTEXT):start], text[end:end + CONTEXT]
    if _REPORTING.search(before):
        return True
    return any(before.rfind(a.encode()) > (before.rfind(b.encode()) if a != b else -1) and b.encode() in after and (a != b or before.count(a.encode()) % 2)
               for a, b in _QUOTES)


def _hits(automata: list[Automaton], innocent: frozenset[str], text: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int, float]]:
    """(row, start, end, weight) of every word that an automaton accepts."""
    plain = _PLAIN[text]
    words = find_words(plain, offsets)
    exact, near = np.zeros(len(words.starts)), np.zeros(len(words.starts))
    for automaton in automata:
        states = automaton.run(plain, words.starts, words.ends)
        exact, near = np.maximum(exact, automaton.exact[states]), np.maximum(near, automaton.near[states])
    hit = np.flatnonzero((exact > 0) | (near > 0))
    rows = np.searchsorted(offsets, words.starts[hit], side="right") - 1
    for i, row in zip(hit.tolist(), rows.tolist()):
        start, end = int(words.starts[i]), int(words.ends[i])
        if exact[i] or plain[start:end].tobytes().decode(errors="replace") not in innocent:
            yield row, start, end, float(exact[i] or near[i])


def _near_words(automata: list[Automaton]):
    """Which words are near an entry without being one, and whether near a whole word or just a stem."""

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, text, offsets in text_slices(batch.column(0)):
                plain, kinds, exact = _PLAIN[text], np.zeros((2, len(offsets) - 1), bool), np.zeros(len(offsets) - 1, bool)
                for automaton in automata:
                    states = automaton.run(plain, offsets[:-1], offsets[1:])
                    exact |= automaton.exact[states] > 0
                    kinds |= np.stack([automaton.near_word[states], automaton.near[states] > 0])
                rows = np.flatnonzero(kinds[1] & ~exact)
                columns = [batch.column(i).slice(first).take(pa.array(rows)) for i in range(3)]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(~kinds[0][rows])], ["word", "bad", "good", "stem"])

    return near


def learn_lexicon(texts: DataFrame) -> Lexicon:
    """A lexicon from columns ``text`` and ``toxic`` (0 or 1); rows with a null in either are left out."""
    texts = texts.where("text IS NOT NULL AND toxic IN (0, 1)")
    known = {r.toxic: r.n for r in texts.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if 1 not in known:
        return Lexicon({}, frozenset())
    share = F.when(F.col("toxic") == 1, min(1.0, TRAINING_TEXTS / known[1])).otherwise(min(1.0, TRAINING_TEXTS / known.get(0, 1)))
    chosen = texts.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * (1 << 20))
    plain = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = F.filter(F.split(plain, _WORD), lambda w: w != "")
    pairs = F.arrays_zip(words.alias("word"), F.slice(words, 2, 1 << 30).alias("next"))
    pairs = chosen.select("toxic", F.inline(pairs)).where(F.length("word") >= SHORTEST)
    pairs = pairs.groupBy("word", "next").agg(F.max("toxic").alias("bad"), F.max(1 - F.col("toxic")).alias("good"))
    counts = pairs.groupBy("word").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).persist()
    lengths = F.sequence(F.lit(SHORTEST), F.least(F.length("word"), F.lit(LONGEST)))
    stems = counts.select("word", "bad", "good", F.explode(F.transform(lengths, lambda n: F.substring(F.col("word"), F.lit(1), n))).alias("stem"))
    stems = stems.groupBy("stem").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"), F.sum(F.when(F.col("word") == F.col("stem"), F.col("bad")).otherwise(0)).alias("whole"))
    sampled = {k: n * min(1.0, TRAINING_TEXTS / n) for k, n in known.items()}
    rare = math.log(sampled[1] / (sampled[1] + sampled.get(0, 0) + 1))       # log chance that a text with a word is toxic by accident
    tried = counts.agg(F.coalesce(F.sum(F.size(lengths)), F.lit(0))).first()[0]
    prior = math.log(EXPECTED_TERMS / max(tried, 2 * EXPECTED_TERMS))
    sure = (F.col("bad") * -rare + prior > math.log(SURE / (1 - SURE))) & (F.col("good") <= 0.02 * F.col("bad"))
    sure &= (F.length("stem") >= SHORTEST_STEM) | (F.col("whole") >= 0.8 * F.col("bad"))
    # The sample bounds how many there are.
    found = {r.stem: r for r in stems.where(sure).collect()}
    following: dict[str, list[str]] = {}
    for stem in sorted(found):
        following.setdefault(stem[:-1], []).append(stem)
    weights, whole = {}, set()
    for stem in sorted(found):
        if stem[:-1] in found:
            continue
        while longer := [s for s in following.get(stem, ()) if found[s].bad >= 0.95 * found[stem].bad]:
            stem = longer[0]
        weights[stem] = 1 / (1 + math.exp(min(found[stem].bad * rare - prior, 50)))
        if found[stem].whole >= 0.8 * found[stem].bad:
            whole.add(stem)
    lexicon = Lexicon(weights, frozenset(set(weights) - whole))
    schema = "word string, bad long, good long, stem boolean"
    near = counts.select("word", "bad", "good").mapInArrow(_near_words(lexicon.automata()), schema).collect()
    counts.unpersist()

    def counts_for(stem: bool) -> float:
        """The chance that a word near an entry, but not seen in clean texts, is meant as one.

        As many such words are still to come from clean texts as were seen once in them (Good and Turing).
        """
        meant = EXPECTED_MISSPELLED * sampled[1] + sum(r.bad for r in near if r.stem == stem and not r.good)
        return meant / (meant + sum(r.stem == stem and r.good == 1 and not r.bad for r in near))

    return replace(lexicon, innocent=frozenset(r.word for r in near if r.good), misspelled=(counts_for(False), counts_for(True)))


def score_toxicity(docs: DataFrame, text_col: str, lexicon: Lexicon, keep: list[str]) -> DataFrame:
    """The columns named in ``keep``, ``score`` (0 to 1) and ``hits``, as ``start:end`` in bytes, for every row."""
    automata = lexicon.automata()
    texts = docs.select(F.col(text_col).alias("_text"), *[F.col(c).alias(f"_{i}") for i, c in enumerate(keep)])
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in texts.schema[1:]] + ["score double", "hits array<string>"])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, text, offsets in text_slices(batch.column(0)):
                clean, hits = np.ones(len(offsets) - 1), [[] for _ in range(len(offsets) - 1)]
                for row, start, end, weight in _hits(automata, lexicon.innocent, text, offsets):
                    low, high = max(int(offsets[row]), start - CONTEXT), min(int(offsets[row + 1]), end + CONTEXT)
                    reported = _reported(text[low:high].tobytes(), start - low, end - low)
                    clean[row] *= 1 - weight * (REPORTED if reported else 1)
                    hits[row].append(f"{start - offsets[row]}:{end - offsets[row]}")
                rest = batch.slice(first, len(clean)).columns[1:]
                yield pa.RecordBatch.from_arrays([*rest, pa.array(1 - clean), pa.array(hits, pa.list_(pa.string()))], [*batch.schema.names[1:], "score", "hits"])

    return texts.mapInArrow(scored, schema).select(*[F.col(f"_{i}").alias(c) for i, c in enumerate(keep)], "score", "hits")
