"""Runs equal those of a plain search; collapsed texts keep the first period only."""

import random
import re

from termweave.llm.periodic_runs import collapse_runs, summarize_runs


def plain_runs(words):
    runs = []
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - at + period
            smallest = not any(all(words[i] == words[i + p] for i in range(at, at + length - p)) for p in range(1, period))
            if length >= max(6, 4 * period) and smallest:
                runs.append((at, length, period))
            at = end + 1
    return sorted(runs, key=lambda r: (r[0], r[2]))


def collapsed(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def repetitive(rng):
    """A made-up text of repeated phrases and filler."""
    words = []
    for _ in range(rng.randint(0, 5)):
        phrase = [rng.choice("abAé") * rng.randint(1, 2) for _ in range(rng.choice([1, 2, 3, 4, 5, 8, 9, 14, 23]))]
        words += [phrase[i % len(phrase)] for i in range(rng.randint(0, 6 * len(phrase)))] + [str(rng.random())] * rng.randint(0, 1)
    return words


def test_equals_plain_search(spark):
    rng = random.Random(2)
    texts = [rng.choice([" ", "\n\t "]).join(repetitive(rng)) for _ in range(600)]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string").repartition(3)
    got = {r.id: r for r in collapse_runs(docs, "text", ["id"]).collect()}
    found = 0
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = plain_runs(words)
        found += len(runs)
        assert [tuple(r) for r in got[i].runs] == runs
        assert got[i].collapsed == collapsed(words, runs)
    assert found > 300


def test_odd_rows(spark):
    long_phrase = " ".join(f"w{i}" for i in range(30_000))
    rows = [(1, None), (2, ""), (3, " \n"), (4, "a " * 200_000), (5, "a a A a a a a"), (6, "x " + (long_phrase + " ") * 4), (6, "b b b b b b"), (6, "b b b b b b"),
            (None, "c d c d c d c d")]
    docs = spark.createDataFrame([(*r, "n") for r in rows], "id long, text string, n_runs string")
    got = sorted((r.id or 0, r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in summarize_runs(docs, "id", "text").collect() if r.n_runs)
    assert got == [(0, 1, 0, 8, 2, 4000), (4, 1, 0, 200_000, 1, 200_000_000), (6, 1, 0, 6, 1, 6000), (6, 1, 0, 6, 1, 6000), (6, 1, 1, 120_000, 30_000, 4000)]
    quiet = summarize_runs(docs, "id", "text").where("n_runs = 0").collect()
    assert len(quiet) == 4 and all(r.start is None and r.length is None and r.exponent_milli is None for r in quiet)
    assert summarize_runs(docs.where("id > 99"), "id", "text").count() == 0
    assert collapse_runs(docs.where("id = 5"), "text", ["n_runs"]).first().collapsed == "a a A a a a a"
