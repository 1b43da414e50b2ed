"""Word-cloud frequencies against a plain-Python version of the same rules."""

import math
from collections import Counter

import pytest

from termweave.operators.wordcloud import word_frequencies

STOPS = {"the", "of", "and"}

# Made-up lines for two documents.
LINES = [
    ("d1", "New York is big and the New York subway is old"),
    ("d1", "cats and a cat met New York dogs"),
    ("d1", "dogs of New York"),
    ("d2", "bus buses the bus"),
    ("d2", "glass glasses"),
]


def loglik(k, n, x):
    return math.log(max(x, 1e-10)) * k + math.log(max(1 - x, 1e-10)) * (n - k)


def score(c12, c1, c2, n):
    if n <= c1 or n <= c2:
        return 0.0
    p, p1, p2 = c2 / n, c12 / c1, (c2 - c12) / (n - c1)
    return -2 * (loglik(c12, c1, p) + loglik(c2 - c12, n - c1, p)
                 - loglik(c12, c1, p1) - loglik(c2 - c12, n - c1, p2))


def fold(counts):
    std = {}
    for w in list(counts):
        if w.endswith("s") and not w.endswith("ss") and w[:-1] in counts:
            std[w] = w[:-1]
    out = Counter()
    for w, c in counts.items():
        out[std.get(w, w)] += c
    return out, std


def brute(lines, threshold=30.0):
    result = {}
    for doc in sorted({d for d, _ in lines}):
        words_per_line = [[w for w in t.lower().split() if len(w) >= 2]
                          for d, t in lines if d == doc]
        uni = Counter(w for ws in words_per_line for w in ws if w not in STOPS)
        pairs = Counter(f"{a} {b}" for ws in words_per_line for a, b in zip(ws, ws[1:])
                        if a not in STOPS and b not in STOPS)
        n = sum(uni.values())
        words, std = fold(uni)
        bis, _ = fold(pairs)
        counts = dict(words)
        for bg, c in bis.items():
            a, b = bg.split(" ")
            w1, w2 = std.get(a, a), std.get(b, b)
            if score(c, words[w1], words[w2], n) > threshold:
                counts[w1] -= c
                counts[w2] -= c
                counts[bg] = c
        result[doc] = {t: c for t, c in counts.items() if c > 0}
    return result


def test_matches_brute_force(spark):
    df = spark.createDataFrame(LINES, "doc string, text string")
    stops = spark.createDataFrame([(w,) for w in STOPS], "word string")
    got = {}
    for r in word_frequencies(df, "doc", "text", stops, threshold=2.0).collect():
        got.setdefault(r.doc, {})[r.term] = r["count"]
    assert got == brute(LINES, threshold=2.0)


def test_scaled_by_largest(spark):
    df = spark.createDataFrame(LINES, "doc string, text string")
    rows = word_frequencies(df, "doc", "text").collect()
    for doc in ("d1", "d2"):
        top = [r for r in rows if r.doc == doc and r.rank == 1][0]
        assert top.frequency == pytest.approx(1.0)
