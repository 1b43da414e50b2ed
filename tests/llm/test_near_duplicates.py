"""Groups of near copies against all pairs compared in full."""

import random
import re

import numpy as np
import pytest

from termweave.llm import near_duplicates as nd
from termweave.llm.flat_text import U64, mixed


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows):
    sets, parent = [shingles(t) for _, t in rows], list(range(len(rows)))
    root = lambda x: x if parent[x] == x else root(parent[x])
    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and None not in (rows[i][0], rows[j][0]) and 100 * both >= 75 * len(sets[i] | sets[j]):
                parent[root(i)] = root(j)
    groups = {}
    for i, (d, _) in enumerate(rows):
        groups.setdefault(root(i), []).append(d)
    return sorted(str((d, len(sets[i]), min(groups[root(i)], key=lambda x: (x is None, x)))) for i, (d, _) in enumerate(rows))


def texts(n, seed=7):
    """Texts of made-up words; copies of a few of them with more and more words changed."""
    rnd = random.Random(seed)
    word = lambda: "".join(rnd.choice("abcdé") for _ in range(6))
    bases = [[word() for _ in range(rnd.choice([3, 5, 6, 60, 200]))] for _ in range(12)]
    out = []
    for _ in range(n):
        own = list(rnd.choice(bases))
        for _ in range(rnd.choice([0, 0, 1, 2, 3, 5, 9])):
            own[rnd.randrange(len(own))] = word()
        out.append(rnd.choice([" ", "\n", "\t "]).join(own).upper() if rnd.random() < 0.1 and "é" not in "".join(own) else " ".join(own))
    return out


ODD = [(None, "a b c d e f"), (900, None), (901, ""), (902, " \n"), (903, "a b c d e f"), (904, "A  b c\td e f"), (905, "a b"), (906, "b a"), (907, "a b"),
       (5, "a b c d e f"), (908, "a b c"), (909, "q" * 20_000), (910, "w " * 3000)]


@pytest.mark.parametrize("block", [2048, 20])
def test_groups_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(nd, "BLOCK_TEXTS", block)
    rows = [(i, t) for i, t in enumerate(texts(250))] + ODD
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, component_id int")
    got = nd.group_near_duplicates(docs, "doc_id", "text").collect()
    assert sorted(str((r.doc_id, r.n_shingles, r.component_id)) for r in got) == expected(rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_empty_table(spark):
    assert nd.group_near_duplicates(spark.createDataFrame([], "doc_id long, text string"), "doc_id", "text").count() == 0


def test_sketches_merge_and_tell_similarity():
    """The larger registers of two sets are their union's; equal ones are as frequent as the similarity."""
    sets = [mixed(np.arange(a, b, dtype=U64)) for a, b in ((1, 901), (101, 1001), (1, 1001))]
    rows = np.concatenate(([0], np.cumsum([len(s) for s in sets])))
    registers = nd.sketches(np.concatenate(sets), rows)
    assert (np.maximum(registers[0], registers[1]) == registers[2]).all()
    assert abs((registers[0] == registers[1]).mean() - 0.8) < 0.12


def test_pairs_at_the_limit_are_compared():
    """Sets with a similarity of 0.75 may, by chance, have only 70 of 128 registers in common."""
    mine, theirs, size = np.full((1, 128), 5, np.uint16), np.full((1, 128), 5, np.uint16), np.array([100])
    theirs[0, :29], theirs[0, 29:58] = 4, 6
    assert nd.likely_pairs(mine, theirs, size, size).all()
