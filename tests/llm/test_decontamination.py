"""Benchmark items planted in texts, with and without edits. All texts are made up for the test."""

import random

import pytest

from termweave.llm.decontamination import EDITS, edits_within, find_benchmark_items


def distance_within(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        last, row = row, [i] + [0] * len(text)
        for j, b in enumerate(text, 1):
            row[j] = min(last[j] + 1, row[j - 1] + 1, last[j - 1] + (a != b))
    return min(row)


def test_edit_distance():
    rnd = random.Random(1)
    for _ in range(300):
        item, text = (bytes(rnd.choice(b"ab ") for _ in range(rnd.randint(1, n))) for n in (12, 30))
        assert edits_within(item, text) == distance_within(item, text)


def prose(rnd, n):
    """Words of few syllables, so that many are common."""
    return " ".join("".join(rnd.choice(("th", "er", "on", "an", "re", "he", "in", "ed")) for _ in range(rnd.randint(1, 4))) for _ in range(n))


def edited(rnd, text, share):
    out = list(text)
    for _ in range(int(share * len(text))):
        i = rnd.randrange(len(out))
        out[i:i + 1] = rnd.choice([[], ["x"], [out[i], "q"]])
    return "".join(out)


def test_planted_items_are_found(spark):
    rnd = random.Random(5)
    items = [(i, prose(rnd, rnd.randint(18, 60))) for i in range(40)] + [(100, None), (101, ""), (102, "the end"), (103, "w " * 10), (104, "x" * 200)]
    docs, want, light = [], set(), set()
    for i in range(600):
        text, item = prose(rnd, rnd.choice([0, 3, 200, 900])), items[i % 40]
        if i % 3 == 0:
            kind = i % 5
            held = item[1] if kind < 2 else item[1].upper().replace(" ", " \n") if kind == 2 else edited(rnd, item[1], 0.03 * (kind - 2))
            text = f"{text} {held} {prose(rnd, 50)}" if i % 2 else held
            (light if kind > 2 else want).add((i, item[0]))
        docs.append((i, text, 0))
    docs += [(None, items[0][1], 0), (700, None, 0), (701, "z" * 300_000, 0), (0, items[5][1], 0)]
    got = find_benchmark_items(spark.createDataFrame(docs, "doc_id long, text string, item_id int"), spark.createDataFrame(items, "item_id long, text string"),
                               "doc_id", "text", "item_id", "text").collect()
    found = {(r.doc_id, r.item_id) for r in got}
    texts = dict(items)
    assert want | {(None, 0), (0, 5)} <= found <= want | light | {(None, 0), (0, 5)}
    assert len(found & light) >= 0.9 * len(light)
    assert all(r.edits <= EDITS * len(texts[r.item_id]) for r in got)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    assert find_benchmark_items(docs, items, "doc_id", "text", "item_id", "text").count() == 0
    assert find_benchmark_items(docs.limit(0), items, "doc_id", "text", "item_id", "text").count() == 0


@pytest.mark.parametrize("kind", ["replaced", "mixed"])
def test_edits_up_to_the_limit(spark, kind):
    """At every share of edited characters up to the limit, at least nine in ten items are found."""
    rnd = random.Random(9)
    items = [(i, prose(rnd, rnd.randint(18, 60))) for i in range(120)]
    docs = []
    for k, share in enumerate((0.05, 0.1, 0.15, 0.195)):
        for i, text in items:
            if kind == "mixed":
                changed = edited(rnd, text, share)
            else:
                changed = list(text)
                for at in rnd.sample(range(len(text)), int(share * len(text))):
                    changed[at] = rnd.choice("abcdefghijklmnopqrstuvwxyz")
                changed = "".join(changed)
            docs.append((1000 * k + i, f"{prose(rnd, 40)} {changed} {prose(rnd, 40)}"))
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    got = find_benchmark_items(docs, spark.createDataFrame(items, "item_id long, text string"), "doc_id", "text", "item_id", "text").collect()
    found = {(r.doc_id // 1000, r.item_id) for r in got if r.doc_id % 1000 == r.item_id}
    assert len(got) == len(found)
    assert all(sum(k == share for k, _ in found) >= 0.9 * len(items) for share in range(4)), [sum(k == share for k, _ in found) for share in range(4)]


def test_short_items_word_for_word(spark):
    items = [(1, "What is two plus two?"), (2, "what is it"), (3, "What  is two plus two?")]
    docs = [(1, "so: what is\ntwo PLUS two? four"), (2, "what is two plus three?"), (3, "what is it"), (4, "What is two"), (5, "plus two?")]
    got = find_benchmark_items(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), "doc_id", "text", "item_id", "text")
    assert sorted((r.doc_id, r.item_id, r.edits) for r in got.collect()) == [(1, 1, 0), (1, 3, 0)]
