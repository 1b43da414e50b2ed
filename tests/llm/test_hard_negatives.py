"""Hard negatives equal those of a plain search through every window."""

import random

from termweave.llm.hard_negatives import mine_hard_negatives

SCHEMA = "id long, label int, vector array<long>, rank string"


def plain(anchors, rows, positives, k, low, high):
    out = []
    for a, label, vector, _ in anchors:
        scored = [(sum(x * y for x, y in zip(vector, v)), i, l) for i, l, v, _ in rows if i != a]
        own = sorted((-s, i) for s, i, l in scored if l == label)[:positives]
        for s, p in own:
            fits = sorted((-n, i) for n, i, l in scored if l != label and -low * s <= 100 * n <= -high * s)[:k]
            out += [(a, p, r, i, -s, -n) for r, (n, i) in enumerate(fits, 1)]
    return sorted(out)


def test_equals_plain_search(spark):
    random.seed(5)
    rows = [(i, random.choice([0, 0, 0, 1, 2, 7]), [random.randint(-3, 6) for _ in range(4)], "x") for i in range(400)]   # many ties, one hot label
    table = spark.createDataFrame(rows, SCHEMA)
    for positives, k, low, high in ((5, 3, 50, 95), (2, 4, 0, 100)):
        got = mine_hard_negatives(table.where("id % 9 = 0"), table, positives, k, low, high)
        assert sorted(map(tuple, got.collect())) == plain([r for r in rows if r[0] % 9 == 0], rows, positives, k, low, high)


def test_small_blocks_give_the_same(spark, monkeypatch):
    from termweave.llm import hard_negatives, vector_blocks

    random.seed(6)
    rows = [(i, i % 3, [random.randint(0, 9) for _ in range(3)], "x") for i in range(150)]
    table = spark.createDataFrame(rows, SCHEMA)
    small = lambda *args: vector_blocks.meet(*args, query_block=7, row_block=40)
    monkeypatch.setattr(hard_negatives, "meet", small)
    got = mine_hard_negatives(table.where("id % 5 = 0"), table)
    assert sorted(map(tuple, got.collect())) == plain([r for r in rows if r[0] % 5 == 0], rows, 5, 3, 50, 95)


def test_odd_rows(spark):
    rows = [(1, 0, [10], "x"), (2, 0, [10], "x"), (2, 0, [10], "x"), (3, 1, [9], "x"), (4, None, [9], "x"), (5, 1, None, "x"), (None, 1, [9], "x"),
            (6, 1, [9, 9], "x"), (7, 2, [-5], "x"), (8, 2, [0], "x")]
    table = spark.createDataFrame(rows, SCHEMA)
    of_zeros = [(8, 7, rank, i, 0, 0) for rank, i in enumerate((1, 2, 3), 1)]
    assert sorted(map(tuple, mine_hard_negatives(table, table).collect())) == [(1, 2, 1, 3, 100, 90), (2, 1, 1, 3, 100, 90), *of_zeros]
    empty = table.where("id > 99")
    assert mine_hard_negatives(empty, table).count() == mine_hard_negatives(table, empty).count() == 0
