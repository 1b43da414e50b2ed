"""Targets against the sharing done step by step; what is taken against the rules of a mixture."""

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from termweave.llm.source_mix import BLOCK_WORDS, mix_sources, permuted, source_targets


def shared(sizes, weights, share):
    """Share by weight; who has too much stops at twice its size, and the rest is shared again."""
    left, out = share * sum(sizes), {}
    while len(out) < len(sizes):
        free = [i for i in range(len(sizes)) if i not in out]
        level = left / sum(weights[i % len(weights)] for i in free)
        full = [i for i in free if level * weights[i % len(weights)] > 2 * sizes[i]]
        for i in full or free:
            out[i] = 2 * sizes[i] if full else level * weights[i % len(weights)]
        left -= sum(out[i] for i in full)
    return [out[i] for i in range(len(sizes))]


@pytest.mark.parametrize("sizes", [[100, 100, 100], [1000, 10, 500, 3, 0], [0, 0], [7], [5, 5000, 5, 5, 5, 90]])
def test_targets(spark, sizes):
    rows = [(None if i == len(sizes) - 1 else chr(97 + i), s) for i, s in enumerate(sizes)]
    got = source_targets(spark.createDataFrame(rows, "source string, size long"), [3, 1, 2], 1.5).orderBy("number").collect()
    assert [r.target for r in got] == pytest.approx(shared(sizes, [3, 1, 2], 1.5))


@pytest.mark.parametrize("n", [1, 2, 3, 64, 1001])
def test_permutations_are_whole(spark, n):
    places = lambda key: [r[0] for r in spark.range(n).select(permuted(F.col("id"), F.lit(n).cast("long"), key).alias("p")).collect()]
    assert sorted(places(1)) == list(range(n))
    assert n < 10 or places(1) != places(2)


def test_mixture(spark):
    docs = spark.createDataFrame([(i, "w\u00a0x " * (i * 37 % 400), "big" if i % 3 else f"s{i % 4}", 9) for i in range(600)]
                                 + [(600, None, "big", 9), (601, "", None, 9), (602, "a\tb\u2003c\n d", None, 9), (5, "w " * 185, "big", 9), (None, "q", None, 9)],
                                 "doc_id long, text string, source string, size int")
    given, taken = mix_sources(docs, "doc_id", "text", "source", [3, 1, 2], 1.5)
    rows = given.collect()
    words = lambda t: len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
    assert sorted(str((r.doc_id, r.size)) for r in rows) == sorted(str((r.doc_id, words(r.text))) for r in docs.collect())
    assert all(0 <= r.taken <= 2 * r["size"] for r in rows)
    by_source = defaultdict(int)
    for r in rows:
        by_source[(r.source_size, r.target)] += r.taken
    for (_, target), got in by_source.items():
        assert abs(got - target) <= 4 * BLOCK_WORDS + 0.02 * target
    assert taken.agg(F.sum("words")).first()[0] == sum(r.taken for r in rows)
    again = mix_sources(docs.repartition(7), "doc_id", "text", "source", [3, 1, 2], 1.5)[0]
    assert sorted(map(str, again.collect())) == sorted(map(str, rows))
    assert mix_sources(docs.limit(0), "doc_id", "text", "source", [1], 1.5)[0].count() == 0


def test_slots_are_never_broadcast(spark, capsys):
    docs = spark.createDataFrame([(i, "w " * 200, "a") for i in range(20)], "doc_id long, text string, source string")
    for table in mix_sources(docs, "doc_id", "text", "source", [1], 1.5):
        table.explain()
        joins = [line for line in capsys.readouterr().out.splitlines() if "Join [number#" in line and ", block#" in line]
        assert joins and all("SortMergeJoin" in join for join in joins)
