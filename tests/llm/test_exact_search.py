"""Top matches against all scores sorted."""

import math
import random

import pytest
from pyspark.sql import functions as F

from termweave.llm import exact_search as es


def expected(rows, k):
    usable = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for q, v in usable:
        if q % 10 == 0:
            scores = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in usable if i != q and len(v) == len(w))
            out += [(q, r + 1, i, -s) for r, (s, i) in enumerate(scores[:k])]
    return sorted(out)


@pytest.mark.parametrize("blocks", [(1024, 4096), (7, 30)])
def test_matches_equal_all_scores(spark, monkeypatch, blocks):
    monkeypatch.setattr(es, "QUERY_BLOCK", blocks[0])
    monkeypatch.setattr(es, "ROW_BLOCK", blocks[1])
    rnd = random.Random(3)
    vector = lambda n=6: [rnd.choice([rnd.gauss(0, 0.4), 0.25, -0.5]) for _ in range(n)]
    common = vector()
    rows = [(i, common if i % 3 == 0 else vector()) for i in range(300)]
    rows += [(300, None), (310, [None] * 6), (311, [math.nan] * 6), (312, [math.inf] + [0.0] * 5), (None, vector()), (7, vector()), (320, vector(2)), (321, vector(2)), (330, [0.1] * 5)]
    table = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<float>, score int")
    stored = [(r.vec_id, r.embedding) for r in table.collect()]
    vectors = table.select(F.col("vec_id").alias("id"), es.whole_numbers(F.col("embedding"), 1024).alias("vector"))
    got = es.search(vectors.where("id % 10 = 0"), vectors, 5).collect()
    assert sorted((r.query_id, r.rank, r.vec_id, r.score) for r in got) == expected(stored, 5)


def test_empty_table(spark):
    vectors = spark.createDataFrame([], "id long, vector array<long>")
    assert es.search(vectors, vectors).count() == 0


def test_blocks_are_never_broadcast(spark, capsys):
    vectors = spark.range(50).select("id", F.array("id", F.lit(1).cast("long")).alias("vector"))
    es.search(vectors.where("id % 10 = 0"), vectors).explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join [length#" in line]
    assert joins and all("SortMergeJoin" in join for join in joins)
