"""Graph search finds nearly all true neighbours; scores and order are exact."""

import numpy as np

from termweave.llm import neighbour_graphs as N

SCHEMA = "id long, vector array<double>, score string"


def cosines(a, b):
    return (b @ a) / np.linalg.norm(a) / np.linalg.norm(b, axis=1)


def test_recall_in_several_shards(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(40, 24))[rng.integers(0, 40, 3000)] + rng.normal(size=(3000, 24))
    vectors[100:600] = vectors[100]                            # one very common vector
    rows = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(vectors)], SCHEMA)
    index = N.build_index(rows, shard_rows=700).checkpoint()
    assert index.count() == 5 and index.selectExpr("sum(size(ids))").first()[0] == 3000
    asked = rows.where("id % 50 = 0")
    got = N.search_index(index, asked, 5).collect()
    found = {}
    for r in sorted(got, key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(found) == set(range(0, 3000, 50))
    hits = 0
    for q, near in found.items():
        scores = cosines(vectors[q], vectors)
        scores[q] = -2
        assert np.allclose([s for _, s in near], scores[[i for i, _ in near]], rtol=1e-12)
        hits += len({i for i, _ in near} & set(np.lexsort((np.arange(3000), -np.round(scores, 12)))[:5].tolist()))
    assert hits >= 0.95 * 5 * len(found)
    assert [i for i, _ in found[200]] == [100, 101, 102, 103, 104]      # ties go to smaller ids


def test_odd_rows(spark):
    nan = float("nan")
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, [0.0, 1e-200]), (4, [1e200, 1e200]), (5, None), (6, [0.0, 0.0]),
            (7, [nan, 1.0]), (8, [None, 1.0]), (9, [1.0, 0.0, 0.0]), (None, [1.0, 1.0]), (10, [])]
    table = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    got = {(r.query_id, r.rank): (r.vec_id, round(r.score, 12)) for r in N.search_index(N.build_index(table).checkpoint(), table).collect()}
    half = round(0.5 ** 0.5, 12)
    assert {q for q, _ in got} == {1, 2, 3, 4}
    assert [got[1, r] for r in (1, 2, 3)] == [(2, 1.0), (4, half), (3, 0.0)] and (1, 4) not in got
    empty = table.where("id > 99")
    assert N.search_index(N.build_index(empty).checkpoint(), table).count() == 0
    assert N.search_index(N.build_index(table).checkpoint(), empty).count() == 0
