"""Natural breaks against brute force, whole and in slices."""

import itertools
import random

import pytest

from termweave.operators import breaks


def brute_sse(values, weights, k):
    best = None
    n = len(values)
    for cuts in itertools.combinations(range(1, n), k - 1):
        bounds = (0,) + cuts + (n,)
        sse = 0.0
        for a, b in zip(bounds, bounds[1:]):
            w = weights[a:b]
            x = values[a:b]
            mean = sum(wi * xi for wi, xi in zip(w, x)) / sum(w)
            sse += sum(wi * (xi - mean) ** 2 for wi, xi in zip(w, x))
        best = sse if best is None else min(best, sse)
    return best


def sse_of(values, weights, bounds):
    sse = 0.0
    lo = float("-inf")
    for b in bounds:
        idx = [i for i, v in enumerate(values) if lo < v <= b]
        w = [weights[i] for i in idx]
        x = [values[i] for i in idx]
        mean = sum(wi * xi for wi, xi in zip(w, x)) / sum(w)
        sse += sum(wi * (xi - mean) ** 2 for wi, xi in zip(w, x))
        lo = b
    return sse


@pytest.mark.parametrize("seed", range(6))
def test_fisher_breaks_are_optimal(seed):
    rng = random.Random(seed)
    values = sorted(set(round(rng.uniform(0, 1e9) if seed % 2 else rng.uniform(0, 50), 3)
                        for _ in range(11)))
    weights = [rng.randint(1, 5) for _ in values]
    bounds = breaks.fisher_breaks(values, weights, 5)
    assert len(bounds) == 5
    assert sse_of(values, weights, bounds) == pytest.approx(brute_sse(values, weights, 5),
                                                            rel=1e-9, abs=1e-6)


def test_few_values_each_own_class(spark):
    df = spark.createDataFrame([(3,), (1,), (3,), (2,)], "v int")
    got = {r.v: r.break_class for r in breaks.classify_natural_breaks(df, "v").collect()}
    assert got == {1: 1, 2: 2, 3: 3}


def test_breaks_of_many_values():
    """Five dense runs of values with gaps between them: the gaps are the best breaks."""
    values = [run * 1_000_000 + i for run in range(5) for i in range(10_000)]
    assert breaks.fisher_breaks(values, [1.0] * len(values), 5) == [run * 1_000_000 + 9_999 for run in range(5)]


@pytest.mark.parametrize("rows, size, skewed", [(3000, 250, False), (1200, 90, True), (60, 1, False)])
def test_slices_give_the_same_breaks(spark, rows, size, skewed):
    """A third of the rows hold one value; slices as small as one value."""
    rng = random.Random(rows)
    draw = (lambda: round(rng.paretovariate(0.7), 2)) if skewed else (lambda: round(rng.gauss(0, 1e6), 1))
    values = [None, float("nan")] + [draw() for _ in range(rows)]
    values += [values[5]] * (rows // 3)
    df = spark.createDataFrame([(v,) for v in values], "v double").repartition(4)
    counts = {}
    for v in values[2:]:
        counts[v] = counts.get(v, 0) + 1
    distinct = sorted(counts)
    weights = [counts[v] for v in distinct]
    whole = breaks.fisher_breaks(distinct, weights, 5)
    sliced = breaks.natural_break_bounds(df, "v", 5, slice_size=size)
    assert len(sliced) == 5 and sliced[-1] == distinct[-1]
    assert sse_of(distinct, weights, sliced) == pytest.approx(sse_of(distinct, weights, whole), rel=1e-12)
