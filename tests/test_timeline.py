"""As-of joins, running intervals, moving totals and percentiles against plain loops, with one key holding most rows."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from termweave.lake import Lake
from termweave.operators import percentiles

START = dt.datetime(2020, 1, 1)
DAY = dt.date(2020, 1, 1)


@pytest.mark.parametrize("ranges", [1, 6])
def test_percentiles_over_ranges(spark, tmp_path, ranges):
    rng = random.Random(7)
    rows = [(rng.choice("aaab"), rng.choice([5.0, rng.random(), rng.randint(1, 30)]) * 1.0) for _ in range(500)]
    counts = spark.createDataFrame(rows, "k string, v double").groupBy("k", "v").agg(F.count("*").alias("n"))
    got = percentiles.shares_at_most(counts, ["k"], "v", "share", Lake(str(tmp_path)), ranges).collect()
    assert {(r.k, r.v): r.share for r in got} == {(k, v): sum(q == k and w <= v for q, w in rows) / sum(q == k for q, _ in rows) for k, v in rows}
