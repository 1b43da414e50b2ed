"""Histogram bins, profiles and distinct estimates."""

from pyspark.sql import functions as F

from termweave.operators import profiling


def test_histogram_edges_are_exact(spark):
    w = spark.createDataFrame([("d", 1, 10000), ("d", 3, 10000), ("d", 2, 10001), ("d", 9, 10000),
                               ("d", 50, 100)], "doc string, n bigint, total bigint")
    got = sorted((r.bin, r.tokens) for r in profiling.tf_histogram(w, "doc").collect())
    assert got == [(2, 2), (4, 1), (10, 2)]


def test_profile(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, None), (3.0, 5.0), (4.0, None)], "a double, b double")
    rows = {r.column_name: r for r in profiling.profile_columns(df, ["a", "b"]).collect()}
    assert rows["a"].n == 4 and rows["a"].mean == 2.5 and rows["a"].p50 in (2.0, 3.0)
    assert rows["b"].n == 1 and rows["b"].stddev is None


def test_distinct_estimate_exact_when_small(spark):
    df = spark.createDataFrame([(f"t{i % 97}",) for i in range(5000)], "t string")
    assert df.agg(profiling.approx_distinct("t")).first()[0] == 97


def test_bin_edges_are_exact(spark):
    row = spark.createDataFrame([(602, 2_006_667)], "n long, total long")
    assert row.select(profiling.fixed_width_bin(F.col("n"), F.col("total"), 10_000, 10)).first()[0] == 3
