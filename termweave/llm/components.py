"""Connected components of a table of links, as Spark jobs.

Alternating star steps (Kiveris et al., 2014): every node is linked to the smallest node known in
its neighbourhood, first for larger neighbours, then for smaller ones, until nothing changes. Each
step groups and joins by node, and its result is stored in the shared folder, so that neither
links nor components pass through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.lake import Lake


def _digest(links: DataFrame):
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected(links: DataFrame, lake: Lake, name: str) -> DataFrame:
    """``(node, root)`` of every linked node; root is the smallest node it can reach.

    ``links`` has two columns of numbers; null, equal and repeated pairs are allowed.
    """
    spark = links.sparkSession
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("a") > F.col("b"))).distinct()
    links = lake.store(spark, links, "components", f"{name}-0")
    before, step = None, 0
    while (now := _digest(links)) != before:
        before, step = now, step + 1
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        links = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        links = links.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("l")) \
            .select("l.*").where("a > b").distinct()
        links = lake.store(spark, links, "components", f"{name}-{step}")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(links.select("b", "b").distinct())
