"""Exact percentile ranks over a whole table, without a window that holds it.

Equal values are counted first. Distinct values are dealt to tasks by range and each range is summed up by itself;
a small table of the ranges' totals then tells how many rows lie below each range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termweave.lake import Lake


def shares_at_most(counts: DataFrame, keys: Sequence[str], value: str, share: str, lake: Lake, ranges: int | None = None) -> DataFrame:
    """``(keys, value, share)``: the share of a key's rows whose value is at most this one.

    ``counts`` has a row per distinct keys and value with their number of rows ``n``. The ranges are stored, as a repeated
    shuffle could cut them elsewhere.
    """
    keys = list(keys)
    ordered = [*keys, value]
    cut = counts.repartitionByRange(ranges, *ordered) if ranges else counts.repartitionByRange(*ordered)
    cut = lake.store(counts.sparkSession, cut.withColumn("_range", F.spark_partition_id()), "silver", f"{share}_ranges")
    totals = cut.groupBy(*keys, "_range").agg(F.sum("n").alias("_total"))
    all_ranges = Window.partitionBy(*keys)
    below = F.sum("_total").over(all_ranges.orderBy("_range")) - F.col("_total")
    totals = totals.select(*keys, "_range", below.alias("_below"), F.sum("_total").over(all_ranges).alias("_all"))
    within = Window.partitionBy(*keys, "_range").orderBy(value)
    upto = cut.withColumn("_upto", F.sum("n").over(within)).join(totals, [*keys, "_range"])
    return upto.select(*ordered, ((F.col("_below") + F.col("_upto")) / F.col("_all")).alias(share))
