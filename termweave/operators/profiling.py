"""Column profiles, fixed-width histograms and cheap distinct counts.

Each profile is one aggregate pass: every statistic of every column is computed together and
the one-row result is unpivoted with ``inline``. Quartiles use ``percentile_approx``, a mergeable
sketch (partial aggregation, bounded memory), with rank error below 1/10,000 of the count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PERCENTILE_ACCURACY = 10_000


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column: n, mean, sample stddev, min, p25, p50, p75, max over non-NULLs."""
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"n{i}"), F.avg(x).alias(f"mean{i}"),
            F.stddev_samp(x).alias(f"sd{i}"), F.min(x).alias(f"min{i}"),
            F.percentile_approx(x, [0.25, 0.5, 0.75], PERCENTILE_ACCURACY).alias(f"q{i}"),
            F.max(x).alias(f"max{i}"),
        ]
    one = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"), F.col(f"n{i}").cast("bigint").alias("n"),
            F.col(f"mean{i}").alias("mean"), F.col(f"sd{i}").alias("stddev"),
            F.col(f"min{i}").alias("min"),
            F.try_element_at(F.col(f"q{i}"), F.lit(1)).alias("p25"),
            F.try_element_at(F.col(f"q{i}"), F.lit(2)).alias("p50"),
            F.try_element_at(F.col(f"q{i}"), F.lit(3)).alias("p75"),
            F.col(f"max{i}").alias("max"),
        )
        for i, c in enumerate(columns)
    ]
    return one.select(F.inline(F.array(*rows)))


def fixed_width_bin(numerator: Column, denominator: Column, width_inverse: int,
                    bins: int) -> Column:
    """Bin of the ratio numerator/denominator among ``bins`` bins of width 1/width_inverse.

    Bin k (1 .. bins-1) holds ratios in [(k-1)/w, k/w); the last bin holds everything from
    (bins-1)/w up. Integer arithmetic makes the bin edges exact, with no rounding of the ratio.
    """
    k = F.call_function("div", numerator.cast("bigint") * width_inverse, denominator.cast("bigint")) + 1
    return F.least(k.cast("bigint"), F.lit(bins)).cast("int")


def tf_histogram(weights: DataFrame, doc: str | Sequence[str], width_inverse: int = 10_000,
                 bins: int = 10) -> DataFrame:
    """Per document, how many of its tokens fall in each fixed-width ``tf`` bin."""
    keys = [doc] if isinstance(doc, str) else list(doc)
    binned = weights.select(*keys, fixed_width_bin(F.col("n"), F.col("total"),
                                                   width_inverse, bins).alias("bin"))
    return binned.groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("tokens"))


# ----------------------------------------------------------------------- distinct counts

def approx_distinct(c: Column | str, lg_k: int = 14) -> Column:
    """Distinct count from a mergeable HLL sketch.

    The sketch keeps exact coupon lists for small sets (so counts below a few hundred are exact)
    and has a relative standard error of about 1.04 / 2^(lg_k/2) beyond: 0.8% at lg_k = 14.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k))
