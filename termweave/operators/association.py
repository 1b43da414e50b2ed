"""Which words of a text go with an outcome of its row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.functions import text as T
from termweave.lake import Lake
from termweave.operators.counting import explode_tokens, remove_stop_words


def term_outcomes(df: DataFrame, group: str, text: str, outcome: str, stop_words: DataFrame | None, lake: Lake,
                  min_length: int = 2) -> DataFrame:
    """``(group, token, rows, positive, rate, other_rate, chi2)`` of every token in every group.

    ``outcome`` is 0 or 1. ``rows`` of the group hold the token, ``positive`` of them have outcome 1, and
    ``rate`` is their share; ``other_rate`` is the share among the group's rows without the token, NULL if
    there are none. ``chi2`` is Pearson's statistic of token against outcome, without continuity correction,
    rounded to six decimals; NULL if the token or the outcome is the same in all rows.

    Texts are normalised as for counting tokens, and a row counts once for each of its tokens. It also
    counts once for the empty token, so the same pass and the same shuffle give the groups' totals. Only
    sums per group and token are shuffled.
    """
    tokens = F.array_distinct(T.space_tokens(T.clean_text(F.col(text))))
    kept = F.filter(F.coalesce(tokens, F.array().cast("array<string>")), lambda t: F.length(t) >= min_length)
    held = explode_tokens(df.where(F.col(group).isNotNull()), [group, outcome], F.array_append(kept, F.lit("")))
    counts = (remove_stop_words(held, stop_words).groupBy(group, "token")
              .agg(F.count(F.lit(1)).alias("rows"), F.sum(outcome).cast("bigint").alias("positive")))
    counts = lake.store(df.sparkSession, counts, "silver", "term_outcomes")

    totals = counts.where("token = ''").select(group, F.col("rows").alias("_rows"), F.col("positive").alias("_positive"))
    n, k, all_n, all_k = (F.col(c) for c in ("rows", "positive", "_rows", "_positive"))
    expected = n * (all_k / all_n)
    chi2 = F.try_divide((k - expected) * (k - expected), expected * (1 - n / all_n) * (1 - all_k / all_n))
    return counts.where("token <> ''").join(totals, group).select(
        group, "token", "rows", "positive", (k / n).alias("rate"), F.try_divide(all_k - k, all_n - n).alias("other_rate"),
        F.round(chi2, 6).alias("chi2"))
