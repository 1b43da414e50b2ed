"""The frequency table behind a word cloud, per document.

Follows the usual word-cloud conventions: words are runs of at least two letters of the
normalised text; stop words are dropped; a plural ending in a single ``s`` is folded into its
singular when the singular also occurs; adjacent word pairs (within a row, neither a stop word)
are kept as a term when their log-likelihood collocation score (Dunning 1993) exceeds a
threshold, and their count is taken off both words. The ``max_terms`` most frequent terms of each
document are kept and scaled by the largest.

Everything is aggregates and joins keyed by ``(doc, term)``; no document is gathered in one
place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweave.functions import text as T
from termweave.lake import shared_root
from termweave.operators.ranking import top_n

COLLOCATION_THRESHOLD = 30.0
MAX_TERMS = 200
MIN_WORD_LENGTH = 2


def _cols(names: str | Sequence[str]) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def _loglik(k: Column, n: Column, x: Column) -> Column:
    tiny = F.lit(1e-10)
    return F.ln(F.greatest(x, tiny)) * k + F.ln(F.greatest(F.lit(1.0) - x, tiny)) * (n - k)


def collocation_score(c12: Column, c1: Column, c2: Column, n_words: Column) -> Column:
    """Dunning's log-likelihood ratio for a word pair; 0 when a word fills the document."""
    c12, c1, c2, nw = (c.cast("double") for c in (c12, c1, c2, n_words))
    p = c2 / nw
    p1 = c12 / c1
    p2 = F.try_divide(c2 - c12, nw - c1)
    s = (_loglik(c12, c1, p) + _loglik(c2 - c12, nw - c1, p)
         - _loglik(c12, c1, p1) - _loglik(c2 - c12, nw - c1, p2))
    return F.when((nw <= c1) | (nw <= c2), F.lit(0.0)).otherwise(F.lit(-2.0) * s)


def _fold_plurals(counts: DataFrame, keys: list[str], term: str) -> tuple[DataFrame, DataFrame]:
    """Fold plurals (ending in one 's') into singulars present in the same document.

    Returns the folded counts and the ``term -> standard`` map of folded plurals.
    """
    plural = F.col(term).endswith("s") & ~F.col(term).endswith("ss")
    singular = F.expr(f"substring({term}, 1, length({term}) - 1)")
    candidates = counts.where(plural).select(*keys, F.col(term).alias("_plural"),
                                             singular.alias("_singular"))
    present = counts.select(*keys, F.col(term).alias("_singular"))
    standard = candidates.join(present, on=[*keys, "_singular"], how="left_semi")
    mapped = counts.join(standard.withColumnRenamed("_plural", term), on=[*keys, term], how="left")
    folded = mapped.groupBy(*keys, F.coalesce("_singular", term).alias(term)) \
        .agg(F.sum("c").alias("c"))
    return folded, standard


def word_frequencies(rows: DataFrame, doc: str | Sequence[str], text: str,
                     stop_words: DataFrame | None = None,
                     threshold: float = COLLOCATION_THRESHOLD,
                     max_terms: int = MAX_TERMS) -> DataFrame:
    """Per document: ``rank, term, kind ('word' or 'bigram'), count, frequency``."""
    keys = _cols(doc)
    shared_root(rows.sparkSession)
    words = F.filter(T.space_tokens(T.clean_text(F.col(text))),
                     lambda t: F.length(t) >= MIN_WORD_LENGTH)
    # Several branches read the tokenised lines; a checkpoint in the shared folder computes
    # them once instead of re-running the upstream plan per branch.
    lines = rows.select(*keys, words.alias("_w")).checkpoint(eager=True)
    stops = (stop_words.select(F.col("word").alias("_s")).distinct()
             if stop_words is not None else None)

    uni = lines.select(*keys, F.explode("_w").alias("term"))
    pairs = lines.select(*keys, F.explode(F.zip_with(
        F.slice("_w", 1, F.greatest(F.size("_w") - 1, F.lit(0))),
        F.slice("_w", 2, F.greatest(F.size("_w") - 1, F.lit(0))),
        lambda a, b: F.struct(a.alias("a"), b.alias("b")))).alias("_p"))
    pairs = pairs.select(*keys, F.col("_p.a").alias("a"), F.col("_p.b").alias("b"))
    if stops is not None:
        uni = uni.join(stops.withColumnRenamed("_s", "term"), on="term", how="left_anti")
        pairs = pairs.join(stops.withColumnRenamed("_s", "a"), on="a", how="left_anti") \
            .join(stops.withColumnRenamed("_s", "b"), on="b", how="left_anti")

    uni_counts = uni.groupBy(*keys, "term").agg(F.count(F.lit(1)).alias("c")) \
        .checkpoint(eager=True)
    n_words = uni_counts.groupBy(*keys).agg(F.sum("c").alias("_nw"))
    words_folded, standard = _fold_plurals(uni_counts, keys, "term")

    bi_counts = pairs.groupBy(*keys, F.concat_ws(" ", "a", "b").alias("term")) \
        .agg(F.count(F.lit(1)).alias("c"))
    bi_folded, _ = _fold_plurals(bi_counts, keys, "term")

    # Standard form and folded count of each word of a pair.
    std = standard.select(*keys, F.col("_plural").alias("_raw"), F.col("_singular").alias("_std"))
    parts = bi_folded.select(*keys, "term", F.col("c").alias("c12"),
                             F.split("term", " ").getItem(0).alias("_raw1"),
                             F.split("term", " ").getItem(1).alias("_raw2"))
    for i in (1, 2):
        parts = parts.join(std.withColumnRenamed("_raw", f"_raw{i}").withColumnRenamed("_std", f"_w{i}"),
                           on=[*keys, f"_raw{i}"], how="left") \
            .withColumn(f"w{i}", F.coalesce(f"_w{i}", f"_raw{i}"))
        parts = parts.join(words_folded.select(*keys, F.col("term").alias(f"w{i}"),
                                               F.col("c").alias(f"c{i}")),
                           on=[*keys, f"w{i}"], how="left")
    parts = parts.join(n_words, on=keys)
    scored = parts.withColumn("_score", collocation_score(F.col("c12"), F.col("c1"), F.col("c2"),
                                                          F.col("_nw")))
    kept = scored.where(F.col("_score") > threshold)

    taken = kept.select(*keys, F.col("w1").alias("term"), F.col("c12").alias("_t")) \
        .unionByName(kept.select(*keys, F.col("w2").alias("term"), F.col("c12").alias("_t"))) \
        .groupBy(*keys, "term").agg(F.sum("_t").alias("_t"))
    words_left = words_folded.join(taken, on=[*keys, "term"], how="left") \
        .select(*keys, "term", F.lit("word").alias("kind"),
                (F.col("c") - F.coalesce("_t", F.lit(0))).alias("count"))
    bigrams = kept.select(*keys, "term", F.lit("bigram").alias("kind"), F.col("c12").alias("count"))
    terms = words_left.unionByName(bigrams).where(F.col("count") > 0)

    top = top_n(terms, keys, "count", max_terms, tie_break=["term", "kind"], round_to=None)
    peak = top.groupBy(*keys).agg(F.max("count").alias("_max"))
    return top.join(peak, on=keys).select(
        *keys, F.col("rank").cast("int"), "term", "kind", F.col("count").cast("bigint"),
        (F.col("count") / F.col("_max")).alias("frequency"))
