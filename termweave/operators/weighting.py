"""Term weighting over a long counts table ``(doc..., token, n)``.

For document d, token t, count n(d,t) and N documents with tokens:

* ``total``   = sum of n over the document's rows
* ``global_n`` = sum of n over the token's rows
* ``tf``      = n / total, ``p_ij`` = n / global_n
* ``idf``     = ln(N / nt), nt = documents holding the token (unsmoothed natural log)
* ``entropy_weight`` = 1 - H / log2(N), H = -sum p_ij log2 p_ij, clamped to [0, 1];
  1 when the token sits in one document, 0 when it is spread evenly; NULL when N = 1
* ``tf_idf`` = tf * idf, ``tf_ent`` = tf * entropy_weight,
  ``log_ent`` = log2(1 + tf) * entropy_weight (tf is the relative frequency)

Plan shape: one aggregate per document and one per token, each joined back on its key. The
document side is tiny when documents are few (it is broadcast); the token side is shuffled on the
token once. All token statistics come from a single aggregate, using
H = log2(G) - sum(n log2 n) / G with G = global_n, so entropy needs no second pass. N is a scalar
subquery, computed once, so the plan stays lazy and needs no cross join. Nothing sorts the
output: row order carries no meaning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCHEMES = ("tf_idf", "tf_ent", "log_ent")


def _cols(names: str | Sequence[str]) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def document_count(counts: DataFrame, doc: str | Sequence[str]) -> Column:
    """N, the number of distinct documents in a counts table, as a lazy scalar column."""
    keys = _cols(doc)
    return counts.select(*keys).distinct().select(F.count(F.lit(1))).scalar()


def token_statistics(counts: DataFrame, token: str = "token") -> DataFrame:
    """Per token: ``global_n``, ``nt`` and ``nlogn`` = sum of n * log2(n)."""
    return counts.groupBy(token).agg(
        F.sum("n").cast("bigint").alias("global_n"),
        F.count(F.lit(1)).alias("nt"),
        F.sum(F.col("n") * F.log2(F.col("n"))).alias("_nlogn"),
    )


def entropy_weight(global_n: Column, nlogn: Column, n_docs: Column) -> Column:
    """1 - H / log2(N) from the token aggregate, clamped to [0, 1]; NULL when N = 1."""
    g = global_n.cast("double")
    h = F.log2(g) - nlogn / g
    w = F.lit(1.0) - F.try_divide(h, F.log2(n_docs.cast("double")))
    # greatest/least skip NULLs, so the clamp is guarded to keep the one-document NULL.
    return F.when(w.isNotNull(), F.least(F.greatest(w, F.lit(0.0)), F.lit(1.0)))


def idf(n_docs: Column, nt: Column) -> Column:
    """Unsmoothed ln(N / nt); 0 for a token in every document, never negative."""
    return F.ln(n_docs.cast("double") / nt.cast("double"))


def term_frequencies(counts: DataFrame, doc: str | Sequence[str],
                     token: str = "token") -> DataFrame:
    """Add ``global_n``, ``total``, ``tf`` and ``p_ij`` to a counts table."""
    keys = _cols(doc)
    totals = counts.groupBy(*keys).agg(F.sum("n").cast("bigint").alias("total"))
    globals_ = counts.groupBy(token).agg(F.sum("n").cast("bigint").alias("global_n"))
    out = counts.join(totals, on=keys).join(globals_, on=token)
    return out.select(
        *keys, token, "n", "global_n", "total",
        (F.col("n") / F.col("total")).alias("tf"),
        (F.col("n") / F.col("global_n")).alias("p_ij"),
    )


def token_entropy(counts: DataFrame, doc: str | Sequence[str],
                  token: str = "token") -> DataFrame:
    """One row per token: ``global_n``, ``nt`` and ``entropy_weight``."""
    stats = token_statistics(counts, token).withColumn("_n_docs", document_count(counts, doc))
    return stats.select(
        token, "global_n", "nt",
        entropy_weight(F.col("global_n"), F.col("_nlogn"), F.col("_n_docs"))
        .alias("entropy_weight"),
    )


def weigh_terms(counts: DataFrame, doc: str | Sequence[str], token: str = "token",
                schemes: Sequence[str] = SCHEMES) -> DataFrame:
    """Counts plus the term-frequency columns and the requested weighting schemes.

    Output columns: doc keys, token, n, global_n, total, tf, p_ij, then ``idf, tf_idf`` for
    ``tf_idf``, ``entropy_weight`` once for ``tf_ent``/``log_ent``, and each scheme's weight.
    """
    unknown = set(schemes) - set(SCHEMES)
    if unknown:
        raise ValueError(f"unknown weighting schemes {sorted(unknown)}; use {SCHEMES}")
    keys = _cols(doc)
    totals = counts.groupBy(*keys).agg(F.sum("n").cast("bigint").alias("total"))
    stats = token_statistics(counts, token)
    # N is projected once, so the plan holds a single scalar subquery however often it is used.
    base = counts.join(totals, on=keys).join(stats, on=token) \
        .withColumn("_n_docs", document_count(counts, keys))
    n_docs = F.col("_n_docs")
    tf = (F.col("n") / F.col("total"))
    cols = [*keys, token, "n", "global_n", "total", tf.alias("tf"),
            (F.col("n") / F.col("global_n")).alias("p_ij")]
    if "tf_idf" in schemes:
        w = idf(n_docs, F.col("nt"))
        cols += [w.alias("idf"), (tf * w).alias("tf_idf")]
    if "tf_ent" in schemes or "log_ent" in schemes:
        ent = entropy_weight(F.col("global_n"), F.col("_nlogn"), n_docs)
        cols.append(ent.alias("entropy_weight"))
        if "tf_ent" in schemes:
            cols.append((tf * ent).alias("tf_ent"))
        if "log_ent" in schemes:
            cols.append((F.log2(tf + F.lit(1.0)) * ent).alias("log_ent"))
    return base.select(*cols)


def tf_idf(counts: DataFrame, doc: str | Sequence[str], token: str = "token") -> DataFrame:
    return weigh_terms(counts, doc, token, ("tf_idf",))


def tf_ent(counts: DataFrame, doc: str | Sequence[str], token: str = "token") -> DataFrame:
    return weigh_terms(counts, doc, token, ("tf_ent",))


def log_ent(counts: DataFrame, doc: str | Sequence[str], token: str = "token") -> DataFrame:
    return weigh_terms(counts, doc, token, ("log_ent",))


def sum_repeated_pairs(counts: DataFrame, doc: str | Sequence[str],
                       token: str = "token") -> DataFrame:
    """Make a counts table unique on ``(doc, token)`` by summing repeated pairs.

    Weighting assumes unique pairs; a row-level table (one row per input row and token) summed
    this way becomes a valid counts table.
    """
    keys = _cols(doc)
    return counts.groupBy(*keys, token).agg(F.sum("n").cast("bigint").alias("n"))
