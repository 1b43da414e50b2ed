"""Token counting: text rows to the long ``(doc, token, n)`` counts table.

Tokens are produced per row with native expressions and exploded; counting is a plain
``groupBy(doc, token)``, which Spark pre-aggregates on the map side before the shuffle. No
document text is ever concatenated: a document may be huge (one product class can hold a third
of all rows), but its rows stay spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweave.functions import text as T


def _cols(names: str | Sequence[str]) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def explode_tokens(df: DataFrame, doc: str | Sequence[str], tokens: Column,
                   token_col: str = "token") -> DataFrame:
    """One row per ``(doc..., token)`` occurrence."""
    return df.select(*_cols(doc), F.explode(tokens).alias(token_col))


def remove_stop_words(tokens: DataFrame, stop_words: DataFrame | None,
                      token_col: str = "token", word_col: str = "word") -> DataFrame:
    """Left-anti join of token occurrences against a stop-word table.

    The stop table is a small dimension; the planner broadcasts it on its size statistics, so
    the anti join is a hash probe per token with no shuffle of the token side.
    """
    if stop_words is None:
        return tokens
    stops = stop_words.select(F.col(word_col).alias(token_col)).distinct()
    return tokens.join(stops, on=token_col, how="left_anti")


def doc_token_counts(df: DataFrame, doc: str | Sequence[str], text: str,
                     stop_words: DataFrame | None = None, min_length: int = 2,
                     alphabet: str = T.SPANISH_LETTERS) -> DataFrame:
    """Counts table ``(doc..., token, n)`` of normalised text.

    Each row's text is cleaned (``clean_text``), split on spaces, and tokens shorter than
    ``min_length`` or in ``stop_words`` are dropped; the result is unique on ``(doc, token)``
    with ``n >= 1``. Rows with a NULL document key are dropped, and documents without tokens
    vanish.
    """
    keys = _cols(doc)
    rows = df
    for k in keys:
        rows = rows.where(F.col(k).isNotNull())
    toks = explode_tokens(rows, keys, T.space_tokens(T.clean_text(F.col(text), alphabet)))
    toks = toks.where(F.length("token") >= min_length)
    toks = remove_stop_words(toks, stop_words)
    return toks.groupBy(*keys, "token").agg(F.count(F.lit(1)).alias("n"))


def doc_wordpunct_counts(df: DataFrame, doc: str | Sequence[str], text: str,
                         stop_words: DataFrame | None = None) -> DataFrame:
    """Counts of normalised text under the word-and-punctuation rules.

    The text is cleaned first (so no punctuation survives), tokenised as word or punctuation
    runs, and stop words are dropped by exact match; one-character tokens stay.
    """
    keys = _cols(doc)
    rows = df
    for k in keys:
        rows = rows.where(F.col(k).isNotNull())
    toks = explode_tokens(rows, keys, T.word_punct_tokens(T.clean_text(F.col(text))))
    toks = remove_stop_words(toks, stop_words)
    return toks.groupBy(*keys, "token").agg(F.count(F.lit(1)).alias("n"))


BAG_TYPE = "array<struct<token:string,n:bigint>>"


def with_bag(df: DataFrame, tokens: Column, out: str = "bag") -> DataFrame:
    """Add ``out``: the row's tokens counted, as ``array<struct<token, n>>`` sorted by token.

    Sorts once and reads run lengths off the sorted array: O(L log L) per row and no shuffle.
    Array functions with lambdas are interpreted by Spark, and an array referenced inside a
    lambda would be recomputed per element, so each intermediate array is its own projection
    and lambdas only touch their arguments.
    """
    keep = [F.col(c) for c in df.columns]
    s, n, st = "_bag_sorted", "_bag_size", "_bag_starts"
    step = df.select(*keep, T.bag_tokens(tokens).alias(s))
    step = step.select(*keep, s, F.size(s).alias(n))
    prev = F.concat(F.array(F.lit(None).cast("string")),
                    F.slice(s, 1, F.greatest(F.col(n) - 1, F.lit(0))))
    pos = F.sequence(F.lit(1), F.greatest(F.col(n), F.lit(1)))
    marked = F.arrays_zip(F.col(s).alias("t"), prev.alias("p"), pos.alias("i"))
    step = step.select(*keep, n, F.filter(marked, lambda e: e["p"].isNull() | (e["t"] != e["p"]))
                       .alias(st))
    nxt = F.concat(F.slice(F.transform(st, lambda e: e["i"]), 2,
                           F.greatest(F.size(st) - 1, F.lit(0))), F.array(F.col(n) + 1))
    bag = F.zip_with(st, nxt, lambda e, x: F.struct(e["t"].alias("token"),
                                                     (x - e["i"]).cast("bigint").alias("n")))
    return step.select(*keep, F.when(F.col(n) > 0, bag).otherwise(F.array().cast(BAG_TYPE))
                       .alias(out))


def bag_of_words(df: DataFrame, text: str, stop_words: Sequence[str] = (), min_length: int = 2,
                 out: str = "bag") -> DataFrame:
    """Add the counted tokens of normalised text, without stop words and short tokens."""
    tokens = T.drop_tokens(T.space_tokens(T.clean_text(F.col(text))), stop_words, min_length)
    return with_bag(df, tokens, out)


def bag_of_wordpunct(df: DataFrame, text: str, stop_words: Sequence[str] = (),
                     out: str = "bag") -> DataFrame:
    """Add the counted word and punctuation tokens of raw text (case-sensitive stop words)."""
    return with_bag(df, T.drop_tokens(T.word_punct_tokens(F.col(text)), stop_words, 1), out)


def row_token_counts(df: DataFrame, text: str, stop_words: Sequence[str] = (),
                     min_length: int = 2) -> DataFrame:
    """One row per input row and distinct token, keeping the row's columns.

    The text column is replaced by its cleaned form and ``token`` and ``n`` are added. Repeated
    input rows stay separate; rows without tokens give nothing. No shuffle is needed.
    """
    # Cleaned before the bag is laid out in rows, so once a text and not once a token.
    cleaned = df.withColumn(text, T.clean_text(F.col(text)))
    bagged = with_bag(cleaned, T.drop_tokens(T.space_tokens(F.col(text)), stop_words, min_length), "_bag")
    # An inner inline would make Spark test for empty bags at the scan, where it builds each bag many times over.
    return bagged.select(*df.columns, F.inline_outer("_bag")).where(F.col("token").isNotNull())


def concat_documents(df: DataFrame, doc: str, text: str, order: Sequence[str]) -> DataFrame:
    """One row per document: its cleaned texts joined with single spaces in a fixed order.

    Rows are ordered by ``order`` and then by the cleaned text (code points); NULL texts are
    skipped and a document with only NULLs gets ''. The output row holds the whole document,
    so this is for reports; counting never builds it.
    """
    cleaned = T.clean_text(F.col(text))
    entry = F.struct(*[F.col(c) for c in order], cleaned.alias("_text"))
    rows = df.select(doc, F.when(cleaned.isNotNull(), entry).alias("_e"))
    grouped = rows.groupBy(doc).agg(F.collect_list("_e").alias("_es"))
    joined = F.array_join(F.transform(F.array_sort("_es"), lambda e: e["_text"]), " ")
    return grouped.select(doc, joined.alias("text"))
