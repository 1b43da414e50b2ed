"""What vocabularies share, estimated from stored sketches.

A theta sketch stands for a set of tokens. Sketches of one document merge into that of all its tokens, so new
rows are added without reading earlier ones again, and adding the same rows twice changes nothing. Sets of up to
2**LG_ENTRIES tokens are exact; beyond, an estimate is off by about 0.8% of the two sets' union (one standard deviation).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from termweave.operators.batched import BatchedTable

LG_ENTRIES = 14


def sketch_tokens(tokens: DataFrame, doc: str, token: str = "token") -> DataFrame:
    """``(doc, sketch)`` from one row per token occurrence; partial sketches are built before the shuffle."""
    return tokens.groupBy(doc).agg(F.theta_sketch_agg(token, LG_ENTRIES).alias("sketch"))


def sketch_table(path: str, doc: str) -> BatchedTable:
    """A stored table of sketches that grows by batches."""
    schema = StructType().add(doc, "string").add("sketch", "binary")
    return BatchedTable(path, schema, lambda rows: rows.groupBy(doc).agg(F.theta_union_agg("sketch", LG_ENTRIES).alias("sketch")))


def vocabulary_overlaps(sketches: DataFrame, doc: str, names: Sequence[str]) -> DataFrame:
    """``(<doc>_a, <doc>_b, shared, only_a, only_b)`` for every two of the named documents that have tokens.

    Each sketch is sent to the pairs that its document is part of, and the two of a pair meet there.
    """
    a, b = f"{doc}_a", f"{doc}_b"
    other = F.explode(F.array(*[F.lit(n) for n in names])).alias("_other")
    sides = sketches.select(doc, "sketch", other).where(F.col(doc) != F.col("_other")) \
        .select(F.least(doc, "_other").alias(a), F.greatest(doc, "_other").alias(b), "sketch", (F.col(doc) < F.col("_other")).alias("_first"))
    of_side = lambda first: F.max(F.when(F.col("_first") == first, F.col("sketch")))
    pairs = sides.groupBy(a, b).agg(of_side(True).alias("_a"), of_side(False).alias("_b")).where("_a IS NOT NULL AND _b IS NOT NULL")
    size = lambda sketch: F.theta_sketch_estimate(sketch)
    return pairs.select(a, b, size(F.theta_intersection("_a", "_b")).alias("shared"),
                        size(F.theta_difference("_a", "_b")).alias("only_a"), size(F.theta_difference("_b", "_a")).alias("only_b"))
