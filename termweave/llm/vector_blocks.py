"""Meet every query vector with every row vector, in pairs of bounded blocks.

Both tables are dealt by a hash of their ids into blocks of a bounded size, and each pair of blocks is
one group of a cogrouped Arrow function. Neither table is ever held whole, and a frequent key (such as
a label) only gives more blocks. Every row meets each query once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUERY_BLOCK = 2048
ROW_BLOCK = 16384


def is_finite(vector: Column) -> Column:
    """Whether a vector is there and so are all its components, each a finite number."""
    fine = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.coalesce(fine, F.lit(False))


def one_per_id(rows: DataFrame) -> DataFrame:
    """Of rows with one ``id``, the one whose other columns are smallest; null ids go."""
    others = [c for c in rows.columns if c != "id"]
    return (rows.where("id IS NOT NULL").groupBy("id").agg(F.min(F.struct(*others)).alias("_least"))
            .select("id", *[F.col(f"_least.{c}").alias(c) for c in others]))


def numbers(table: pa.Table, name: str) -> np.ndarray:
    return table.column(name).to_numpy()


def matrix(table: pa.Table, name: str, dtype: type = np.float64) -> np.ndarray:
    """A column of equally long vectors, one per row."""
    flat = table.column(name).combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.astype(dtype, copy=False).reshape(table.num_rows, len(flat) // max(1, table.num_rows))


def best_places(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, highest first, ties to smaller ids."""
    places = np.arange(len(scores))
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        places = np.flatnonzero(scores >= least)
    return places[np.lexsort((ids[places], -scores[places]))[:k]]


def renewed(df: DataFrame) -> DataFrame:
    """The same table with columns of its own, so that it can be grouped with another one of the same origin."""
    return df.select(*[F.col(c).alias(c) for c in df.columns])


def meet(queries: DataFrame, rows: DataFrame, keys: Sequence[str], judge: Callable[[pa.Table, pa.Table], pa.Table], schema: str,
         query_block: int = QUERY_BLOCK, row_block: int = ROW_BLOCK) -> DataFrame:
    """``judge(queries, rows)`` over all pairs of blocks that agree in ``keys``; both tables have an ``id``.

    One of the two blocks may be empty.
    """
    keys = list(keys)
    blocks = lambda df, name, size: df.groupBy(*keys).agg(F.ceil(F.count("*") / size).alias(name))
    sizes = blocks(queries, "query_blocks", query_block).join(blocks(rows, "row_blocks", row_block), keys)
    place = lambda n: F.pmod(F.xxhash64("id"), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        own_name, other_name = own.removesuffix("s"), other.removesuffix("s")
        return df.join(sizes, keys).select(*df.columns, place(own).alias(own_name), every(other).alias(other_name))

    pair = [*keys, "query_block", "row_block"]
    return (renewed(dealt(queries, "query_blocks", "row_blocks")).groupBy(*pair)
            .cogroup(dealt(rows, "row_blocks", "query_blocks").groupBy(*pair)).applyInArrow(judge, schema))
