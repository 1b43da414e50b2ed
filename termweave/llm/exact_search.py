"""Exact top-k search by inner product, in three phases with a uniform threshold (after Cao and Wang, 2004).

A vector's components are cut into ``PARTS`` parts, and a score is the sum of the parts' scores.

1. Each block of rows lists the rows that are best in any part and resolves their scores. The k-th
   best of all lists is a safe cutoff: the true top k can't be below it.
2. Every query takes its cutoff back to the blocks. A score can only reach the cutoff if some part
   reaches its share of it, so each block collects the entries that do.
3. Their remaining parts are added, exactly, and the best k of all blocks are ranked.

Queries meet rows in blocks of bounded size: both are dealt out over a grid of tasks, so neither
side is held whole anywhere. Vectors are whole numbers and sums are exact. Only vectors of the same
length are compared. Rows with a null id or vector take no part; of several queries with one id the
smallest vector asks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from termweave.lake import Lake

PARTS = 4
QUERY_BLOCK = 1024
ROW_BLOCK = 4096
_LISTED = "query_id long, vec_id long, score long"


def whole_numbers(vector: Column, scale: int) -> Column:
    """floor(scale * x) of every component; null if the vector or a component is null or not finite."""
    fine = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.when(fine, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(column: pa.Array, i: int, cutoffs: bool = False) -> tuple[np.ndarray, ...]:
    entries = column[i].values
    ids = entries.field("id").to_numpy(zero_copy_only=False)
    vectors = entries.field("vector").flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(ids), -1)
    return (ids, vectors, entries.field("cutoff").to_numpy(zero_copy_only=False)) if cutoffs else (ids, vectors)


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:k]


def _scan(k: int, cutoffs: bool):
    """For each pair of blocks and each query, its k best rows among those listed (phase 1) or sufficient (phase 3)."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                asked, queries, *limits = _matrix(batch.column("queries"), i, cutoffs)
                ids, rows = _matrix(batch.column("rows"), i)
                width = max(1, -(-rows.shape[1] // PARTS))
                parts = [queries[:, a:a + width] @ rows[:, a:a + width].T for a in range(0, max(rows.shape[1], 1), width)]
                out = []
                for q in range(len(asked)):
                    if cutoffs:
                        share = limits[0][q] / len(parts)
                        entries = np.flatnonzero(np.any([p[q] >= share for p in parts], axis=0))
                    elif len(ids) > k + 1:
                        entries = np.unique(np.concatenate([np.argpartition(-p[q], k)[:k + 1] for p in parts]))
                    else:
                        entries = np.arange(len(ids))
                    entries = entries[ids[entries] != asked[q]]
                    scores = sum(p[q][entries] for p in parts)
                    if cutoffs:
                        entries, scores = entries[scores >= limits[0][q]], scores[scores >= limits[0][q]]
                    best = _best(ids[entries], scores, k)
                    out.append((np.full(len(best), asked[q]), ids[entries][best], scores[best].astype(np.int64)))
                columns = [np.concatenate([o[c] for o in out]).astype(np.int64) for c in range(3)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])

    return scan


def search(queries: DataFrame, rows: DataFrame, k: int = 10) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` highest scores of every query, ties to smaller ids.

    Both tables have a long ``id`` and a ``vector`` of whole numbers. A row with a query's own id is no match for it.
    """
    spark, lake = rows.sparkSession, Lake.fresh(rows.sparkSession, "search")
    usable = "id IS NOT NULL AND vector IS NOT NULL"
    rows = lake.store(spark, rows.select("id", "vector").where(usable), "search", "rows")
    queries = lake.store(spark, queries.where(usable).groupBy("id").agg(F.min("vector").alias("vector")), "search", "queries")
    row_blocks, query_blocks = max(1, -(-rows.count() // ROW_BLOCK)), max(1, -(-queries.count() // QUERY_BLOCK))

    dealt = lambda df, n, name, *more: (df.withColumn("length", F.size("vector")).groupBy("length", F.pmod(F.xxhash64("id"), F.lit(n)).alias(name))
                                        .agg(F.collect_list(F.struct("id", "vector", *more)).alias(f"{name}s")))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    # Spark takes repeated blocks for as small as one copy and would broadcast all copies of the queries.
    of_rows = dealt(rows, row_blocks, "row").select("length", "row", "rows", every(query_blocks).alias("query")).hint("merge")

    def pairs(asked: DataFrame, *more: str) -> DataFrame:
        blocks = dealt(asked, query_blocks, "query", *more).withColumnRenamed("querys", "queries")
        return blocks.select("length", "query", "queries", every(row_blocks).alias("row")).join(of_rows, ["length", "query", "row"]).select("queries", "rows")

    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = lambda found: found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
    cutoffs = ranked(pairs(queries).mapInArrow(_scan(k, False), _LISTED)).where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").cast("double").alias("cutoff"))
    limited = queries.join(cutoffs, "id", "left").withColumn("cutoff", F.coalesce("cutoff", F.lit(float("-inf"))))
    return ranked(pairs(limited, "cutoff").mapInArrow(_scan(k, True), _LISTED)).select("query_id", "rank", "vec_id", "score")
