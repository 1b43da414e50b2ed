"""Mine hard negatives: rows of another label that an anchor takes for nearly as good as its positives.

A positive sets a window of scores, from ``low`` to ``high`` percent of its own; its hard negatives are the
best rows in it. Windows of one anchor overlap, so none is searched by itself (slot-decomposed selection):

1. An anchor's positives are its best rows of the same label.
2. The upper limits of their windows split all scores into disjoint slots. Every block of rows lists the best
   ``k`` rows of each slot, and lists of several blocks merge into one of the same size.
3. The best rows up to a positive's limit are the best of its slot and all lower ones, merged in
   descending order. Those above its lower limit are the answer.

Scores are inner products of whole numbers, thus exact. Rows without an id, a label or a vector take no part,
and only vectors of one length are compared. Of rows with the same id one counts: the one with the smallest label, then vector.
An anchor without positives, and a window without rows, give nothing; a negative score has an empty window.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from termweave.lake import Lake
from termweave.llm.vector_blocks import best_places, matrix, meet, numbers, one_per_id

QUERIES_AT_ONCE = 256      # scores held at once: these times a block of rows


def _scores(queries: pa.Table, rows: pa.Table):
    """(place, scores against all rows) of each query."""
    if rows.num_rows == 0:
        return
    asked, all_rows = matrix(queries, "vector"), matrix(rows, "vector").T
    for first in range(0, len(asked), QUERIES_AT_ONCE):
        yield from enumerate(asked[first:first + QUERIES_AT_ONCE] @ all_rows, first)


def _table(found: list[tuple[np.ndarray, ...]], names: list[str]) -> pa.Table:
    columns = zip(*found) if found else [[np.zeros(0)]] * len(names)
    return pa.table({name: np.concatenate(list(c)).astype(np.int64) for name, c in zip(names, columns)})


def _best_of_label(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def judge(queries: pa.Table, rows: pa.Table) -> pa.Table:
        asked, ids, found = numbers(queries, "id"), numbers(rows, "id"), []
        for q, scores in _scores(queries, rows):
            others = np.flatnonzero(ids != asked[q])
            best = others[best_places(scores[others], ids[others], k)]
            found.append((np.full(len(best), asked[q]), ids[best], scores[best]))
        return _table(found, ["anchor_id", "positive_id", "positive_score"])

    return judge


def _best_of_slots(k: int, low: int, high: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The best rows of other labels in each slot; slot i holds scores below the upper limits of i positives."""

    def judge(queries: pa.Table, rows: pa.Table) -> pa.Table:
        asked, ids, found = numbers(queries, "id"), numbers(rows, "id"), []
        own, labels = numbers(queries, "label"), numbers(rows, "label")
        positives = queries.column("scores").to_pylist()
        for q, scores in _scores(queries, rows):
            limits = np.array(sorted(p for p in positives[q] if p >= 0), np.float64)
            if not len(limits):
                continue
            # Whole numbers, compared in hundredths: no rounding.
            fits = (100 * scores >= low * limits[0]) & (100 * scores <= high * limits[-1]) & (labels != own[q])
            places = np.flatnonzero(fits)
            places = places[np.lexsort((ids[places], -scores[places]))]
            slots = len(limits) - np.searchsorted(high * limits, 100 * scores[places], side="left")
            first = np.searchsorted(slots, slots, side="left")     # slots ascend as scores descend
            best = np.arange(len(slots)) - first < k
            places, slots = places[best], slots[best]
            found.append((np.full(len(places), asked[q]), slots, ids[places], scores[places]))
        return _table(found, ["anchor_id", "slot", "negative_id", "negative_score"])

    return judge


def mine_hard_negatives(anchors: DataFrame, rows: DataFrame, positives: int = 5, k: int = 3, low: int = 50, high: int = 95) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``: ``k`` negatives for each positive.

    Both tables have a long ``id``, a ``label`` (any whole number) and a ``vector`` of whole numbers; other columns
    are ignored. An anchor's positives are its ``positives`` best rows. Equal scores are ordered by id.
    """
    spark, lake = rows.sparkSession, Lake.fresh(rows.sparkSession, "hard-negatives")

    def usable(df: DataFrame, name: str) -> DataFrame:
        df = df.select("id", F.col("label").cast("long").alias("label"), "vector").where("label IS NOT NULL AND vector IS NOT NULL")
        return lake.store(spark, one_per_id(df).withColumn("length", F.size("vector")), "vectors", name)

    anchors, rows = usable(anchors, "anchors"), usable(rows, "rows")

    best_first = lambda score, other, *keys: Window.partitionBy(*keys).orderBy(F.desc(score), other)
    good = meet(anchors, rows, ["length", "label"], _best_of_label(positives), "anchor_id long, positive_id long, positive_score long")
    good = good.withColumn("place", F.row_number().over(best_first("positive_score", "positive_id", "anchor_id"))).where(F.col("place") <= positives)
    good = lake.store(spark, good, "vectors", "positives")

    limits = good.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list("positive_score").alias("scores"))
    slots = meet(anchors.join(limits, "id"), rows, ["length"], _best_of_slots(k, low, high),
                 "anchor_id long, slot long, negative_id long, negative_score long")
    in_slot = best_first("negative_score", "negative_id", "anchor_id", "slot")
    slots = slots.withColumn("rank", F.row_number().over(in_slot)).where(F.col("rank") <= k).drop("rank")

    # At most positives * k rows of an anchor meet its positives here.
    merged = slots.join(good, "anchor_id").where((F.col("slot") >= F.col("place")) & (F.col("negative_score") * 100 >= F.col("positive_score") * low)
                                                 & (F.col("negative_score") * 100 <= F.col("positive_score") * high))
    merged = merged.withColumn("rank", F.row_number().over(best_first("negative_score", "negative_id", "anchor_id", "positive_id"))).where(F.col("rank") <= k)
    return merged.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
