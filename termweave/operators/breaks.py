"""Natural breaks: the classes of a column's values with the least variation within them.

Fisher's exact programme works in layers. Layer c holds, for every value, the least sum of squares of
c classes that end there; the last class begins after an end of layer c - 1, and that end never moves
left as the value moves right. So a layer can be solved in pieces:

1. The distinct values are cut into slices of sorted neighbours, with running sums.
2. Each slice proposes its best earlier end for the last value of every slice. The best proposals show
   which slices the ends of one slice can come from: about two pairs of slices per slice in all.
3. Each pair is solved in a task of its own, by halving, and every value keeps its least total.

The driver holds a few numbers for each slice, never the values; a task holds two slices. Columns with no more
values than one slice are solved at once. Sums are kept around the mean and in extended precision,
stored as pairs of doubles.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweave.lake import Lake

SLICE = 20_000
_SUMS = ("weight", "linear", "square")
_EXACT = [f"{name}_{part}" for name in (*_SUMS, "best") for part in ("high", "low")]
_STATE = "slice int, at long, value double, " + ", ".join(f"{c} double" for c in _EXACT) + ", back long"


def _running_sums(values: np.ndarray, weights: np.ndarray, mean: np.longdouble) -> np.ndarray:
    """Sums of weights, deviations from ``mean`` and their squares, up to and including each value."""
    w = np.asarray(weights, dtype=np.longdouble)
    x = np.asarray(values, dtype=np.longdouble) - mean
    return np.cumsum([w, w * x, w * x * x], axis=1)


def _within(sums: np.ndarray) -> np.ndarray:
    """Squared deviations from their own mean of values with these sums."""
    return np.maximum(sums[2] - sums[1] * sums[1] / sums[0], 0)


def _best_ends(ends_at: np.ndarray, ends: np.ndarray, best: np.ndarray, at: np.ndarray,
               sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least total for each value of ``at``, and the place in ``ends_at`` where the class before ends.

    ``best`` holds the totals of the earlier ends and ``ends`` their running sums. Values without an
    earlier end get an infinite total.
    """
    totals, places = np.full(len(at), np.inf, np.longdouble), np.zeros(len(at), dtype=np.int64)
    last_before = np.searchsorted(ends_at, at) - 1
    ranges = [(int(np.searchsorted(last_before, 0)), len(at) - 1, 0, len(ends_at) - 1)]
    while ranges:
        low, high, first, last = ranges.pop()
        if low > high:
            continue
        j = (low + high) // 2
        s = slice(first, min(last, int(last_before[j])) + 1)
        candidates = best[s] + _within(sums[:, j, None] - ends[:, s])
        places[j] = first + int(np.argmin(candidates))
        totals[j] = candidates[places[j] - first]
        ranges += [(low, j - 1, first, places[j]), (j + 1, high, places[j], last)]
    return totals, places


def fisher_breaks(values: Sequence[float], weights: Sequence[float], k: int) -> list[float]:
    """Upper bounds of the ``k`` classes minimising the within-class sum of squares.

    ``values`` are distinct and sorted; ``weights`` count how often each occurs. With ``k`` or
    fewer values each value is its own class. Takes O(k n log n) time.
    """
    n = len(values)
    if n <= k:
        return [float(v) for v in values]
    w = np.asarray(weights, dtype=np.longdouble)
    sums = _running_sums(values, w, (w * np.asarray(values, dtype=np.longdouble)).sum() / w.sum())
    at, best, back = np.arange(n), _within(sums), []
    for c in range(1, k):
        best[c:], places = _best_ends(at[c - 1:], sums[:, c - 1:], best[c - 1:], at[c:], sums[:, c:])
        back.append(np.concatenate([np.zeros(c, dtype=np.int64), places + c - 1]))
    ends = [n - 1]
    for ends_before in reversed(back):
        ends.append(int(ends_before[ends[-1]]))
    return [float(values[e]) for e in reversed(ends)]


def _halves(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    high = numbers.astype(np.float64)
    return high, (numbers - high).astype(np.float64)


def _number(table: pa.Table, name: str) -> np.ndarray:
    return table[f"{name}_high"].to_numpy().astype(np.longdouble) + table[f"{name}_low"].to_numpy()


def _state(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places, running sums and totals of a slice."""
    return table["at"].to_numpy(), np.stack([_number(table, name) for name in _SUMS]), _number(table, "best")


def _with_exact(columns: dict[str, np.ndarray], **numbers: np.ndarray) -> pa.Table:
    for name, number in numbers.items():
        columns[f"{name}_high"], columns[f"{name}_low"] = _halves(number)
    return pa.table(columns)


def _first_layer(spark, lake: Lake, summary: DataFrame, slice_size: int) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """Slices with running sums and the totals of one class; places and running sums of each slice's last value."""
    whole = summary.agg(F.count("*").alias("n"), (F.sum(F.col("value") * F.col("weight")) / F.sum("weight")).alias("mean")).first()
    mean = np.longdouble(whole.mean)
    cut = summary.repartitionByRange(-(-whole.n // slice_size), "value").withColumn("slice", F.spark_partition_id())
    cut = lake.store(spark, cut, "breaks", "slices")

    def sums_of(table: pa.Table) -> tuple[pa.Table, np.ndarray]:
        table = table.sort_by("value")
        return table, _running_sums(table["value"].to_numpy(), table["weight"].to_numpy(), mean)

    def total(table: pa.Table) -> pa.Table:
        sums = sums_of(table)[1][:, -1:]
        return _with_exact({"slice": table["slice"].to_numpy()[:1], "n": np.array([table.num_rows])}, **dict(zip(_SUMS, sums)))

    exact = ", ".join(f"{c} double" for c in _EXACT[:6])
    totals = cut.groupBy("slice").applyInArrow(total, f"slice int, n long, {exact}").toArrow().sort_by("slice")
    last_at = np.cumsum(totals["n"].to_numpy()) - 1
    last_sums = np.cumsum([_number(totals, name) for name in _SUMS], axis=1)
    before = {int(s): (int(last_at[i]) + 1 - int(n), last_sums[:, i - 1] if i else np.zeros(3, np.longdouble))
              for i, (s, n) in enumerate(zip(totals["slice"].to_numpy(), totals["n"].to_numpy()))}
    order = {s: i for i, s in enumerate(before)}

    def begin(table: pa.Table) -> pa.Table:
        table, sums = sums_of(table)
        s = int(table["slice"][0].as_py())
        first, earlier = before[s]
        sums = sums + earlier[:, None]
        n = table.num_rows
        return _with_exact({"slice": np.full(n, order[s], np.int32), "at": first + np.arange(n), "value": table["value"].to_numpy()},
                           **dict(zip(_SUMS, sums)), best=_within(sums)).append_column("back", pa.nulls(n, pa.int64()))

    return lake.store(spark, cut.groupBy("slice").applyInArrow(begin, _STATE), "breaks", "layer_1"), last_at, last_sums


def _sliced_breaks(summary: DataFrame, k: int, slice_size: int) -> list[float]:
    """``fisher_breaks`` of a table ``(value, weight)`` with more than ``k`` distinct values."""
    spark = summary.sparkSession
    lake = Lake.fresh(spark, "natural_breaks")
    layer, last_at, last_sums = _first_layer(spark, lake, summary, slice_size)
    layers = [layer]
    least = F.min(F.struct("best_high", "best_low", "back")).alias("least")
    for c in range(1, k):
        def propose(table: pa.Table) -> pa.Table:
            """The slice's best earlier end for the last value of every slice; the first c - 1 values end no c classes."""
            at, sums, best = _state(table.sort_by("at"))
            open_ = at >= c - 1
            at, sums, best = at[open_], sums[:, open_], best[open_]
            totals, places = _best_ends(at, sums, best, last_at, last_sums)
            found = np.flatnonzero(np.isfinite(totals))
            return _with_exact({"slice": found.astype(np.int32), "back": at[places[found]]}, best=totals[found])

        proposals = layer.groupBy("slice").applyInArrow(propose, "slice int, back long, best_high double, best_low double")
        ends = {r.slice: r.least.back for r in proposals.groupBy("slice").agg(least).collect()}
        if c == k - 1:
            break
        pairs, first = [], 0
        for s in range(len(last_at)):
            if s in ends:
                last = max(first, int(np.searchsorted(last_at, ends[s])))
                pairs += [(s, earlier) for earlier in range(first, last + 1)]
                first = last
        pairs = spark.createDataFrame(pairs, "slice int, earlier int")

        def solve(now: pa.Table, earlier: pa.Table) -> pa.Table:
            """Totals of c + 1 classes for one slice's values, with earlier ends from one slice."""
            now, (ends_at, end_sums, best) = now.sort_by("at"), _state(earlier.sort_by("at"))
            at, sums, _ = _state(now)
            open_ = ends_at >= c - 1
            totals, places = _best_ends(ends_at[open_], end_sums[:, open_], best[open_], at, sums)
            found = np.isfinite(totals)
            kept = {name: now[name].to_numpy()[found] for name in ("slice", "at", "value", *_EXACT[:6])}
            high, low = _halves(totals[found])
            return pa.table(kept | {"best_high": high, "best_low": low, "back": ends_at[open_][places[found]]})

        earlier = layer.select(*[F.col(name).alias(name) for name in layer.columns if name != "slice"], F.col("slice").alias("earlier")).join(pairs, "earlier")
        solved = (layer.join(pairs, "slice").groupBy("slice", "earlier")
                  .cogroup(earlier.groupBy("slice", "earlier")).applyInArrow(solve, _STATE))
        fixed = ["slice", "at", "value", *_EXACT[:6]]
        layer = lake.store(spark, solved.groupBy(*fixed).agg(least).select(*fixed, "least.*"), "breaks", f"layer_{c + 1}")
        layers.append(layer)

    places = [int(last_at[-1]), int(ends[len(last_at) - 1])]
    for layer in reversed(layers[1:]):
        places.append(layer.where(F.col("at") == places[-1]).first().back)
    return sorted(r.value for r in layers[0].where(F.col("at").isin(places)).select("value").collect())


def natural_break_bounds(df: DataFrame, value: str, k: int = 5, weight: str | None = None,
                         slice_size: int = SLICE) -> list[float]:
    """Fisher natural-break upper bounds of a column, equal values sharing a class.

    Every row counts once, or by its ``weight``. NULL and NaN take no part.
    """
    w = F.count(F.lit(1)) if weight is None else F.sum(weight)
    summary = (df.select(F.col(value).cast("double").alias("value"), *([] if weight is None else [weight]))
               .where("value IS NOT NULL AND NOT isnan(value)").groupBy("value").agg(w.cast("double").alias("weight")))
    few = summary.orderBy("value").limit(max(k, slice_size) + 1).collect()
    if len(few) <= max(k, slice_size):
        return fisher_breaks([r.value for r in few], [r.weight for r in few], k)
    return _sliced_breaks(summary, k, slice_size)


def break_class(c: Column, bounds: Sequence[float]) -> Column:
    """Class number (1 = lowest) of a value given the classes' inclusive upper bounds."""
    if not bounds:
        return F.lit(None).cast("int")
    out = None
    for i, b in enumerate(bounds[:-1], start=1):
        cond = c.cast("double") <= F.lit(float(b))
        out = F.when(cond, F.lit(i)) if out is None else out.when(cond, F.lit(i))
    last = F.lit(len(bounds))
    return (last if out is None else out.otherwise(last)).cast("int")


def classify_natural_breaks(df: DataFrame, value: str, k: int = 5,
                            weight: str | None = None, out_col: str = "break_class") -> DataFrame:
    """Add ``break_class`` for ``value`` from its natural breaks; NULL values get NULL."""
    bounds = natural_break_bounds(df, value, k, weight)
    return df.withColumn(out_col, F.when(F.col(value).isNotNull(),
                                         break_class(F.col(value), bounds)))
