"""Top-k per group.

Ranking uses ``row_number`` over a window partitioned by the group with a filter on the rank.
Spark plans this as a ``WindowGroupLimit`` that keeps only the best k rows per group on the map
side before the shuffle, so a huge group never reaches one task in full.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ORDERS = ("descending", "ascending")


def _cols(names: str | Sequence[str]) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def top_n(df: DataFrame, group: str | Sequence[str], weight: str, n: int = 15,
          order: str = "descending", tie_break: Sequence[Column | str] = ("token",),
          round_to: int | None = 12, rank_col: str = "rank") -> DataFrame:
    """The ``n`` highest (or lowest) weighted rows per group, with a 1-based rank.

    Rows with a NULL weight are left out. Weights are compared after rounding to ``round_to``
    decimals, so floating-point noise cannot reorder ties; ties break on ``tie_break``
    ascending in code-point order, whatever the weight order.
    """
    if order not in ORDERS:
        raise ValueError(f"order must be one of {ORDERS}, got {order!r}")
    if n < 1:
        raise ValueError("n must be at least 1")
    key = F.round(F.col(weight), round_to) if round_to is not None else F.col(weight)
    key = key.desc() if order == "descending" else key.asc()
    ties = [F.col(t).asc_nulls_last() if isinstance(t, str) else t for t in tie_break]
    w = Window.partitionBy(*_cols(group)).orderBy(key, *ties)
    ranked = df.where(F.col(weight).isNotNull()).withColumn(rank_col, F.row_number().over(w))
    return ranked.where(F.col(rank_col) <= n)
