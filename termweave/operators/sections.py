"""Section labels for ordered lines: carry heading lines forward within each group.

A line matching a heading pattern becomes a marker that holds for every following line of the
same group (a book) until the next match. Spark has no implicit row order, so the caller names a
numeric position column.

Plan shape (a segmented scan): one book may hold a third of all lines, so the fill must not
put a whole book in one window partition. Positions are cut into fixed-width blocks. Within a
``(book, block)`` partition a window fills markers forward; each block's last marker is
carried into the following blocks through a small per-block table. Each task holds at most
one block, whatever the book size.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Heading patterns of the book corpus: a volume line starts with 'VOLUME', a chapter line with
# 'CHAPTER' or 'Chapter', case-sensitive and at the very first character.
VOLUME_PATTERN = "^VOLUME"
CHAPTER_PATTERN = "^(CHAPTER|Chapter)"

DEFAULT_BLOCK = 65536


def fill_markers(df: DataFrame, group: str, position: Column, text: str,
                 patterns: Mapping[str, str], block: int = DEFAULT_BLOCK) -> DataFrame:
    """Add one column per pattern holding the latest matching line at or before each line.

    ``position`` orders lines within a group (a numeric column expression). NULL text never
    matches; markers never cross groups. All input rows are kept.
    """
    pos, blk = "_pos", "_block"
    rows = df.withColumn(pos, position).withColumn(blk, F.floor(F.col(pos) / F.lit(block)))
    within = (Window.partitionBy(group, blk).orderBy(pos)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    hits = {name: F.col(text).rlike(pattern) for name, pattern in patterns.items()}
    # Per block: the last matching line of each kind, straight from the lines (a partial
    # aggregate, so this branch never repeats the windows below).
    ends = rows.groupBy(group, blk).agg(*[
        F.max_by(F.when(hit, F.col(text)), F.when(hit, F.col(pos))).alias(f"_{name}_end")
        for name, hit in hits.items()
    ])
    for name, hit in hits.items():
        rows = rows.withColumn(f"_{name}_local",
                               F.last(F.when(hit, F.col(text)), ignorenulls=True).over(within))
    # Carried into a block: the last marker among strictly earlier blocks of the same group.
    earlier = (Window.partitionBy(group).orderBy(blk)
               .rowsBetween(Window.unboundedPreceding, -1))
    carry = ends.select(group, blk, *[
        F.last(f"_{name}_end", ignorenulls=True).over(earlier).alias(f"_{name}_in")
        for name in patterns
    ])
    out = rows.join(carry, on=[group, blk], how="left")
    for name in patterns:
        out = out.withColumn(name, F.coalesce(F.col(f"_{name}_local"), F.col(f"_{name}_in")))
    drop = [pos, blk] + [f"_{n}_{s}" for n in patterns for s in ("local", "in")]
    return out.drop(*drop)


def section_label(volume: Column, chapter: Column, sep: str = "-") -> Column:
    """``volume-chapter`` when both exist, the chapter alone without a volume, NULL otherwise.

    A lone volume never forms a section, and a new volume does not reset the chapter.
    """
    return F.when(chapter.isNull(), F.lit(None).cast("string")) \
        .when(volume.isNull(), chapter) \
        .otherwise(F.concat(volume, F.lit(sep), chapter))


def label_book_lines(lines: DataFrame, position: str = "_c0", book: str = "book",
                     text: str = "text", block: int = DEFAULT_BLOCK) -> DataFrame:
    """Book lines with ``volume``, ``chapter_marker``, ``section`` and ``kept``.

    Lines are ordered by the numeric value of ``position``. ``kept`` marks lines whose text and
    section are both present: the lines a bronze book table keeps.
    """
    pos = F.col(position).try_cast("decimal(38,0)")
    filled = fill_markers(lines, book, pos, text,
                          {"volume": VOLUME_PATTERN, "chapter_marker": CHAPTER_PATTERN}, block)
    section = section_label(F.col("volume"), F.col("chapter_marker"))
    return filled.withColumn("section", section).withColumn(
        "kept", F.col(text).isNotNull() & F.col("section").isNotNull() & F.col(book).isNotNull())
