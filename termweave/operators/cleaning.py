"""Dictionary-driven cleaning of raw, all-string tables.

A ``ColumnDictionary`` declares which (normalised) columns are integers, floats, categories,
free text and timestamps (grouped by their pattern). ``clean_table`` normalises the column
names and applies every rule in a single projection, so the whole table is cleaned in one
pass of generated code with no shuffle. Columns the dictionary does not name pass through.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweave.functions import cleaning as C

BLANK_PATTERN = r"(?U)^\s*\z"      # white space of any script, no-break spaces included


@dataclass(frozen=True)
class ColumnDictionary:
    """Column roles by normalised name; every field may be left empty."""

    ints: Sequence[str] = ()
    floats: Sequence[str] = ()
    categories: Sequence[str] = ()
    texts: Sequence[str] = ()
    timestamps: Mapping[str, Sequence[str]] = field(default_factory=dict)
    float_type: str = "double"

    def rules(self) -> dict[str, Column]:
        """Cleaning expression per declared column."""
        out: dict[str, Column] = {}
        for c in self.ints:
            out[c] = C.parse_int(c)
        for c in self.floats:
            out[c] = C.parse_float(c, self.float_type)
        for pattern, cols in self.timestamps.items():
            for c in cols:
                out[c] = C.parse_timestamp(c, pattern)
        for c in self.categories:
            out[c] = C.clean_category(c)
        return out


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename every column to its snake-case form, refusing empty or colliding names."""
    return df.toDF(*C.clean_names(df.columns))


def apply_dictionary(df: DataFrame, dictionary: ColumnDictionary) -> DataFrame:
    """Cast and clean the declared columns in one projection; text and others pass through."""
    rules = dictionary.rules()
    missing = sorted(set(rules) - set(df.columns))
    if missing:
        raise ValueError(f"dictionary names columns the table lacks: {missing}")
    return df.select(*[rules[c].alias(c) if c in rules else F.col(c) for c in df.columns])


def clean_table(df: DataFrame, dictionary: ColumnDictionary) -> DataFrame:
    """Normalise column names, then clean by the dictionary."""
    return apply_dictionary(normalize_column_names(df), dictionary)


def cleaning_losses(raw: DataFrame, dictionary: ColumnDictionary) -> DataFrame:
    """Per column with a rule: values missing, lost (text that the rule turns into nothing) and kept.

    ``top_lost`` is the most frequent lost value, the first in code-point order on a tie. An empty
    table gives zeros. Values are counted per column and lost value first, so only those counts
    are shuffled.
    """
    def judged(name: str, cleaned: Column) -> Column:
        value, typed = F.col(name), cleaned.cast("string")
        missing = value.isNull() | value.rlike(BLANK_PATTERN)
        lost = ~missing & (typed.isNull() | (typed == ""))
        return F.struct(F.lit(name).alias("column_name"), missing.alias("missing"),
                        F.when(lost, value).alias("value"))

    rules = dictionary.rules()
    values = raw.select(F.inline(F.array(*[judged(c, rule) for c, rule in rules.items()])))
    counts = values.groupBy("column_name", "missing", "value").agg(F.count(F.lit(1)).alias("n"))
    lost = F.col("value").isNotNull()

    def total(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    first = F.min(F.when(lost, F.struct((-F.col("n")).alias("n"), "value")))
    summary = counts.groupBy("column_name").agg(
        F.sum("n").alias("rows"), total(F.col("missing")).alias("missing"), total(lost).alias("lost"),
        total(~F.col("missing") & ~lost).alias("kept"), F.count("value").alias("lost_values"),
        first.alias("_first"))
    columns = raw.sparkSession.createDataFrame([(c,) for c in rules], "column_name string")
    numbers = ["rows", "missing", "lost", "kept", "lost_values"]
    return columns.join(summary, "column_name", "left").select(
        "column_name", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in numbers],
        F.col("_first.value").alias("top_lost"),
        F.coalesce(-F.col("_first.n"), F.lit(0)).cast("long").alias("top_lost_rows"))
