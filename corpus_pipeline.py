"""Prepare a training corpus: from raw documents to a mixture of sources.

``STAGES`` lists the steps in order. Each takes the session, the documents that the step before
left and the folder of source tables, and returns a DataFrame; all but the last return the columns of
``documents``. ``run`` stores every step's result as Parquet in the shared folder and reads it
back for the next, so that a lost executor costs one step's work at most.

Steps tell rows apart by a hash of what is in them, so a ``doc_id`` may repeat or be null. Columns beyond those of
``documents`` pass through unchanged, whatever their names.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.lake import Lake
from termweave.llm.decontamination import find_benchmark_items
from termweave.llm.jobs import MIX_SHARE, SOURCE_WEIGHTS
from termweave.llm.language import UNKNOWN, identify_languages, learn_languages
from termweave.llm.near_duplicates import group_near_duplicates
from termweave.llm.personal_data import free_name, replace_personal_data
from termweave.llm.source_mix import cut_texts, mix_sources
from termweave.sources.tables import source_table

CLEAR_LANGUAGE = 0.4       # least share of a text's leading language
COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def with_other_columns(stage: Stage) -> Stage:
    """A step that sees other columns under neutral names, so that they can't clash with its own.

    A column that the step adds gives way: it gets underscores until its name is free.
    """
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
        neutral = {c if c in COLUMNS else f"other_{i}": c for i, c in enumerate(docs.columns)}
        # Renamed only where needed: Spark shuffles a renamed table twice where it is joined twice.
        result = stage(spark, docs if [*neutral] == docs.columns else docs.toDF(*neutral), source_dir)
        names = []
        for c in result.columns:
            names.append(neutral.get(c) or free_name(c, [*docs.columns, *names]))
        return result if names == result.columns else result.toDF(*names)

    return run_stage


def join_once(rows: DataFrame, chosen: DataFrame) -> DataFrame:
    """Rows joined with ``chosen`` on ``row``, a hash that equal rows share; of equal rows, one stays.

    Only rows that do repeat are sorted. The hint keeps the other texts from it.
    """
    chosen = chosen.join(rows.groupBy("row").agg(F.count("*").alias("n")), "row")
    chosen = Lake.fresh(rows.sparkSession, "corpus").store(rows.sparkSession, chosen, "corpus", "chosen")
    join = lambda which: rows.join(chosen.where(which).drop("n").hint("shuffle_hash"), "row")
    return join("n = 1").unionByName(join("n > 1").dropDuplicates(["row"]))


@with_other_columns
def keep_clear_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents without a letter and those in which no language clearly leads."""
    languages = identify_languages(docs, "text", learn_languages(docs.select("text", "lang")), docs.columns)
    return languages.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= CLEAR_LANGUAGE)).select(*docs.columns)


@with_other_columns
def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Of near copies and repeated rows, keep one: a document with the smallest id."""
    rows = docs.withColumn("row", F.xxhash64("doc_id", "text"))
    groups = group_near_duplicates(rows, "row", "text").select("row", "component_id").distinct()
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    first = rows.select("row", "doc_id").distinct().join(groups, "row").groupBy("component_id").agg(F.min_by("row", order).alias("row"))
    return join_once(rows, first.select("row")).select(*docs.columns)


@with_other_columns
def drop_leaked_items(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item. The hint keeps whole texts from being sorted."""
    rows = docs.withColumn("row", F.xxhash64("doc_id", "text"))
    leaked = find_benchmark_items(rows, source_table(spark, source_dir, "benchmark"), "row", "text", "item_id", "text")
    return rows.join(leaked.select("row").distinct().hint("shuffle_hash"), "row", "left_anti").select(*docs.columns)


@with_other_columns
def remove_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace personal data in texts by its kind; ``n_chars`` follows."""
    return replace_personal_data(docs, "text").withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


@with_other_columns
def mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The words that the mixture takes: a row for every piece of a document that a slot holds.

    ``text`` is the piece, and ``n_chars`` follows. ``shard`` and ``pass`` say where it goes, ``from_word`` and
    ``words`` where it stood. ``size``, ``taken`` (words of the whole document, equal rows together) and ``target``
    (of its source) repeat.
    """
    rows = docs.withColumn("row", F.xxhash64(*docs.columns))
    _, taken = mix_sources(rows, "row", "text", "source", SOURCE_WEIGHTS, MIX_SHARE)
    pieces = taken.groupBy("row").agg(F.first("size").alias("size"), F.first("target").alias("target"), F.sum("words").alias("taken"),
                                      F.collect_list(F.struct("shard", "pass", "from_word", "words")).alias("pieces"))
    cut = cut_texts(join_once(rows, pieces), "text", "pieces").withColumn("n_chars", F.length("text").cast("long"))
    return cut.select(*docs.columns, "size", "target", "taken", "shard", "pass", "from_word", "words")


STAGES = [
    ("language", keep_clear_languages),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark leaks", drop_leaked_items),
    ("personal data", remove_personal_data),
    ("mixture", mix),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The mixture of all documents of a source folder that pass every step."""
    docs, lake = source_table(spark, source_dir, "documents"), Lake.fresh(spark, "corpus")
    for name, stage in STAGES:
        docs = lake.store(spark, stage(spark, docs, source_dir), "corpus", name.replace(" ", "-"))
    return docs
