"""Jobs of the training-data operators over the tables of a source folder.

Each takes a session and the folder and returns its operator's result for a whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.lake import Lake
from termweave.llm import decontamination, exact_search, language, near_duplicates, neighbour_graphs, personal_data, source_mix, toxicity, url_filter
from termweave.sources.tables import source_table

# Site policy: host, beginning of the path, verdict.
URL_RULES = (("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block"))
SOURCE_WEIGHTS = [3, 1, 2]
MIX_SHARE = 1.5


def judged_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each page's address is allowed, and the rule that says so."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(source_table(spark, source_dir, "pages"), rules, "page_id", "url")


def personal_data_in_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document: counts, spans and scores."""
    return personal_data.summarize_personal_data(source_table(spark, source_dir, "documents"), "doc_id", "text")


def mixed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document a mixture of all sources takes."""
    docs = source_table(spark, source_dir, "documents")
    return source_mix.mix_sources(docs, "doc_id", "text", "source", SOURCE_WEIGHTS, MIX_SHARE)[0]


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return near_duplicates.group_near_duplicates(source_table(spark, source_dir, "documents"), "doc_id", "text")


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten vectors most like each hundredth one."""
    vectors = source_table(spark, source_dir, "embeddings").select(F.col("vec_id").alias("id"), exact_search.whole_numbers(F.col("embedding"), 1024).alias("vector"))
    return exact_search.search(vectors.where("id % 100 = 0"), vectors)


def approximate_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five vectors nearest each fiftieth one, from graphs over all vectors."""
    vectors = source_table(spark, source_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    index = Lake.fresh(spark, "neighbour-graphs").store(spark, neighbour_graphs.build_index(vectors), "gold", "index")
    return neighbour_graphs.search_index(index, vectors.where("id % 50 = 0"))


def leaked_benchmark_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, and which."""
    docs, items = source_table(spark, source_dir, "documents"), source_table(spark, source_dir, "benchmark")
    return decontamination.find_benchmark_items(docs, items, "doc_id", "text", "item_id", "text")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's language, learned from four of five folds of the labelled ones."""
    docs = source_table(spark, source_dir, "documents").withColumn("held_out", F.coalesce(language.fold("doc_id", 5) == 0, F.lit(False)))
    model = language.learn_languages(docs.where("NOT held_out").select("text", "lang"))
    return language.identify_languages(docs, "text", model, ["doc_id", "held_out"])


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's toxicity, learned from two of three folds of the labelled ones."""
    docs = source_table(spark, source_dir, "documents").withColumn("held_out", F.coalesce(language.fold("doc_id", 3) == 1, F.lit(False)))
    labels = source_table(spark, source_dir, "labels").select("doc_id", "toxic").where("toxic IS NOT NULL")
    lexicon = toxicity.learn_lexicon(docs.where("NOT held_out").select("doc_id", "text").join(labels, "doc_id"))
    scores = toxicity.score_toxicity(docs, "text", lexicon, ["doc_id", "held_out"])
    return scores.select("doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "hits")
