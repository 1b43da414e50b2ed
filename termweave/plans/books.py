"""Novels as a trial corpus: section labels, a bronze book table, per-book term weights.

Book lines come as strings with a line-number column ``_c0`` (its numeric value orders the lines
of a book). Heading lines (``VOLUME ...``, ``CHAPTER ...`` / ``Chapter ...``) are carried
forward to label each line with its section; the bronze table keeps the labelled lines. Token
counts use the English stop list with the same normalisation as the contract descriptions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.lake import Lake
from termweave.operators import counting, profiling, scoring, sections, weighting
from termweave.operators.wordcloud import word_frequencies
from termweave.plans import contracts as K
from termweave.plans.text_model import top_terms_by_scheme
from termweave.sources.tables import source_table

LANG = "en"
BOOK_WEIGHT_COLUMNS = ["book", "token", "n", "global_n", "total", "tf", "p_ij", "idf", "tf_idf",
                       "entropy_weight", "tf_ent"]
CHAPTER = ["book", "chapter"]
CHAPTER_WEIGHT_COLUMNS = [*CHAPTER, "token", "n", "total", "tf", "idf", "tf_idf", "entropy_weight",
                          "tf_ent"]


def book_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return source_table(spark, source_dir, "book_lines")


BRONZE_COLUMNS = ["text", "book", "chapter"]


def bronze_books(labelled: DataFrame) -> DataFrame:
    """Kept lines as ``_c0, text, book, chapter``."""
    return labelled.where("kept").select("_c0", "text", "book", F.col("section").alias("chapter"))


class BookModel:
    """Bronze lines, counts and weights of one run, stored as they are first needed."""

    def __init__(self, spark: SparkSession, source_dir: str, job: str):
        self.spark, self.source_dir = spark, source_dir
        self.lake = Lake.fresh(spark, job)
        self._tables: dict[str, DataFrame] = {}

    def bronze(self) -> DataFrame:
        if "bronze" not in self._tables:
            labelled = sections.label_book_lines(book_lines(self.spark, self.source_dir))
            self._tables["bronze"] = self.lake.store(self.spark, bronze_books(labelled),
                                                     "bronze", "books")
        return self._tables["bronze"]

    def counts(self) -> DataFrame:
        if "counts" not in self._tables:
            stops = K.stop_words(self.spark, self.source_dir, LANG)
            c = counting.doc_token_counts(self.bronze(), "book", "text", stops)
            self._tables["counts"] = self.lake.store(self.spark, c, "silver", "book_token_counts")
        return self._tables["counts"]

    def weights(self) -> DataFrame:
        if "weights" not in self._tables:
            w = weighting.weigh_terms(self.counts(), "book", schemes=("tf_idf", "tf_ent"))
            self._tables["weights"] = self.lake.store(self.spark, w.select(*BOOK_WEIGHT_COLUMNS),
                                                      "gold", "book_weights")
        return self._tables["weights"]

    def chapter_weights(self) -> DataFrame:
        """Weights with each chapter of each book as its own document."""
        if "chapter_weights" not in self._tables:
            stops = K.stop_words(self.spark, self.source_dir, LANG)
            counts = counting.doc_token_counts(self.bronze(), CHAPTER, "text", stops)
            counts = self.lake.store(self.spark, counts, "silver", "chapter_token_counts")
            w = weighting.weigh_terms(counts, CHAPTER, schemes=("tf_idf", "tf_ent"))
            self._tables["chapter_weights"] = self.lake.store(
                self.spark, w.select(*CHAPTER_WEIGHT_COLUMNS), "gold", "chapter_weights")
        return self._tables["chapter_weights"]


# ---------------------------------------------------------------------------------- queries

def fill_markers(spark: SparkSession, source_dir: str) -> DataFrame:
    lines = book_lines(spark, source_dir)
    filled = sections.fill_markers(
        lines, "book", F.col("_c0").try_cast("decimal(38,0)"), "text",
        {"volume": sections.VOLUME_PATTERN, "chapter_marker": sections.CHAPTER_PATTERN})
    return filled.select("_c0", "book", "text", "volume", "chapter_marker")


def label_sections(spark: SparkSession, source_dir: str) -> DataFrame:
    labelled = sections.label_book_lines(book_lines(spark, source_dir))
    return labelled.select("_c0", "book", "section", "kept")


def load_books_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    return BookModel(spark, source_dir, "books_bronze").bronze().select(*BRONZE_COLUMNS)


def chapters_per_book(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = sections.label_book_lines(book_lines(spark, source_dir))
    return bronze_books(rows).groupBy("book").agg(
        F.count_distinct("chapter").cast("bigint").alias("chapters"))


def book_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return BookModel(spark, source_dir, "book_token_counts").counts()


def book_term_weights(spark: SparkSession, source_dir: str) -> DataFrame:
    return BookModel(spark, source_dir, "book_term_weights").weights()


def book_top_terms(spark: SparkSession, source_dir: str, n: int = 15) -> DataFrame:
    return top_terms_by_scheme(BookModel(spark, source_dir, "book_top_terms").weights(),
                               "book", n)


def chapter_term_weights(spark: SparkSession, source_dir: str) -> DataFrame:
    return BookModel(spark, source_dir, "chapter_term_weights").chapter_weights()


def score_books_by_chapter(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of its own chapter's vocabulary each book line carries, under both schemes."""
    model = BookModel(spark, source_dir, "score_books_by_chapter")
    scores = scoring.score_texts_by(
        model.bronze(), model.chapter_weights(), ["_c0", *CHAPTER], CHAPTER,
        scoring.raw_tokens("text"), {"score_tf_idf": "tf_idf", "score_tf_ent": "tf_ent"})
    return model.lake.store(spark, scores, "gold", "line_scores")


def book_tf_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    weights = BookModel(spark, source_dir, "book_tf_histogram").weights()
    return profiling.tf_histogram(weights, "book")


def book_word_frequencies(spark: SparkSession, source_dir: str) -> DataFrame:
    model = BookModel(spark, source_dir, "book_word_frequencies")
    return word_frequencies(model.bronze(), "book", "text",
                            K.stop_words(spark, source_dir, LANG))


def chapter_top_terms(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most chapter-specific tokens (by tf-ent) of every labelled chapter."""
    from termweave.operators.ranking import top_n
    weights = chapter_term_weights(spark, source_dir)
    top = top_n(weights, ["book", "chapter"], "tf_ent", n)
    return top.select("book", "chapter", F.col("rank").cast("int"), "token",
                      F.col("tf_ent").alias("weight"))
