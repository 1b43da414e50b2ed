"""Per-class term weights of contract descriptions, and scores of descriptions against them.

Each product class is one document. The counts table is stored and read back before it is
weighted: weighting reads it several times (rows, document totals, token statistics, the
document count) and a stored copy turns those into cheap scans instead of recomputing the
tokenisation. Weight tables are stored too; scores read them by path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.functions import text as T
from termweave.lake import Lake
from termweave.operators import counting, profiling, scoring, weighting
from termweave.operators.ranking import top_n
from termweave.plans import contracts as K

DOC = "clase"
TEXT = "objeto_del_contrato_a_la_firma"
LANG = "es"
SCHEMES = ("tf_idf", "tf_ent")
COMBINATION = ["uid", DOC, "_text_key"]     # a description within its contract and class
TASK_ROWS = 50_000                          # wide rows that one task holds to compare or sort them
TFIDF_COLUMNS = ["clase", "token", "n", "global_n", "total", "tf", "p_ij", "idf", "tf_idf"]
TFENT_COLUMNS = ["clase", "token", "n", "global_n", "total", "tf", "p_ij", "entropy_weight",
                 "tf_ent"]
LOGENT_COLUMNS = ["clase", "token", "n", "global_n", "total", "tf", "p_ij", "entropy_weight",
                  "log_ent"]


class ClassModel:
    """Counts and weights of one run, stored in the run's lake as they are first needed."""

    def __init__(self, spark: SparkSession, source_dir: str, job: str,
                 cohort_rows: DataFrame | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self.lake = Lake.fresh(spark, job)
        self._cohort = cohort_rows
        self._tables: dict[str, DataFrame] = {}

    @property
    def cohort(self) -> DataFrame:
        if self._cohort is None:
            self._cohort = K.cohort(self.spark, self.source_dir)
        return self._cohort

    def store_cohort(self) -> DataFrame:
        """Store the cohort's modelling columns, for jobs that read them again and again."""
        self._cohort = self.lake.store(self.spark, K.training_rows(self.cohort), "silver", "cohort")
        return self._cohort

    def stop_words(self) -> DataFrame:
        return K.stop_words(self.spark, self.source_dir, LANG)

    def counts(self) -> DataFrame:
        if "counts" not in self._tables:
            c = counting.doc_token_counts(self.cohort, DOC, TEXT, self.stop_words())
            self._tables["counts"] = self.lake.store(self.spark, c, "silver", "class_token_counts")
        return self._tables["counts"]

    def weights(self) -> DataFrame:
        """All schemes in one table (tf_idf, tf_ent and log_ent share every aggregate)."""
        if "weights" not in self._tables:
            w = weighting.weigh_terms(self.counts(), DOC)
            self._tables["weights"] = self.lake.store(self.spark, w, "gold", "class_weights")
        return self._tables["weights"]

    def _scheme_table(self, scheme: str, columns: list[str]) -> DataFrame:
        """One scheme's weight table, from the all-scheme table if it exists, else the counts."""
        source = self._tables.get("weights")
        if source is None:
            source = weighting.weigh_terms(self.counts(), DOC, schemes=(scheme,))
        return self.lake.store(self.spark, source.select(*columns), "gold", f"class_{scheme}")

    def tfidf(self) -> DataFrame:
        if "tfidf" not in self._tables:
            self._tables["tfidf"] = self._scheme_table("tf_idf", TFIDF_COLUMNS)
        return self._tables["tfidf"]

    def tfent(self) -> DataFrame:
        if "tfent" not in self._tables:
            self._tables["tfent"] = self._scheme_table("tf_ent", TFENT_COLUMNS)
        return self._tables["tfent"]

    def model(self, scheme: str) -> DataFrame:
        return {"tf_idf": self.tfidf, "tf_ent": self.tfent}[scheme]()


def combinations(cohort_rows: DataFrame) -> DataFrame:
    """Distinct ``(uid, clase, description)`` combinations, keyed by a hash of the text.

    The 64-bit hash lets exploded tokens carry a short key instead of the whole description; it
    only has to tell apart the few texts of one contract.
    """
    distinct = cohort_rows.select("uid", DOC, TEXT).distinct()
    return distinct.withColumn("_text_key", F.xxhash64(TEXT))


def score_combinations(cohort_rows: DataFrame, weights: DataFrame, weight: str,
                       normalized: bool = False) -> DataFrame:
    """``uid, score`` per distinct combination whose class has weights."""
    combos = combinations(cohort_rows)
    toks = scoring.normalized_tokens(TEXT) if normalized else scoring.raw_tokens(TEXT)
    scored = scoring.score_texts(combos, weights, COMBINATION, DOC, toks, weight)
    return scored.select("uid", "score")


def scores_by_scheme(cohort_rows: DataFrame, weights: DataFrame, normalized: bool = False) -> DataFrame:
    """``scheme, uid, score`` per distinct combination whose class has weights, from one reading of the texts."""
    toks = scoring.normalized_tokens(TEXT) if normalized else scoring.raw_tokens(TEXT)
    scored = scoring.score_texts_by(combinations(cohort_rows), weights, COMBINATION, DOC, toks, {s: s for s in SCHEMES})
    long = F.inline(F.array(*[F.struct(F.lit(s).alias("scheme"), F.col(s).alias("score")) for s in SCHEMES]))
    return scored.select("uid", long).select("scheme", "uid", "score")


# ---------------------------------------------------------------------------------- queries

def class_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return ClassModel(spark, source_dir, "class_token_counts").counts()


def term_frequencies(spark: SparkSession, source_dir: str) -> DataFrame:
    counts = ClassModel(spark, source_dir, "term_frequencies").counts()
    return weighting.term_frequencies(counts, DOC)


def tf_idf(spark: SparkSession, source_dir: str) -> DataFrame:
    counts = ClassModel(spark, source_dir, "tf_idf").counts()
    return weighting.tf_idf(counts, DOC)


def token_entropy(spark: SparkSession, source_dir: str) -> DataFrame:
    counts = ClassModel(spark, source_dir, "token_entropy").counts()
    return weighting.token_entropy(counts, DOC)


def tf_ent(spark: SparkSession, source_dir: str) -> DataFrame:
    counts = ClassModel(spark, source_dir, "tf_ent").counts()
    return weighting.tf_ent(counts, DOC)


def log_ent(spark: SparkSession, source_dir: str) -> DataFrame:
    counts = ClassModel(spark, source_dir, "log_ent").counts()
    return weighting.log_ent(counts, DOC).select(*LOGENT_COLUMNS)


def class_tfidf_model(spark: SparkSession, source_dir: str) -> DataFrame:
    return ClassModel(spark, source_dir, "class_tfidf_model").tfidf()


def class_tfent_model(spark: SparkSession, source_dir: str) -> DataFrame:
    return ClassModel(spark, source_dir, "class_tfent_model").tfent()


def class_top_terms(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    weights = ClassModel(spark, source_dir, "class_top_terms").weights()
    return top_terms_by_scheme(weights, DOC, n)


def top_terms_by_scheme(weights: DataFrame, doc: str, n: int,
                        schemes: tuple[str, ...] = ("tf_idf", "tf_ent")) -> DataFrame:
    """Top ``n`` tokens per document under each scheme, stacked with a ``scheme`` column."""
    long = weights.select(doc, "token", F.inline(F.array(*[
        F.struct(F.lit(s).alias("scheme"), F.col(s).alias("weight")) for s in schemes])))
    top = top_n(long, ["scheme", doc], "weight", n)
    return top.select("scheme", doc, F.col("rank").cast("int"), "token", "weight")


def top_terms(spark: SparkSession, source_dir: str, n: int = 15,
              order: str = "ascending") -> DataFrame:
    weights = ClassModel(spark, source_dir, "top_terms").tfidf()
    top = top_n(weights, DOC, "tf_idf", n, order=order)
    return top.select(DOC, F.col("rank").cast("int"), "token", F.col("tf_idf").alias("weight"))


def tf_histogram_by_class(spark: SparkSession, source_dir: str) -> DataFrame:
    weights = ClassModel(spark, source_dir, "tf_histogram_by_class").tfidf()
    return profiling.tf_histogram(weights, DOC)


def approx_distinct_tokens_by_class(spark: SparkSession, source_dir: str) -> DataFrame:
    cohort_rows = K.cohort(spark, source_dir)
    toks = counting.explode_tokens(
        cohort_rows.select(DOC, TEXT), DOC, T.space_tokens(T.clean_text(F.col(TEXT))))
    toks = counting.remove_stop_words(toks.where(F.length("token") >= 2),
                                      K.stop_words(spark, source_dir, LANG))
    vocab = toks.groupBy(DOC).agg(profiling.approx_distinct("token").alias("vocabulary"))
    ids = cohort_rows.groupBy(DOC).agg(profiling.approx_distinct("uid").alias("contracts"))
    out = ids.join(vocab, on=DOC, how="left")
    return out.select(DOC, F.coalesce("vocabulary", F.lit(0)).cast("bigint").alias("vocabulary"),
                      F.col("contracts").cast("bigint"))


def score_with_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every cohort row (repeats kept) with its class's tf-idf weights."""
    model = ClassModel(spark, source_dir, "score_with_map")
    rows = K.training_rows(model.cohort)
    weights = model.tfidf()
    # Distinct combinations are scored by joins, then fanned back out to rows.
    combos = combinations(rows)
    scored = scoring.score_texts(combos, weights, COMBINATION, DOC,
                                 scoring.raw_tokens(TEXT), "tf_idf")
    keyed = rows.select("uid", DOC, F.xxhash64(TEXT).alias("_text_key"))
    return keyed.join(scored, COMBINATION).select("uid", DOC, "score")


def score_contracts_tfidf(spark: SparkSession, source_dir: str) -> DataFrame:
    model = ClassModel(spark, source_dir, "score_contracts_tfidf")
    scores = score_combinations(model.cohort, model.weights(), "tf_idf")
    return model.lake.store(spark, scores, "gold", "scores_tfidf")


def score_contracts_tfent(spark: SparkSession, source_dir: str) -> DataFrame:
    model = ClassModel(spark, source_dir, "score_contracts_tfent")
    scores = score_combinations(model.cohort, model.weights(), "tf_ent")
    return model.lake.store(spark, scores, "gold", "scores_tfent")


def score_rows_normalized(spark: SparkSession, source_dir: str) -> DataFrame:
    model = ClassModel(spark, source_dir, "score_rows_normalized")
    return scores_by_scheme(model.cohort, model.weights(), normalized=True)


def suggest_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """A product class for every description whose contract code names none.

    Descriptions are normalised like the vocabulary and compared with the tf-idf weights of all
    named classes.
    """
    model = ClassModel(spark, source_dir, "suggest_classes")
    unnamed = combinations(model.cohort.where(F.col(DOC) == K.NO_CLASS))
    named = model.tfidf().where(F.col(DOC) != K.NO_CLASS)
    found = scoring.suggest_groups(unnamed, named, ["uid", "_text_key"], DOC,
                                   scoring.normalized_tokens(TEXT), "tf_idf")
    return found.select("uid", F.col(DOC).alias("suggested_class"), "score", "runner_up_score")


def training_with_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    model = ClassModel(spark, source_dir, "training_with_scores")
    cohort = model.store_cohort()
    by_contract = cohort.repartition(task_count(cohort), "uid")
    scores = model.lake.store(spark, scores_by_scheme(by_contract, model.weights()), "gold", "scores")
    return attach_scores(cohort, scores).select("scheme", *K.TRAINING_COLUMNS, "score")


def task_count(rows: DataFrame) -> int:
    """Tasks for rows with descriptions, so that more rows give more tasks and not larger ones."""
    return max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // TASK_ROWS))


def distinct_rows(rows: DataFrame, tasks: int | None = None) -> DataFrame:
    """Distinct rows, dealt out by contract first: a task compares the rows of its own contracts only."""
    return rows.repartition(tasks or task_count(rows), "uid").distinct()


def attach_scores(training: DataFrame, scores: DataFrame) -> DataFrame:
    """Inner join on uid, distinct rows, score shifted by one so its logarithm is defined.

    Both sides are made distinct before they meet, so the wide joined rows need no comparison. They
    are dealt out alike, so each task joins what it has.
    """
    tasks = task_count(training)
    return add_scores(distinct_rows(training, tasks), distinct_rows(scores, tasks))


def add_scores(rows: DataFrame, scores: DataFrame) -> DataFrame:
    """Every row, repeats kept, with each of its contract's scores plus one."""
    return rows.join(scores, "uid").withColumn("score", F.col("score") + F.lit(1.0))


def doc_wordpunct_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return counting.doc_wordpunct_counts(K.cohort(spark, source_dir), DOC, TEXT,
                                         K.stop_words(spark, source_dir, LANG))


def row_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = K.training_rows(K.cohort(spark, source_dir))
    return counting.row_token_counts(rows, TEXT, K.stop_list(spark, source_dir, LANG))


def clean_text(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = K.raw_contracts(spark, source_dir)
    return raw.select("uid", T.clean_text(TEXT).alias("text"))


def tokenize(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = K.raw_contracts(spark, source_dir)
    return raw.select("uid", T.word_punct_tokens(TEXT).alias("tokens"))


def bag_of_words(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = K.raw_contracts(spark, source_dir).select("uid", TEXT)
    return counting.bag_of_words(raw, TEXT, K.stop_list(spark, source_dir, LANG)).select("uid", "bag")


def bag_of_wordpunct(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = K.raw_contracts(spark, source_dir).select("uid", TEXT)
    return counting.bag_of_wordpunct(raw, TEXT, K.stop_list(spark, source_dir, LANG)) \
        .select("uid", "bag")


def class_word_frequencies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Word-cloud frequencies of each product class's descriptions."""
    from termweave.operators.wordcloud import word_frequencies
    return word_frequencies(K.cohort(spark, source_dir), DOC, TEXT,
                            K.stop_words(spark, source_dir, LANG))


def class_log_ent_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log-entropy weights per product class, stored like the tf-idf and tf-ent tables."""
    model = ClassModel(spark, source_dir, "class_log_ent_model")
    return model.lake.store(spark, model.weights().select(*LOGENT_COLUMNS), "gold", "class_logent")
