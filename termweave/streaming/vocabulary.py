"""Vocabulary that product classes share, kept current as contract batches arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.functions import text as T
from termweave.lake import Lake
from termweave.operators import counting, vocabularies
from termweave.plans import contracts as K
from termweave.plans.landing import EXTRACT_BATCH
from termweave.plans.text_model import DOC, LANG, TEXT
from termweave.streaming.contracts import ContractStreams, replay

CLASS_NAMES = [*dict(K.PRODUCT_CLASSES), K.NO_CLASS]


def description_tokens(cohort: DataFrame, stops: DataFrame) -> DataFrame:
    """The tokens that the class vocabularies count, one row per occurrence."""
    tokens = counting.explode_tokens(cohort, DOC, T.space_tokens(T.clean_text(F.col(TEXT))))
    return counting.remove_stop_words(tokens.where(F.length("token") >= 2), stops)


# ---------------------------------------------------------------------------------- queries

def class_vocabulary_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much vocabulary each two classes share and what each has alone.

    The extract is sketched once; each micro-batch of landed files then adds the sketches of its own rows.
    """
    streams = ContractStreams(Lake.fresh(spark, "class_vocabulary_overlap"))
    stops = K.stop_words(spark, source_dir, LANG)
    sketches = vocabularies.sketch_table(streams.lake.path("gold", "vocabulary_sketches"), DOC)
    add = lambda cohort, batch_id: sketches.append(vocabularies.sketch_tokens(description_tokens(cohort, stops), DOC), batch_id)
    add(K.cohort(spark, source_dir), EXTRACT_BATCH)
    landing_dir = streams.lake.path("raw", "landing")
    handle = lambda rows, batch_id: add(K.cohort_of(rows.select(*K.CONTRACT_COLUMNS)), batch_id)
    replay(spark, source_dir, landing_dir, lambda: streams.run(spark, landing_dir, "vocabulary", handle))
    return vocabularies.vocabulary_overlaps(sketches.read(spark), DOC, CLASS_NAMES)
