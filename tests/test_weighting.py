"""Term weights on the three-document corpus and weighting laws."""

import math

import pytest
from pyspark.sql import functions as F

from termweave.operators import weighting

# Three documents of 9, 7 and 7 tokens (doc, token, n).
CORPUS = [
    ("1", "Alice", 1), ("1", "Bob", 1), ("1", "carro", 1), ("1", "casa", 1), ("1", "tienen", 1),
    ("1", "un", 1), ("1", "una", 1), ("1", "y", 2),
    ("2", "Alice", 1), ("2", "carro", 1), ("2", "gato", 1), ("2", "tiene", 1), ("2", "un", 2),
    ("2", "y", 1),
    ("3", "Bob", 1), ("3", "carro", 1), ("3", "perro", 1), ("3", "tiene", 1), ("3", "un", 2),
    ("3", "y", 1),
]

# (doc, token) -> tf, tf_idf, entropy_weight, tf_ent, log_ent
EXPECTED = {
    ("1", "Alice"): (0.111111, 0.045052, 0.369070, 0.041008, 0.056100),
    ("1", "carro"): (0.111111, 0.0, 0.0, 0.0, 0.0),
    ("1", "casa"): (0.111111, 0.122068, 1.0, 0.111111, 0.152003),
    ("1", "un"): (0.111111, 0.0, 0.039770, 0.004419, 0.006045),
    ("1", "y"): (0.222222, 0.0, 0.053605, 0.011912, 0.015519),
    ("2", "gato"): (0.142857, 0.156945, 1.0, 0.142857, 0.192645),
    ("2", "un"): (0.285714, 0.0, 0.039770, 0.011363, 0.014420),
    ("3", "tiene"): (0.142857, 0.057924, 0.369070, 0.052724, 0.071100),
}


@pytest.fixture(scope="module")
def counts(spark):
    return spark.createDataFrame(CORPUS, "doc string, token string, n bigint")


def test_three_document_weights(counts):
    rows = {(r.doc, r.token): r for r in weighting.weigh_terms(counts, "doc").collect()}
    assert len(rows) == len(CORPUS)
    for key, (tf, tfidf, ent, tfent, logent) in EXPECTED.items():
        r = rows[key]
        assert r.tf == pytest.approx(tf, abs=1e-6)
        assert r.tf_idf == pytest.approx(tfidf, abs=1e-6)
        assert r.entropy_weight == pytest.approx(ent, abs=1e-6)
        assert r.tf_ent == pytest.approx(tfent, abs=1e-6)
        assert r.log_ent == pytest.approx(logent, abs=1e-6)
    assert rows[("1", "Alice")].idf == pytest.approx(math.log(1.5))


def test_laws(counts):
    w = weighting.term_frequencies(counts, "doc")
    for r in w.groupBy("doc").agg(F.sum("tf").alias("s")).collect():
        assert r.s == pytest.approx(1.0)
    for r in w.groupBy("token").agg(F.sum("p_ij").alias("s")).collect():
        assert r.s == pytest.approx(1.0)
    ent = weighting.token_entropy(counts, "doc").collect()
    assert all(0.0 <= r.entropy_weight <= 1.0 for r in ent)


def test_single_document_gives_zero_idf_and_null_entropy(spark):
    one = spark.createDataFrame([("a", "x", 2), ("a", "y", 1)], "doc string, token string, n bigint")
    rows = weighting.weigh_terms(one, "doc").collect()
    assert all(r.idf == 0.0 and r.tf_idf == 0.0 for r in rows)
    assert all(r.entropy_weight is None and r.tf_ent is None and r.log_ent is None for r in rows)


def test_multi_column_documents(counts, spark):
    two = counts.withColumn("part", F.lit("p"))
    a = {(r.doc, r.token): r.tf_idf for r in weighting.tf_idf(counts, "doc").collect()}
    b = {(r.doc, r.token): r.tf_idf for r in weighting.tf_idf(two, ["part", "doc"]).collect()}
    assert a == pytest.approx(b)


def test_results_do_not_depend_on_partitioning(counts):
    a = sorted(weighting.weigh_terms(counts, "doc").collect())
    b = sorted(weighting.weigh_terms(counts.repartition(7), "doc").collect())
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x.doc == y.doc and x.token == y.token
        assert x.tf_ent == pytest.approx(y.tf_ent)
