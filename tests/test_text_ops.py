"""Bags, row counts, concatenation and scoring forms."""

import pytest
from pyspark.sql import functions as F

from termweave.operators import counting, scoring, weighting


def test_bags(spark):
    df = spark.createDataFrame([("casa de casa x",), ("",), (None,), ("De de ,",)], "t string")
    words = [r.bag for r in counting.bag_of_words(df, "t", ["de"]).collect()]
    assert [[(b.token, b.n) for b in bag] for bag in words] == [[("casa", 2)], [], [], []]
    punct = [r.bag for r in counting.bag_of_wordpunct(df, "t", ["de"]).collect()]
    assert [[(b.token, b.n) for b in bag] for bag in punct] == [
        [("casa", 2), ("x", 1)], [], [], [(",", 1), ("De", 1)]]


def test_row_counts_sum_to_document_counts(spark):
    rows = spark.createDataFrame(
        [("1", "a", "casa perro casa"), ("1", "a", "casa perro casa"), ("2", "b", "Gato, gato!"),
         ("3", "a", None)], "uid string, d string, t string")
    per_row = counting.row_token_counts(rows, "t", ["de"])
    assert per_row.count() == 5
    summed = {(r.d, r.token): r.n for r in
              weighting.sum_repeated_pairs(per_row, "d").collect()}
    direct = {(r.d, r.token): r.n for r in counting.doc_token_counts(rows, "d", "t").collect()}
    assert summed == direct == {("a", "casa"): 4, ("a", "perro"): 2, ("b", "gato"): 2}


def test_row_counts_clean_each_text_before_its_tokens_become_rows(spark, capsys):
    rows = spark.createDataFrame([("1", "casa perro")], "uid string, t string")
    counting.row_token_counts(rows, "t", ["de"]).explain()
    above, below = capsys.readouterr().out.split("Generate inline")
    assert "regexp_replace" not in above
    # The text column and the bag each clean the text, and nothing else does.
    assert below.count("regexp_replace") <= 2


def test_concat_documents_order(spark):
    rows = spark.createDataFrame([("b", "x", "Dos"), ("a", "x", "Uno!"), ("c", "x", None),
                                  ("a", "y", None)], "uid string, d string, t string")
    got = {r.d: r.text for r in counting.concat_documents(rows, "d", "t", ["uid"]).collect()}
    assert got == {"x": "uno dos", "y": ""}


def test_scoring_forms_agree(spark):
    weights = spark.createDataFrame([("2", "gato", 0.156945), ("2", "un", 0.0)],
                                    "doc string, token string, w double")
    rows = spark.createDataFrame(
        [("r1", "2", "gato gato"), ("r2", "2", "Gato gato,"), ("r3", "2", "perro"),
         ("r4", "2", None), ("r5", "9", "gato")], "id string, doc string, t string")
    joined = {r.id: r.score for r in scoring.score_texts(
        rows, weights, ["id", "doc"], "doc", scoring.raw_tokens("t"), "w").collect()}
    assert joined == pytest.approx({"r1": 0.313890, "r2": 0.0, "r3": 0.0, "r4": 0.0})
    maps = scoring.weight_maps(weights, "doc", "w")
    mapped = {r.id: r.score for r in scoring.score_rows_with_maps(
        rows, maps, "doc", scoring.raw_tokens("t"), keep=["id"]).collect()}
    assert mapped == pytest.approx(joined)
    normalized = {r.id: r.score for r in scoring.score_texts(
        rows, weights, ["id", "doc"], "doc", scoring.normalized_tokens("t"), "w").collect()}
    assert normalized["r2"] == pytest.approx(0.313890)


def test_score_with_map_equals_map_lookups(spark, odd_dir):
    from termweave.plans import text_model

    model = text_model.ClassModel(spark, odd_dir, "map_lookups")
    rows = text_model.K.training_rows(model.cohort)
    maps = scoring.weight_maps(model.tfidf(), text_model.DOC, "tf_idf")
    by_map = scoring.score_rows_with_maps(rows, maps, text_model.DOC, scoring.raw_tokens(text_model.TEXT), keep=["uid"])

    def scores(df):
        return sorted((r.uid, r.clase, round(r.score, 12)) for r in df.collect())

    got = scores(text_model.score_with_map(spark, odd_dir))
    assert got == scores(by_map)
    assert len(got) == rows.count()
