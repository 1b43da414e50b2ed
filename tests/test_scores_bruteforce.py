"""Contract scores and distinct counts against plain-Python versions over DuckDB rows."""

from collections import Counter

import pytest

from compare import duck
from pyspark.sql import functions as F

from termweave.plans import duckdb_sql, text_model


def cohort_and_weights(source, scheme):
    con = duck(source)
    rows = con.sql(f"WITH {duckdb_sql.COHORT_CTE} SELECT DISTINCT uid, clase, "
                   "objeto_del_contrato_a_la_firma FROM cohort").fetchall()
    sql = duckdb_sql.TF_IDF_SQL if scheme == "tf_idf" else duckdb_sql.TF_ENT_SQL
    weights = {(r[0], r[1]): r[-1] for r in con.sql(sql).fetchall()}
    return rows, weights


def brute_scores(rows, weights, normalize=None):
    classes = {c for c, _ in weights}
    out = Counter()
    for uid, clase, text in rows:
        if clase not in classes:
            continue
        toks = (normalize(text) if normalize else (text or "").split()) if text else []
        out[(uid, round(sum(weights.get((clase, t)) or 0.0 for t in toks), 9))] += 1
    return out


@pytest.mark.parametrize("scheme", ["tf_idf", "tf_ent"])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_raw_scores(spark, request, which, scheme):
    source = request.getfixturevalue(which)
    job = text_model.score_contracts_tfidf if scheme == "tf_idf" else text_model.score_contracts_tfent
    got = Counter((r.uid, round(r.score, 9)) for r in job(spark, source).collect())
    rows, weights = cohort_and_weights(source, scheme)
    assert got == brute_scores(rows, weights)


def test_distinct_estimates(spark, odd_dir):
    con = duck(odd_dir)
    exact = {r[0]: (r[1], r[2]) for r in con.sql(f"""WITH {duckdb_sql.COHORT_CTE},
        toks AS (SELECT clase, uid, unnest(string_split({duckdb_sql.clean_text_expr(
            'objeto_del_contrato_a_la_firma')}, ' ')) AS token FROM cohort)
        SELECT c.clase, coalesce(v.k, 0), c.u FROM
          (SELECT clase, count(DISTINCT uid) AS u FROM cohort GROUP BY ALL) c LEFT JOIN
          (SELECT clase, count(DISTINCT token) AS k FROM toks WHERE length(token) >= 2
             AND token NOT IN (SELECT word FROM stop_words WHERE lang = 'es') GROUP BY ALL) v
          USING (clase)""").fetchall()}
    got = {r.clase: (r.vocabulary, r.contracts) for r in
           text_model.approx_distinct_tokens_by_class(spark, odd_dir).collect()}
    assert set(got) == set(exact)
    for clase, (vocab, contracts) in exact.items():
        for est, true in ((got[clase][0], vocab), (got[clase][1], contracts)):
            assert est == true if true < 100 else abs(est - true) <= 0.05 * true


def python_clean(text):
    import re
    low = text.lower().translate(str.maketrans("àèìòù", "áéíóú"))
    return re.sub(r"[^a-záéíóúüñ]+", " ", low).strip().split(" ")


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_normalized_scores(spark, request, which):
    source = request.getfixturevalue(which)
    got = {}
    for r in text_model.score_rows_normalized(spark, source).collect():
        got.setdefault(r.scheme, Counter())[(r.uid, round(r.score, 9))] += 1
    for scheme in ("tf_idf", "tf_ent"):
        rows, weights = cohort_and_weights(source, scheme)
        assert got[scheme] == brute_scores(rows, weights, normalize=python_clean)


def test_training_with_scores_matches_score_tables(spark, small_dir):
    got = Counter((r.scheme, r.uid, round(r.score, 9)) for r in
                  text_model.training_with_scores(spark, small_dir).collect())
    for scheme, job in (("tf_idf", text_model.score_contracts_tfidf),
                        ("tf_ent", text_model.score_contracts_tfent)):
        scores = job(spark, small_dir)
        training = text_model.K.training_rows(text_model.K.cohort(spark, small_dir))
        want = Counter((scheme, r.uid, round(r.score, 9)) for r in
                       text_model.attach_scores(training, scores).collect())
        assert Counter({k: v for k, v in got.items() if k[0] == scheme}) == want


def test_training_with_scores_cleans_the_extract_once(spark, small_dir):
    files = text_model.training_with_scores(spark, small_dir).inputFiles()
    assert files and not [f for f in files if "contracts_raw" in f]


def test_equal_rows_and_scores_are_attached_once(spark):
    rows = spark.createDataFrame([("a", "x"), ("a", "x"), ("a", None), ("b", "y")], "uid string, text string")
    scores = spark.createDataFrame([("a", 0.5), ("a", 0.5), ("a", 2.0)], "uid string, score double")
    got = Counter(tuple(r) for r in text_model.attach_scores(rows, scores).collect())
    assert got == Counter([("a", "x", 1.5), ("a", "x", 3.0), ("a", None, 1.5), ("a", None, 3.0)])


def test_more_contracts_give_more_tasks_and_not_larger_ones(spark, monkeypatch):
    monkeypatch.setattr(text_model, "TASK_ROWS", 50)
    rows = spark.range(2000).select(F.col("id").cast("string").alias("uid"), F.repeat(F.lit("text "), 20).alias("text"))
    scores = rows.select("uid", F.lit(0.5).alias("score"))
    joined = text_model.attach_scores(rows, scores).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in joined) == 2000 and max(r["count"] for r in joined) < 100
