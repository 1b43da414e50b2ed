"""Languages of held-out, mixed and odd texts. The languages' words are made up for the test."""

import random

import pytest

from termweave.llm.language import identify_languages, learn_languages

SYLLABLES = {"aa": "th er on an ing ly wh ou".split(), "bb": "sch ei ung ä ich be ver st".split(), "cc": "ción que os ñ ll ue ado es".split()}


def prose(rnd, lang, n):
    return " ".join("".join(rnd.choice(SYLLABLES[lang]) for _ in range(rnd.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def model(spark):
    rnd = random.Random(2)
    rows = [(prose(rnd, x, 60), x) for x in SYLLABLES for _ in range(60)] + [(None, "aa"), ("", "bb"), ("nothing", None)]
    return learn_languages(spark.createDataFrame(rows, "text string, lang string"))


def test_held_out_texts(spark, model):
    rnd = random.Random(3)
    rows = [(x, prose(rnd, x, n)) for x in SYLLABLES for n in (4, 30, 3000) for _ in range(20)]
    rows += [("aa", prose(rnd, "aa", 70) + ". " + prose(rnd, "cc", 30)) for _ in range(10)]
    docs = spark.createDataFrame([(i, *r, "own") for i, r in enumerate(rows)], "doc_id long, lang string, text string, score string")
    got = identify_languages(docs, "text", model, ["doc_id"]).collect()
    assert len(got) == len(rows)
    assert sum(r.lang_pred == rows[r.doc_id][0] for r in got) >= 0.98 * len(rows)
    assert all(0.6 < r.score < 0.8 for r in got if r.doc_id >= len(rows) - 10)


def test_odd_texts(spark, model):
    odd = [None, "", "12 -- !?", "—", "x", "é" * 100_000, "\n\n"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(odd + odd)], "id long, t string")
    got = sorted((r.id, r.lang_pred, r.score) for r in identify_languages(docs, "t", model, ["id"]).collect())
    assert [x[1] == "und" for x in got[:7]] == [True, True, True, True, False, False, True]
    assert all(0 <= x[2] <= 1 for x in got)
    assert identify_languages(docs.limit(0), "t", model, ["id"]).count() == 0


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "words here", None)], "id long, text string, lang string")
    assert identify_languages(docs, "text", learn_languages(docs), ["id"]).first().lang_pred == "und"
