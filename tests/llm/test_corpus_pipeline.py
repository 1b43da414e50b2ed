"""The corpus pipeline over a few documents. All texts, addresses and items are made up for the test."""

import random
from collections import Counter

import corpus_pipeline


def test_each_decision_takes_effect(spark, tmp_path):
    rnd = random.Random(8)
    prose = lambda n: " ".join("".join(rnd.choice(("th", "er", "on", "an", "re", "ing", "wh", "ou")) for _ in range(rnd.randint(1, 4))) for _ in range(n))
    texts = [prose(120) for _ in range(40)]
    item = prose(30)
    rows = [(i, t, "en", f"s{i % 3}") for i, t in enumerate(texts)]
    rows += [(100, texts[3], "en", "s0"), (101, texts[4] + " more", "en", "s1"), (102, f"{prose(50)} {item} {prose(5)}", "en", "s1"),
             (103, prose(90) + " me@site.org", None, None), (104, "12 -- 13", "en", "s2"), (105, None, "en", "s2"), (106, "", "en", "s2")]
    docs = spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    got = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert got.keys() <= {*range(40), 103} and len(got) >= 30
    assert all(0 < r.taken <= 2 * r["size"] for r in got.values())

    kept = docs
    for _, stage in corpus_pipeline.STAGES[:4]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
    kept = {r.doc_id: r for r in kept.collect()}
    assert kept.keys() == {*range(40), 103}
    assert kept[103].text.endswith(" [EMAIL]") and kept[103].n_chars == len(kept[103].text)
    empty = docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, str(tmp_path)).count() == 0


def test_texts_follow_the_mixture(spark):
    texts = {i: " ".join(f"w{i}.{k}" + "\n" * (k % 9 == 0) for k in range(3000)) for i in range(24)}
    source = lambda i: "a" if i < 6 else "b" if i < 20 else "c"
    docs = spark.createDataFrame([(i, t, "en", source(i), len(t)) for i, t in texts.items()], "doc_id long, text string, lang string, source string, n_chars long")
    got = corpus_pipeline.mix(spark, docs, "").collect()
    words = Counter()
    for r in got:
        assert r.text.split() == texts[r.doc_id].split()[r.from_word:r.from_word + r.words] and r.text in texts[r.doc_id] and r.n_chars == len(r.text)
        words[r.source] += r.words
    targets = {r.source: r.target for r in got}
    assert all(abs(words[s] - targets[s]) <= 256 + 0.02 * targets[s] for s in "abc")
    assert {r["pass"] for r in got if r.source == "a"} == {0, 1}


def test_repeated_rows_and_missing_ids(spark):
    text = lambda k: " ".join(f"w{k}.{i}" for i in range(100))
    rows = [(7, text(1))] * 30 + [(7, text(2)), (3, text(2) + " more"), (None, text(3)), (None, text(4)), (None, text(1)), (9, text(5))]
    docs = spark.createDataFrame([(i, t, "en", "a", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    want = [(7, text(1)), (3, text(2) + " more"), (None, text(3)), (None, text(4)), (9, text(5))]
    assert sorted(map(str, ((r.doc_id, r.text) for r in kept))) == sorted(map(str, want))

    mixed = corpus_pipeline.mix(spark, docs, "").collect()
    assert sum(r.words for r in mixed) <= 2 * sum(len(t.split()) for _, t in rows)
    assert any(r.doc_id is None for r in mixed)


def test_other_columns_keep_their_values(spark, tmp_path):
    """Column names here are ones that steps use themselves."""
    others = ["row", "score", "size", "n", "_found", "lang_pred", "document", "Taken", "other_0"]
    text = lambda k: " ".join(f"word{k}x{i}" for i in range(70))
    rows = [(i, text(i), "en", "a", 9, *[f"{c} {i}" for c in others]) for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"`{c}` string" for c in others))
    spark.createDataFrame([(1, "none of these words")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for _, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, str(tmp_path))
        got = result.collect()
        assert result.columns[:len(docs.columns)] == docs.columns and len(got) >= 12
        assert all(r[c] == f"{c} {r.doc_id}" for r in got for c in others)
    assert {"size_", "taken_", "words"} <= set(result.columns)
