"""Section labels: the fixture book, and the block-wise carry across blocks."""

import random

from termweave.operators import sections

# Invented lines of two books: (order, book, text).
BOOK = [
    (1, "A", "Title"), (2, "A", "VOLUME I"), (3, "A", "CHAPTER I"), (4, "A", "one"),
    (5, "A", None), (6, "A", "VOLUME II"), (7, "A", "CHAPTER I"), (8, "A", "two"),
    (9, "B", "preface"), (10, "B", "Chapter 1"), (11, "B", "chapter two"), (12, "B", " CHAPTER X"),
]
EXPECTED = {1: None, 2: None, 3: "VOLUME I-CHAPTER I", 4: "VOLUME I-CHAPTER I", 5: "VOLUME I-CHAPTER I",
            6: "VOLUME II-CHAPTER I", 7: "VOLUME II-CHAPTER I", 8: "VOLUME II-CHAPTER I",
            9: None, 10: "Chapter 1", 11: "Chapter 1", 12: "Chapter 1"}


def lines(spark, rows):
    return spark.createDataFrame([(str(o), t, b) for o, b, t in rows], "_c0 string, text string, book string")


def test_fixture_book(spark):
    for block in (65536, 2, 1):
        got = sections.label_book_lines(lines(spark, BOOK), block=block).collect()
        by_pos = {int(r._c0): r for r in got}
        assert {k: by_pos[k].section for k in EXPECTED} == EXPECTED
        kept = sorted(k for k, r in by_pos.items() if r.kept)
        assert kept == [3, 4, 6, 7, 8, 10, 11, 12]


def test_numeric_order_not_text_order(spark):
    rows = [(9, "A", "CHAPTER I"), (10, "A", "x"), (100, "A", "CHAPTER II"), (11, "A", "y")]
    got = {int(r._c0): r.section for r in sections.label_book_lines(lines(spark, rows)).collect()}
    assert got == {9: "CHAPTER I", 10: "CHAPTER I", 11: "CHAPTER I", 100: "CHAPTER II"}


def test_blocks_agree_with_a_plain_scan(spark):
    rng = random.Random(7)
    rows, volume, chapter, want = [], None, None, {}
    for i in range(400):
        book = "A" if i < 300 else "B"
        if i == 300:
            volume = chapter = None
        r = rng.random()
        text = ("VOLUME %d" % i if r < 0.03 else "CHAPTER %d" % i if r < 0.1
                else None if r < 0.2 else "line %d" % i)
        if text and text.startswith("VOLUME"):
            volume = text
        if text and text.startswith("CHAPTER"):
            chapter = text
        want[i] = (volume, chapter)
        rows.append((i, book, text))
    filled = sections.fill_markers(lines(spark, rows), "book",
                                   __import__("pyspark.sql.functions", fromlist=["col"])
                                   .col("_c0").cast("bigint"), "text",
                                   {"volume": sections.VOLUME_PATTERN,
                                    "chapter_marker": sections.CHAPTER_PATTERN}, block=16)
    got = {int(r._c0): (r.volume, r.chapter_marker) for r in filled.collect()}
    assert got == want
