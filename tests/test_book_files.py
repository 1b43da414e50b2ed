"""Book files from the landing table against a plain-Python decode, parse and label."""

import csv
import io

import duckdb

from termweave.plans import landing


def python_labels(source_dir):
    con = duckdb.connect()
    files = con.sql(f"SELECT file_name, encoding, content FROM '{source_dir}/landing_files.parquet' "
                    "WHERE starts_with(file_name, 'libros/')").fetchall()
    rows = []
    for _, enc, content in files:
        text = bytes(content).decode("cp1252" if enc == "windows-1252" else enc)
        reader = csv.reader(io.StringIO(text.lstrip("\ufeff")))
        next(reader)
        rows += [(int(r[0]), r[1] or None, r[2]) for r in reader if r]
    out = []
    for book in sorted({b for _, _, b in rows}):
        volume = chapter = None
        for _, t, _ in sorted(r for r in rows if r[2] == book):
            if t is not None and t.startswith("VOLUME"):
                volume = t
            if t is not None and (t.startswith("CHAPTER") or t.startswith("Chapter")):
                chapter = t
            section = None if chapter is None else chapter if volume is None else f"{volume}-{chapter}"
            if t is not None and section is not None:
                out.append((t, book, section))
    return sorted(out)


def test_ingested_books_match_python(spark, small_dir):
    got = sorted(tuple(r) for r in landing.ingest_book_files(spark, small_dir).collect())
    assert got == python_labels(small_dir)
    assert got
