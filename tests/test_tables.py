"""Table reader and writer: exact round trips by extension, and legacy-encoded CSV files."""

import os
import tempfile

import pytest

from termweave.sources.tables import format_of, read_csv_strings, read_table, write_table


def test_format_from_extension():
    assert format_of("/x/contracts.csv") == "csv"
    assert format_of("/x/contracts.parquet/") == "parquet"
    assert format_of("/x/contracts") == "parquet"
    assert format_of("/x/contracts.delta", "json") == "json"


@pytest.mark.parametrize("ext,options", [("parquet", {}), ("json", {}), ("orc", {}),
                                         ("csv", {"header": "true"})])
def test_round_trip(spark, ext, options):
    rows = [("a", "1,5", None), ("b", "naïve “x”", "z")]
    df = spark.createDataFrame(rows, "k string, v string, w string")
    path = os.path.join(tempfile.mkdtemp(prefix="tables-"), f"t.{ext}")
    write_table(df, path, **options)
    schema = "k string, v string, w string"
    back = read_table(spark, path, schema=schema, **options)
    assert sorted(back.collect(), key=lambda r: r.k) == sorted(df.collect(), key=lambda r: r.k)


def test_windows_1252_csv(spark):
    folder = tempfile.mkdtemp(prefix="cp1252-")
    path = os.path.join(folder, "libro.csv")
    # A made-up book file in the legacy code page.
    with open(path, "wb") as f:
        f.write(",text,book\n0,“naïve” – café,Libro\n".encode("cp1252"))
    rows = read_csv_strings(spark, path, encoding="windows-1252").collect()
    assert [(r._c0, r.text, r.book) for r in rows] == [("0", "“naïve” – café", "Libro")]
