"""Reading and writing tables by path.

The storage format is taken from the path's extension (``.parquet``, ``.csv``, ``.json``,
``.orc``, ``.delta`` ...) or given explicitly; reader and writer options are passed straight to
Spark. Paths and options are never pasted into code, so nothing a caller passes is evaluated.
"""

from __future__ import annotations

import os
from typing import Any

from pyspark.sql import DataFrame, SparkSession

DEFAULT_FORMAT = "parquet"


def format_of(path: str, fmt: str | None = None) -> str:
    """Storage format: ``fmt`` if given, else the path's last extension, else Parquet."""
    if fmt:
        return fmt
    ext = os.path.splitext(path.rstrip("/"))[1].lstrip(".").lower()
    return ext or DEFAULT_FORMAT


def read_table(spark: SparkSession, path: str, fmt: str | None = None,
               schema: str | None = None, **options: Any) -> DataFrame:
    """Load a table; the format comes from the extension unless ``fmt`` is given."""
    reader = spark.read.format(format_of(path, fmt)).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def write_table(df: DataFrame, path: str, mode: str = "overwrite", fmt: str | None = None,
                partition_by: list[str] | None = None, **options: Any) -> None:
    """Write a table by extension with a save mode and writer options.

    ``overwriteSchema`` style options pass through untouched; with Parquet an overwrite
    replaces both data and schema.
    """
    writer = df.write.format(format_of(path, fmt)).mode(mode).options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


# Charsets Spark's CSV reader decodes itself.
CSV_CHARSETS = ("utf-8", "utf8", "iso-8859-1", "latin1", "us-ascii", "utf-16", "utf-16be",
                "utf-16le", "utf-32")


def read_csv_strings(spark: SparkSession, path: str, encoding: str = "UTF-8",
                     sep: str = ",") -> DataFrame:
    """Read a CSV with a header and no type inference, so every column is a string.

    Charsets Spark's reader refuses (such as windows-1252) are read as bytes and decoded with
    the landing decoder; comma-separated files only in that case.
    """
    if encoding.lower() not in CSV_CHARSETS:
        if sep != ",":
            raise ValueError(f"only comma-separated files can be read as {encoding}")
        return read_encoded_csv(spark, path, encoding)
    return (spark.read.option("header", "true").option("inferSchema", "false")
            .option("sep", sep).option("encoding", encoding).csv(path))


def read_encoded_csv(spark: SparkSession, path: str, encoding: str) -> DataFrame:
    """A header CSV in a legacy code page, decoded natively; empty fields are NULL.

    The header is read first (one line) to name the columns; an unnamed column is ``_c<i>``.
    """
    from pyspark.sql import functions as F

    from termweave.sources import landing as L

    files = spark.read.format("binaryFile").load(path) \
        .select("path", "content", F.lit(encoding).alias("encoding"))
    lines = L.file_lines(files, L.decode_text("content", "encoding"), ["path"])
    header = lines.where(F.col("line_number") == 1).select(L.csv_fields("line")).first()
    if header is None:
        raise ValueError(f"no header line in {path}")
    names = [n if n else f"_c{i}" for i, n in enumerate(header[0])]
    data = lines.where((F.col("line_number") > 1) & ~L.is_blank("line")) \
        .select(L.csv_fields("line").alias("_f"))
    return data.select(*[L.field_or_null(F.col("_f"), i).alias(n) for i, n in enumerate(names)])


def source_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One of the Parquet tables of a source folder, ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")
