"""Count the tokens of each document in flat token files that have no index.

Such a file is nothing but token ids of a fixed width, one document after the other, each closed by
an end-of-document id. Files are cut into blocks wherever they fall; each task reads its blocks'
bytes and finds the separators in one vectorised comparison. A prefix scan over the blocks then
tells where the document began that a block's first separator closes, and how many came before.

A document may be empty, span any number of blocks, or lack its separator at the end of a file
(``closed`` is false then). Empty files have no documents; bytes after the last whole id are ignored.

Tasks open files through Arrow. Spark's ``s3a://`` and ``s3n://`` addresses are read as ``s3://``, with the
credentials that Arrow finds on the executors.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from termweave.lake import Lake

BLOCK_TOKENS = 1 << 20


def arrow_address(path: str) -> str:
    """The address under which Arrow knows a file that Spark lists."""
    return re.sub(r"^s3[an]://", "s3://", path)


def _separators(separator: int, width: int, block_tokens: int):
    """Per separator: its place in the file, and the place after the separator before it in the same block."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, length, block in zip(*(c.to_pylist() for c in batch.columns)):
                system, name = fs.FileSystem.from_uri(arrow_address(path))
                first, tokens = block * block_tokens, length // width
                count = min(block_tokens, tokens - first)
                with system.open_input_file(name) as file:
                    ids = np.frombuffer(file.read_at(count * width, first * width), f"<u{width}")
                ends = np.flatnonzero(ids == separator) + first
                closed = np.ones(len(ends), bool)
                if first + count == tokens and ids[-1] != separator:
                    ends, closed = np.append(ends, tokens), np.append(closed, False)
                starts = pa.array(np.concatenate(([0], ends[:-1] + 1))[:len(ends)], mask=np.arange(len(ends)) == 0)
                yield pa.RecordBatch.from_arrays([pa.array([path] * len(ends), pa.string()), pa.array(np.full(len(ends), block)), pa.array(np.arange(len(ends))),
                                                  starts, pa.array(ends), pa.array(closed)], ["path", "block", "place", "start", "end", "closed"])

    return found


def count_tokens(spark: SparkSession, folder: str, separator: int, width: int = 4, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """``(file, document, first_token, n_tokens, closed)`` of every document; the separator doesn't count."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select("path", "length").where(F.col("length") >= width)
    last = F.floor((F.floor(F.col("length") / width) - 1) / block_tokens)
    blocks = files.select("path", "length", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("block")).repartition("path", "block")
    lake = Lake.fresh(spark, "token-files")
    found = lake.store(spark, blocks.mapInArrow(_separators(separator, width, block_tokens), "path string, block long, place long, start long, end long, closed boolean"), "tokens", "separators")
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    edges = found.groupBy("path", "block").agg(F.max("end").alias("last"), F.count("*").alias("n"))
    edges = edges.select("path", "block", F.coalesce(F.max("last").over(before) + 1, F.lit(0)).alias("open"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    start = F.coalesce("start", "open")
    return found.join(edges, ["path", "block"]).select(
        F.substring_index("path", "/", -1).alias("file"), (F.col("earlier") + F.col("place")).alias("document"), start.alias("first_token"), (F.col("end") - start).alias("n_tokens"), "closed")
