"""Where jobs store their tables.

Every job run gets its own folder under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), with bronze, silver and gold layers below it. Writing each run to
a fresh folder means a DataFrame that still reads an earlier run's files is never pulled out
from under a running query. Only on a local master with no checkpoint folder configured
(tests, a laptop) does the job pick a temporary folder of its own.
"""

from __future__ import annotations

import datetime as _dt
import os
import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from termweave.sources.tables import read_table, write_table


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, set up for local sessions that have none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        configured = tempfile.mkdtemp(prefix="termweave-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


@dataclass(frozen=True)
class Lake:
    """Folder of one job run with raw, bronze, silver and gold layers."""

    root: str

    @classmethod
    def fresh(cls, spark: SparkSession, job: str) -> "Lake":
        stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
        return cls(os.path.join(shared_root(spark), "termweave", f"{job}-{stamp}-{uuid.uuid4().hex[:8]}"))

    def path(self, layer: str, name: str) -> str:
        return os.path.join(self.root, layer, name)

    def write(self, df: DataFrame, layer: str, name: str, **options) -> str:
        """Overwrite a table (data and schema) and return its path."""
        path = self.path(layer, name)
        write_table(df, path, mode="overwrite", **options)
        return path

    def store(self, spark: SparkSession, df: DataFrame, layer: str, name: str) -> DataFrame:
        """Write a table and read it back, cutting the lineage at a stored copy."""
        return read_table(spark, self.write(df, layer, name))
