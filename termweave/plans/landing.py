"""Contract batches and book files delivered to the landing folder.

A batch run ingests every contract file not seen before: files whose bytes equal an earlier
file's (by arrival, then name) are skipped, each file's header must name the extract's columns,
and every line is stored once: typed and cleaned like the extract, or quarantined with a reason.

Runs are idempotent. Every run has a batch id; its lines and the list of files it ingested are
written as that batch's partition with dynamic partition overwrite. A run that dies half-way is
redone under the same id and replaces its own partial output, and a file already in the ingested
list is never ingested again, so a rerun adds nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from termweave.functions import cleaning as C
from termweave.lake import Lake
from termweave.operators import sections
from termweave.operators.batched import (BATCH_COL, BatchedTable, read_batches,
                                         write_batch)
from termweave.operators.cleaning import apply_dictionary
from termweave.operators.versions import latest_versions
from termweave.plans import contracts as K
from termweave.plans.text_model import ClassModel, score_combinations
from termweave.sources import landing as L
from termweave.sources.tables import source_table

CONTRACT_PREFIX = "contratos/"
BOOK_PREFIX = "libros/"
REJECT_HEADER = "header"
REJECT_FIELDS = "field_count"
LANDED_FILE_SCHEMA = "file_name string, received_at timestamp, encoding string, content binary"
INGESTED_FILE_SCHEMA = StructType().add("file_name", "string").add("received_at", "timestamp") \
    .add("content_hash", "string")


def landing_files(spark: SparkSession, source_dir: str, name: str = "landing_files") -> DataFrame:
    files = source_table(spark, source_dir, name)
    return files.withColumn("received_at", F.col("received_at").cast("timestamp"))


def first_deliveries(hashed: DataFrame) -> DataFrame:
    """Of files with equal bytes, the one delivered first (by received_at, then file_name)."""
    first = F.min(F.struct("received_at", "file_name")).alias("_first")
    return hashed.groupBy("content_hash").agg(first).select("_first.*", "content_hash")


def parsed_lines(files: DataFrame) -> DataFrame:
    """Every non-blank data line of the files with its fields and the file's header verdict.

    Each file is decoded once; the header verdict is computed on the file's row from its first
    line, then carried onto every exploded line, so no join or second pass is needed.
    """
    decoded = files.select("file_name", "received_at",
                           L.decode_text("content", "encoding").alias("_text"))
    expected = F.array(*[F.lit(c) for c in K.CONTRACT_COLUMNS])
    header_ok = F.transform(L.csv_fields(L.first_line("_text")), C.clean_name_col) == expected
    with_verdict = decoded.withColumn("header_ok", F.coalesce(header_ok, F.lit(False)))
    lines = L.file_lines(with_verdict, F.col("_text"), ["file_name", "received_at", "header_ok"])
    data = lines.where((F.col("line_number") > 1) & ~L.is_blank("line"))
    return data.select("file_name", "received_at", "line_number", "line", "header_ok",
                       L.csv_fields("line").alias("fields"))


def contract_lines(files: DataFrame) -> DataFrame:
    """One row per data line: typed and cleaned like the extract, or with a reason to reject it.

    A rejected line keeps its text and has no contract values.
    """
    fields_ok = F.size("fields") == len(K.CONTRACT_COLUMNS)
    reason = F.when(~F.col("header_ok"), REJECT_HEADER).when(~fields_ok, REJECT_FIELDS)
    judged = parsed_lines(files).withColumn("reason", reason)
    good = F.when(F.col("reason").isNull(), F.col("fields"))
    strings = judged.select(
        *[L.field_or_null(good, i).alias(c) for i, c in enumerate(K.CONTRACT_COLUMNS)],
        "file_name", "received_at", "line_number", "reason", F.size("fields").alias("fields"),
        F.when(F.col("reason").isNotNull(), F.col("line")).alias("line"))
    return apply_dictionary(strings, K.CONTRACTS_DICTIONARY)


def line_schema(spark: SparkSession) -> StructType:
    return contract_lines(spark.createDataFrame([], LANDED_FILE_SCHEMA)).schema


@dataclass(frozen=True)
class ContractLanding:
    """Tables of the contract landing flow under one lake."""

    lake: Lake

    @property
    def lines_path(self) -> str:
        return self.lake.path("bronze", "contract_lines")

    @property
    def files_path(self) -> str:
        return self.lake.path("bronze", "ingested_files")

    def ingested_files(self, spark: SparkSession) -> DataFrame:
        return read_batches(spark, self.files_path, INGESTED_FILE_SCHEMA)

    def new_files(self, spark: SparkSession, files: DataFrame, batch_id: int) -> DataFrame:
        """Name, arrival and hash of contract files never ingested, first deliveries only."""
        contract_files = files.where(F.col("file_name").startswith(CONTRACT_PREFIX))
        hashed = contract_files.select("file_name", "received_at",
                                       F.sha2("content", 256).alias("content_hash"))
        seen = self.ingested_files(spark).where(F.col(BATCH_COL) < batch_id)
        return first_deliveries(hashed).join(seen.select("content_hash"), "content_hash",
                                             "left_anti")

    def ingest(self, spark: SparkSession, files: DataFrame, batch_id: int | None = None) -> int:
        """Ingest one batch of landed files; returns its batch id.

        A file takes long to parse for its size, so files are dealt to as many tasks as there
        are cores rather than packed by size. The list of files is written last: a run that
        stops before is repeated in full.
        """
        if batch_id is None:
            newest = self.ingested_files(spark).agg(F.max(BATCH_COL)).first()[0]
            batch_id = 0 if newest is None else newest + 1
        chosen = self.new_files(spark, files, batch_id).checkpoint()
        contents = files.join(chosen.select("file_name"), "file_name", "left_semi") \
            .repartition(spark.sparkContext.defaultParallelism, "file_name")
        write_batch(contract_lines(contents), self.lines_path, batch_id)
        write_batch(chosen, self.files_path, batch_id)
        return batch_id

    def lines(self, spark: SparkSession) -> DataFrame:
        return read_batches(spark, self.lines_path, line_schema(spark))

    def rows(self, spark: SparkSession) -> DataFrame:
        """All ingested contract rows with their origin and batch id."""
        return self.lines(spark).where("reason IS NULL").drop("reason", "fields", "line")

    def quarantine(self, spark: SparkSession) -> DataFrame:
        """Lines that hold no contract row, with the reason."""
        return self.lines(spark).where("reason IS NOT NULL") \
            .select("file_name", "line_number", "fields", "line", "reason", BATCH_COL)

    def current(self, spark: SparkSession) -> BatchedTable:
        """The newest version of every contract, from the extract and all batches."""
        schema = version_rows(self.rows(spark), True).schema
        return BatchedTable(self.lake.path("silver", "contract_versions"), schema,
                            lambda rows: latest_versions(rows, "uid", VERSION_ORDER))


# Extract rows rank below batch rows when load dates tie; later arrivals and lines win next.
VERSION_ORDER = ["fecha_de_cargue_en_el_secop", "_source_rank", "_received_at", "_file_name",
                 "_line_number"]
EXTRACT_BATCH = -1      # the extract's rows come before the first landed batch


def version_rows(rows: DataFrame, from_batch: bool) -> DataFrame:
    """Contract rows with the columns that order their versions."""
    if from_batch:
        extra = [F.lit(1).alias("_source_rank"), F.col("received_at").alias("_received_at"),
                 F.col("file_name").alias("_file_name"), F.col("line_number").alias("_line_number")]
    else:
        extra = [F.lit(0).alias("_source_rank"), F.lit(None).cast("timestamp").alias("_received_at"),
                 F.lit(None).cast("string").alias("_file_name"),
                 F.lit(None).cast("bigint").alias("_line_number")]
    return rows.select(*K.CONTRACT_COLUMNS, *extra)


# ---------------------------------------------------------------------------------- queries

def clean_column_names(spark: SparkSession, source_dir: str) -> DataFrame:
    files = landing_files(spark, source_dir).where(F.col("file_name").startswith(CONTRACT_PREFIX))
    header = L.csv_fields(L.first_line(L.decode_text("content", "encoding")))
    names = files.select("file_name", F.posexplode(header).alias("_p", "raw_name"))
    names = names.select("file_name", (F.col("_p") + 1).cast("int").alias("position"),
                         "raw_name", C.clean_name_col("raw_name").alias("clean_name"))
    dupes = names.groupBy("file_name", "clean_name").agg(F.count(F.lit(1)).alias("_k"))
    out = names.join(dupes, on=["file_name", "clean_name"])
    return out.select("file_name", "position", "raw_name", "clean_name",
                      ((F.col("clean_name") == "") | (F.col("_k") > 1)).alias("collides"))


def ingest_contract_files(spark: SparkSession, source_dir: str) -> DataFrame:
    flow = ContractLanding(Lake.fresh(spark, "ingest_contract_files"))
    flow.ingest(spark, landing_files(spark, source_dir))
    return flow.rows(spark).select(*K.CONTRACT_COLUMNS, "file_name")


def malformed_contract_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    flow = ContractLanding(Lake.fresh(spark, "malformed_contract_lines"))
    flow.ingest(spark, landing_files(spark, source_dir))
    return flow.quarantine(spark).select("file_name", "line_number", "fields", "line", "reason")


def upsert_contract_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the extract and the landed batches; the stored table holds one row per contract."""
    flow = ContractLanding(Lake.fresh(spark, "upsert_contract_versions"))
    current = flow.current(spark)
    extract = K.bronze(K.raw_contracts(spark, source_dir))
    current.append(version_rows(extract, False), EXTRACT_BATCH)
    batch_id = flow.ingest(spark, landing_files(spark, source_dir))
    current.append(version_rows(flow.rows(spark), True), batch_id)
    current.compact(spark)
    return current.read(spark).select(*K.CONTRACT_COLUMNS)


def score_contract_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    model = ClassModel(spark, source_dir, "score_contract_batches")
    flow = ContractLanding(model.lake)
    flow.ingest(spark, landing_files(spark, source_dir))
    arrived = K.cohort_of(flow.rows(spark).select(*K.CONTRACT_COLUMNS))
    scores = score_combinations(arrived, model.tfidf(), "tf_idf")
    path = model.lake.path("gold", "batch_scores")
    scores.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def ingest_book_files(spark: SparkSession, source_dir: str) -> DataFrame:
    lake = Lake.fresh(spark, "ingest_book_files")
    files = landing_files(spark, source_dir).where(F.col("file_name").startswith(BOOK_PREFIX))
    lines = L.file_lines(files, L.decode_text("content", "encoding"), ["file_name"])
    data = lines.where((F.col("line_number") > 1) & ~L.is_blank("line")) \
        .select(L.csv_fields("line").alias("f"))
    rows = data.select(L.field_or_null(F.col("f"), 0).alias("_c0"),
                       L.field_or_null(F.col("f"), 1).alias("text"),
                       L.field_or_null(F.col("f"), 2).alias("book"))
    labelled = sections.label_book_lines(rows)
    kept = labelled.where("kept").select("text", "book", F.col("section").alias("chapter"))
    return lake.store(spark, kept, "bronze", "books")
