"""Public-procurement contracts: raw extract -> typed bronze -> modelling cohort -> reports.

The raw extract arrives with every column as a string. The bronze table is the extract typed
and cleaned by ``CONTRACTS_DICTIONARY``; the cohort adds a product class and an addition label
and keeps the contracts that are modelled. Reports are plain aggregates over the cohort and
need one shuffle each; nothing here collects rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.functions import cleaning as C
from termweave.lake import Lake
from termweave.operators.cleaning import ColumnDictionary, clean_table, cleaning_losses
from termweave.operators.breaks import classify_natural_breaks
from termweave.operators.profiling import profile_columns as profile_numeric
from termweave.operators.ranking import top_n
from termweave.sources.tables import source_table

INT_COLUMNS = ["anno_firma_del_contrato", "plazo_de_ejec_del_contrato",
               "tiempo_adiciones_en_dias", "tiempo_adiciones_en_meses"]
FLOAT_COLUMNS = ["cuantia_contrato", "valor_total_de_adiciones", "valor_contrato_con_adiciones"]
CATEGORY_COLUMNS = ["nivel_entidad", "regimen_de_contratacion", "id_clase",
                    "rango_de_ejec_del_contrato", "origen_de_los_recursos", "moneda",
                    "municipio_entidad", "departamento_entidad"]
DATE_PATTERN = "yyyy-MM-dd"
DATETIME_PATTERN = "yyyy-MM-dd HH:mm:ss"

# Column dictionary of the contract extract (names after normalisation).
CONTRACTS_DICTIONARY = ColumnDictionary(
    ints=INT_COLUMNS,
    floats=FLOAT_COLUMNS,
    categories=CATEGORY_COLUMNS,
    texts=["objeto_del_contrato_a_la_firma"],
    timestamps={DATE_PATTERN: ["fecha_ini_ejec_contrato"],
                DATETIME_PATTERN: ["fecha_fin_ejec_contrato"]},
)

# Columns of the extract in file order, as the bronze table keeps them.
CONTRACT_COLUMNS = [
    "uid", "anno_firma_del_contrato", "nivel_entidad", "nombre_de_la_entidad",
    "nit_de_la_entidad", "departamento_entidad", "municipio_entidad", "regimen_de_contratacion",
    "id_clase", "objeto_del_contrato_a_la_firma", "cuantia_contrato", "valor_total_de_adiciones",
    "valor_contrato_con_adiciones", "plazo_de_ejec_del_contrato", "rango_de_ejec_del_contrato",
    "tiempo_adiciones_en_dias", "tiempo_adiciones_en_meses", "fecha_ini_ejec_contrato",
    "fecha_fin_ejec_contrato", "origen_de_los_recursos", "moneda", "fecha_de_cargue_en_el_secop",
]

# Product classes by 6-digit class code, in priority order: the first list holding a code
# names its class. Codes 811015, 841217 and 931515 sit in two lists, so the earlier wins.
PRODUCT_CLASSES = [
    ("bono_medio_de_pago", ["801417"]),
    ("call_center", ["831115", "841315", "841316"]),
    ("disenho_arquitectonico", ["801116", "811015"]),
    ("fiducia_publica", ["931515", "841217"]),
    ("servicios_autorizados_sociedades_fiduciarias", ["841218", "841217", "801318", "801317"]),
    ("firma_digital", ["321016", "432332"]),
    ("inventoria_obras_publicas", ["801016", "811015"]),
    ("emergencias_medicas_domicilio", ["851016"]),
    ("senhalizacion_carreteras", ["551217", "721410"]),
    ("servicios_notariales", ["931515"]),
    ("tiquetes_bus", ["781118"]),
]
NO_CLASS = "no_clase"

# Department aliases of the extract recoded to the region dimension's label.
DEPARTMENT_RECODES = {"SAN ANDRES PROVIDENCIA Y SANTA CATALINA": "SAN ANDRES"}
# Aliases of the region map's own spellings, after cleaning.
REGION_RECODES = {"SAN ANDRES Y PROVIDENCIA": "SAN ANDRES", "GUANIA": "GUAINIA"}

# The modelling cohort: one excluded class, one currency, two positive amounts.
EXCLUDED_CLASS = "disenho_arquitectonico"
COHORT_CURRENCY = "PESO COLOMBIANO"

ADDITION_COLUMNS = ["tiempo_adiciones_en_dias", "tiempo_adiciones_en_meses",
                    "valor_total_de_adiciones"]

TRAINING_COLUMNS = ["uid", "nivel_entidad", "regimen_de_contratacion",
                    "valor_contrato_con_adiciones", "objeto_del_contrato_a_la_firma",
                    "origen_de_los_recursos", "departamento_entidad", "clase", "binary_adiciones"]

NUMERIC_PROFILE_COLUMNS = INT_COLUMNS + FLOAT_COLUMNS + ["binary_adiciones"]


# ---------------------------------------------------------------------------- building blocks

def raw_contracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The extract as delivered: all strings."""
    return source_table(spark, source_dir, "contracts_raw")


def bronze(raw: DataFrame) -> DataFrame:
    """Typed, cleaned extract; description, ids, names and load date pass through."""
    return clean_table(raw, CONTRACTS_DICTIONARY)


def product_class(id_clase: str = "id_clase"):
    return C.classify_codes(id_clase, PRODUCT_CLASSES, NO_CLASS)


def addition_flag():
    return C.any_positive(*ADDITION_COLUMNS)


def derive_labels(contracts: DataFrame) -> DataFrame:
    """Recode departments and add ``clase`` and ``binary_adiciones``."""
    return contracts.select(
        *[C.recode("departamento_entidad", DEPARTMENT_RECODES).alias(c)
          if c == "departamento_entidad" else F.col(c) for c in contracts.columns],
        product_class().alias("clase"),
        addition_flag().alias("binary_adiciones"),
    )


def cohort_filter(contracts: DataFrame) -> DataFrame:
    """Keep modelled contracts; a NULL fails its test."""
    keep = ((F.col("clase") != EXCLUDED_CLASS) & (F.col("moneda") == COHORT_CURRENCY)
            & (F.col("cuantia_contrato") > 0) & (F.col("valor_contrato_con_adiciones") > 0))
    return contracts.where(F.coalesce(keep, F.lit(False)))


def cohort_of(bronze_rows: DataFrame) -> DataFrame:
    """Cohort rows: all bronze columns plus ``clase`` and ``binary_adiciones``."""
    return cohort_filter(derive_labels(bronze_rows))


def cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohort_of(bronze(raw_contracts(spark, source_dir)))


def training_rows(cohort_rows: DataFrame) -> DataFrame:
    return cohort_rows.select(*TRAINING_COLUMNS)


def stop_words(spark: SparkSession, source_dir: str, lang: str) -> DataFrame:
    """Stop words of one language as a one-column ``word`` table."""
    return source_table(spark, source_dir, "stop_words").where(F.col("lang") == lang) \
        .select("word").distinct()


def stop_list(spark: SparkSession, source_dir: str, lang: str) -> list[str]:
    """A language's stop words as a Python list, for inlining as a hash set in expressions."""
    return [r.word for r in stop_words(spark, source_dir, lang).collect()]


def region_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Region dimension with names cleaned like the contracts' departments and recoded."""
    regions = source_table(spark, source_dir, "department_regions")
    return regions.select("codigo", "nombre", "geometria_wkt",
                          C.recode(C.clean_category("nombre"), REGION_RECODES).alias("nombre_clean"))


# ---------------------------------------------------------------------------------- queries

def load_contracts_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type the raw extract by the column dictionary and store it as the bronze table."""
    lake = Lake.fresh(spark, "contracts_bronze")
    raw = raw_contracts(spark, source_dir)
    return lake.store(spark, bronze(raw).select(*CONTRACT_COLUMNS), "bronze", "contracts")


def parse_ints(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = raw_contracts(spark, source_dir)
    return raw.select("uid", *[C.parse_int(c).alias(c) for c in INT_COLUMNS])


def parse_floats(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = raw_contracts(spark, source_dir)
    return raw.select("uid", *[C.parse_float(c).alias(c) for c in FLOAT_COLUMNS])


def parse_timestamps(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = raw_contracts(spark, source_dir)
    return raw.select(
        "uid",
        C.parse_timestamp("fecha_ini_ejec_contrato", DATE_PATTERN).alias("fecha_ini_ejec_contrato"),
        C.parse_timestamp("fecha_fin_ejec_contrato", DATETIME_PATTERN)
        .alias("fecha_fin_ejec_contrato"),
    )


def clean_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = raw_contracts(spark, source_dir)
    order = ["nivel_entidad", "regimen_de_contratacion", "id_clase", "rango_de_ejec_del_contrato",
             "origen_de_los_recursos", "moneda", "municipio_entidad", "departamento_entidad"]
    return raw.select("uid", *[C.clean_category(c).alias(c) for c in order])


def clean_region_names(spark: SparkSession, source_dir: str) -> DataFrame:
    return region_names(spark, source_dir).select("codigo", "nombre", "nombre_clean")


def recode_values(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = bronze(raw_contracts(spark, source_dir))
    return rows.select("uid", C.recode("departamento_entidad", DEPARTMENT_RECODES)
                       .alias("departamento_entidad"))


def classify_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = raw_contracts(spark, source_dir)
    cleaned = raw.select("uid", C.clean_category("id_clase").alias("id_clase"))
    return cleaned.select("uid", "id_clase", product_class().alias("clase"))


def flag_any_positive(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = bronze(raw_contracts(spark, source_dir))
    return rows.select("uid", addition_flag().alias("binary_adiciones"))


def build_training_set(spark: SparkSession, source_dir: str) -> DataFrame:
    """Select the cohort's nine modelling columns and store them as the silver table."""
    lake = Lake.fresh(spark, "training_set")
    return lake.store(spark, training_rows(cohort(spark, source_dir)), "silver", "training")


def profile_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile_numeric(cohort(spark, source_dir), NUMERIC_PROFILE_COLUMNS)


def data_quality_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing values, and those that cleaning loses, of every typed column of the extract."""
    return cleaning_losses(raw_contracts(spark, source_dir), CONTRACTS_DICTIONARY)


def contracts_by_year_class(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohort(spark, source_dir).groupBy("anno_firma_del_contrato", "clase") \
        .agg(F.count(F.lit(1)).alias("n"))


def amount_by_year_class(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohort(spark, source_dir).groupBy("anno_firma_del_contrato", "clase") \
        .agg(F.sum("valor_contrato_con_adiciones").alias("total_contrato"))


def top_departments_by_class(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    sums = cohort(spark, source_dir).groupBy("clase", "departamento_entidad") \
        .agg(F.sum("valor_contrato_con_adiciones").alias("total_contrato"))
    top = top_n(sums, "clase", "total_contrato", n, tie_break=["departamento_entidad"],
                round_to=None)
    return top.select("clase", F.col("rank").cast("int"), "departamento_entidad", "total_contrato")


def addition_rate_by_class(spark: SparkSession, source_dir: str) -> DataFrame:
    return addition_rate(cohort(spark, source_dir), "clase")


def addition_rate(cohort_rows: DataFrame, *groups: str) -> DataFrame:
    return cohort_rows.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.col("binary_adiciones").cast("double")).alias("per_adiciones"))


# ------------------------------------------------------------------------------ region maps

BREAK_CLASSES = 5


def with_regions(per_department: DataFrame, spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per department with their region; a department that the map lacks vanishes."""
    regions = region_names(spark, source_dir)
    return per_department.join(regions, F.col("departamento_entidad") == F.col("nombre_clean"))


def region_metric(spark: SparkSession, source_dir: str, metric: str) -> DataFrame:
    """Per-department metric joined to the region dimension and classed by natural breaks.

    The metric is aggregated per department first (one small row per department), then
    inner-joined to the cleaned region names.
    Unmatched departments (NULL included) and regions without contracts vanish.
    """
    aggs = {
        "per_adiciones": F.avg(F.col("binary_adiciones").cast("double")),
        "total_contrato": F.sum("valor_contrato_con_adiciones"),
        "n": F.count(F.lit(1)),
    }
    per_dept = cohort(spark, source_dir).groupBy("departamento_entidad") \
        .agg(aggs[metric].alias(metric))
    out = with_regions(per_dept, spark, source_dir).select("codigo", "nombre_clean", "geometria_wkt", metric)
    # Stored, so that breaks and classes come from the same sums.
    out = Lake.fresh(spark, f"region_{metric}").store(spark, out, "gold", metric)
    return classify_natural_breaks(out, metric, BREAK_CLASSES)


def region_addition_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return region_metric(spark, source_dir, "per_adiciones")


def region_addition_rate_by_class(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of contracts with additions per product class and region, for one map per class.

    Break classes are found over all maps together, so that they share one legend.
    """
    rates = addition_rate(cohort(spark, source_dir), "clase", "departamento_entidad")
    out = with_regions(rates, spark, source_dir).select(
        "clase", "nombre", "codigo", "nombre_clean", "geometria_wkt", "n", "per_adiciones")
    out = Lake.fresh(spark, "region_rate_by_class").store(spark, out, "gold", "per_adiciones")
    return classify_natural_breaks(out, "per_adiciones", BREAK_CLASSES)


def region_total_amount(spark: SparkSession, source_dir: str) -> DataFrame:
    return region_metric(spark, source_dir, "total_contrato")


def region_contract_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return region_metric(spark, source_dir, "n")


def natural_breaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct contract terms, their row counts and natural-break class (rows weigh once)."""
    values = cohort(spark, source_dir).where(F.col("plazo_de_ejec_del_contrato").isNotNull()) \
        .groupBy(F.col("plazo_de_ejec_del_contrato").alias("value")) \
        .agg(F.count(F.lit(1)).alias("rows"))
    return classify_natural_breaks(values, "value", BREAK_CLASSES, weight="rows")
