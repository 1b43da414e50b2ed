"""How contracts follow each other: entities' track records and workload, departments' moving totals.

Each job reads the modelling cohort once. The ``*_SQL`` constants state the same tables in DuckDB's dialect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termweave.lake import Lake
from termweave.operators.timeline import as_of_join, day_of, moving_totals, running_intervals
from termweave.plans import contracts as K
from termweave.plans.duckdb_sql import COHORT_CTE

ENTITY, START, END = "nombre_de_la_entidad", "fecha_ini_ejec_contrato", "fecha_fin_ejec_contrato"
DEPARTMENT, AMOUNT = "departamento_entidad", "valor_contrato_con_adiciones"
MOVING_DAYS = 90


def entity_track_record(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each contract with its entity's earlier ones: how many, the share with additions, and the latest."""
    contracts = K.cohort(spark, source_dir).where(F.col(START).isNotNull()) \
        .groupBy(ENTITY, "uid", START).agg(F.max("binary_adiciones").alias("binary_adiciones"))
    contracts = Lake.fresh(spark, "entity_track_record").store(spark, contracts, "silver", "contracts")
    first = F.min(F.struct("uid", "binary_adiciones"))
    days = contracts.groupBy(ENTITY, START).agg(F.count(F.lit(1)).alias("n"), F.sum("binary_adiciones").alias("k"), first.alias("first"))
    # At most a row per day and entity here.
    upto = Window.partitionBy(ENTITY).orderBy(START)
    record = days.select(ENTITY, F.col(START).alias("previous_start"), F.sum("n").over(upto).alias("earlier_contracts"), F.sum("k").over(upto).alias("k"),
                         F.col("first.uid").alias("previous_uid"), F.col("first.binary_adiciones").alias("previous_adiciones"))
    joined = as_of_join(contracts, record, [ENTITY], START, "previous_start", ["previous_uid"])
    return joined.select(ENTITY, "uid", START, "binary_adiciones", F.coalesce("earlier_contracts", F.lit(0)).cast("long").alias("earlier_contracts"),
                         (F.col("k") / F.col("earlier_contracts")).alias("earlier_rate"), "previous_uid", "previous_start", "previous_adiciones")


def entity_running_contracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many contracts each entity has running at once, as stretches of days, and its peak."""
    intervals = K.cohort(spark, source_dir).select(ENTITY, "uid", day_of(START).alias("first_day"), day_of(END).alias("last_day")).distinct()
    return running_intervals(intervals, ENTITY, "first_day", "last_day")


def department_rolling_amount(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each department's contracts and spending over 90 days, beside the 90 days before."""
    started = K.cohort(spark, source_dir).select(DEPARTMENT, day_of(START).alias("day"), AMOUNT)
    totals = moving_totals(started, DEPARTMENT, "day", AMOUNT, MOVING_DAYS)
    return totals.withColumnsRenamed({"n": "contracts", "total": "total_contrato", "previous_n": "previous_contracts"})


# ------------------------------------------------------------------------------ reference SQL

_DATES = f"""
  CASE WHEN regexp_full_match({START}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime({START}, '%Y-%m-%d') END AS {START},
  CASE WHEN regexp_full_match({END}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
       THEN try_strptime({END}, '%Y-%m-%d %H:%M:%S') END AS {END}"""
_DATED_COHORT = COHORT_CTE.replace("FROM contracts_raw", f", {_DATES} FROM contracts_raw")

ENTITY_TRACK_RECORD_SQL = f"""WITH {_DATED_COHORT},
c AS (SELECT {ENTITY} AS e, uid, {START} AS s, max(binary_adiciones) AS b FROM cohort WHERE {START} IS NOT NULL GROUP BY ALL),
pairs AS (SELECT a.e, a.uid, a.s, a.b, p.uid AS p_uid, p.s AS p_s, p.b AS p_b,
                 row_number() OVER (PARTITION BY a.e, a.uid, a.s ORDER BY p.s DESC, p.uid) AS place
          FROM c a LEFT JOIN c p ON a.e = p.e AND p.s < a.s)
SELECT e, uid, s, b, count(p_uid), avg(p_b), any_value(p_uid) FILTER (place = 1), any_value(p_s) FILTER (place = 1),
       any_value(p_b) FILTER (place = 1)
FROM pairs GROUP BY e, uid, s, b"""

ENTITY_RUNNING_CONTRACTS_SQL = f"""WITH {_DATED_COHORT},
c AS (SELECT DISTINCT {ENTITY} AS e, uid, {START}::DATE AS s, {END}::DATE AS t FROM cohort
      WHERE {START} IS NOT NULL AND ({END} IS NULL OR {END}::DATE >= {START}::DATE)),
days AS (SELECT e, s AS d FROM c UNION SELECT e, t + 1 FROM c WHERE t IS NOT NULL),
counts AS (SELECT days.e, d, count(c.uid) AS n FROM days LEFT JOIN c ON days.e = c.e AND s <= d AND (t IS NULL OR t >= d) GROUP BY days.e, d),
starts AS (SELECT * FROM (SELECT *, lag(n) OVER (PARTITION BY e ORDER BY d) AS before FROM counts) WHERE before IS DISTINCT FROM n),
stretches AS (SELECT e, d, (lead(d) OVER (PARTITION BY e ORDER BY d) - 1)::DATE AS upto, n, max(n) OVER (PARTITION BY e) AS peak FROM starts)
SELECT * FROM stretches WHERE n > 0"""

DEPARTMENT_ROLLING_AMOUNT_SQL = f"""WITH {_DATED_COHORT},
c AS (SELECT {DEPARTMENT} AS d, {START}::DATE AS s, {AMOUNT} AS v FROM cohort WHERE {START} IS NOT NULL),
days AS (SELECT DISTINCT d, s FROM c)
SELECT days.d, days.s, count(*) FILTER (c.s > days.s - {MOVING_DAYS}), sum(v) FILTER (c.s > days.s - {MOVING_DAYS}),
       count(*) FILTER (c.s <= days.s - {MOVING_DAYS}), coalesce(sum(v) FILTER (c.s <= days.s - {MOVING_DAYS}), 0)
FROM days JOIN c ON days.d IS NOT DISTINCT FROM c.d AND c.s <= days.s AND c.s > days.s - {2 * MOVING_DAYS}
GROUP BY days.d, days.s"""
