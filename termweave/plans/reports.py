"""Reports over the whole cohort: totals with all subtotals, and each contract's place among all amounts.

The ``*_SQL`` constants state the same tables in DuckDB's dialect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.lake import Lake
from termweave.operators.percentiles import shares_at_most
from termweave.plans import contracts as K
from termweave.plans.duckdb_sql import COHORT_CTE

AMOUNT = "valor_contrato_con_adiciones"
LEVELS = {"anno_firma_del_contrato": "by_year", "clase": "by_class", "departamento_entidad": "by_department"}


def contract_totals_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contracts, amounts and addition rates at every level of year, class and department, stored as one table.

    The cube is taken over the finest level's sums, so that contracts themselves aren't multiplied by the number of levels.
    """
    finest = K.cohort(spark, source_dir).groupBy(*LEVELS).agg(
        F.count(F.lit(1)).alias("n"), F.sum(AMOUNT).alias("total"), F.sum("binary_adiciones").alias("k"))
    split = [(1 - F.grouping(c)).cast("int").alias(flag) for c, flag in LEVELS.items()]
    cube = finest.cube(*LEVELS).agg(*split, F.sum("n").alias("_n"), F.sum("total").alias("total_contrato"), (F.sum("k") / F.sum("n")).alias("per_adiciones"))
    cube = cube.select(*LEVELS, *LEVELS.values(), F.col("_n").alias("n"), "total_contrato", "per_adiciones")
    return Lake.fresh(spark, "contract_totals").store(spark, cube, "gold", "totals")


def contract_amount_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each contract's final amount as an exact percentile of all contracts and of its class."""
    lake = Lake.fresh(spark, "amount_percentiles")
    rows = lake.store(spark, K.cohort(spark, source_dir).select("uid", "clase", AMOUNT), "silver", "amounts")
    by_class = rows.groupBy("clase", AMOUNT).agg(F.count(F.lit(1)).alias("n"))
    overall = by_class.groupBy(AMOUNT).agg(F.sum("n").alias("n"))
    places = shares_at_most(by_class, ["clase"], AMOUNT, "class_percentile", lake) \
        .join(shares_at_most(overall, [], AMOUNT, "percentile", lake), AMOUNT)
    return rows.join(places, ["clase", AMOUNT]).select("uid", "clase", AMOUNT, "percentile", "class_percentile")


# ------------------------------------------------------------------------------ reference SQL

CONTRACT_TOTALS_CUBE_SQL = f"""WITH {COHORT_CTE}
SELECT {', '.join(LEVELS)}, {', '.join(f'1 - grouping({c})' for c in LEVELS)},
       count(*), sum({AMOUNT}), avg(binary_adiciones)
FROM cohort GROUP BY CUBE ({', '.join(LEVELS)}) HAVING count(*) > 0"""

CONTRACT_AMOUNT_PERCENTILES_SQL = f"""WITH {COHORT_CTE}
SELECT uid, clase, {AMOUNT}, cume_dist() OVER (ORDER BY {AMOUNT}), cume_dist() OVER (PARTITION BY clase ORDER BY {AMOUNT})
FROM cohort"""
