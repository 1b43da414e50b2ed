"""What the words of a contract's description say about what happens to the contract later.

``ADDITION_TERMS_SQL`` states the same table in DuckDB's dialect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.lake import Lake
from termweave.operators.association import term_outcomes
from termweave.plans import contracts as K
from termweave.plans.duckdb_sql import COHORT_CTE, clean_text_expr
from termweave.plans.text_model import DOC, LANG, TEXT


def addition_terms(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often contracts whose description holds a word get additions, against the class's other contracts."""
    found = term_outcomes(K.cohort(spark, source_dir), DOC, TEXT, "binary_adiciones", K.stop_words(spark, source_dir, LANG),
                          Lake.fresh(spark, "addition_terms"))
    return found.select(DOC, "token", F.col("rows").alias("contracts"), F.col("positive").alias("with_additions"),
                        F.col("rate").alias("per_adiciones"), F.col("other_rate").alias("per_others"), "chi2")


# ------------------------------------------------------------------------------ reference SQL

ADDITION_TERMS_SQL = f"""WITH {COHORT_CTE},
numbered AS (SELECT row_number() OVER () AS i, clase, binary_adiciones AS y, {clean_text_expr(TEXT)} AS text FROM cohort),
held AS (SELECT DISTINCT i, clase, y, unnest(string_split(text, ' ')) AS token FROM numbered),
terms AS (SELECT clase, token, count(*) AS n, sum(y) AS k FROM held
          WHERE length(token) >= 2 AND token NOT IN (SELECT word FROM stop_words WHERE lang = '{LANG}') GROUP BY ALL),
classes AS (SELECT clase, count(*) AS cn, sum(binary_adiciones) AS ck FROM cohort GROUP BY ALL)
SELECT clase, token, n, k::BIGINT, k / n, CASE WHEN cn > n THEN (ck - k) / (cn - n) END,
       CASE WHEN cn > n AND ck > 0 AND ck < cn
            THEN round(cn::DOUBLE * (k * (cn - n - ck + k) - (n - k) * (ck - k))::DOUBLE ** 2
                       / (n::DOUBLE * (cn - n) * ck * (cn - ck)), 6) END
FROM terms JOIN classes USING (clase)"""
