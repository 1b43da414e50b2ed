"""Reference SQL, in DuckDB's dialect, for the jobs whose result SQL can state directly.

Each constant computes the same table as the job it is named after, over views named like the
source tables (``contracts_raw``, ``stop_words``, ``book_lines``, ``department_regions``). The
tests run them in DuckDB and compare with the Spark jobs. They are written from the rules, not
from the Spark code: numbers are scrubbed with regexes, entropy uses the direct
-sum(p log2 p) formula, and DuckDB's own quirks are handled (``ß`` is upper-cased by hand,
``ln`` is explicit, float sums are compared with a tolerance).
"""

from __future__ import annotations


def _scrub(col: str) -> str:
    return f"regexp_replace(replace({col}, ',', '.'), '[^0-9.]', '', 'g')"


def int_expr(col: str) -> str:
    s = _scrub(col)
    return (f"CASE WHEN regexp_full_match({s}, '[0-9]+\\.?[0-9]*|\\.[0-9]+') "
            f"THEN TRY_CAST(trunc(TRY_CAST({s} AS DECIMAL(38,6))) AS INTEGER) END")


def float_expr(col: str) -> str:
    s = _scrub(col)
    return (f"CASE WHEN regexp_full_match({s}, '[0-9]+\\.?[0-9]*|\\.[0-9]+') "
            f"THEN TRY_CAST({s} AS DOUBLE) END")


def category_expr(col: str) -> str:
    up = f"upper(replace({col}, 'ß', 'SS'))"
    return f"trim(regexp_replace(translate({up}, 'ÁÉÍÓÚÜ', 'AEIOUU'), '[^A-Z0-9Ñ]+', ' ', 'g'))"


def clean_text_expr(col: str) -> str:
    low = f"translate(lower({col}), 'àèìòù', 'áéíóú')"
    return f"trim(regexp_replace({low}, '[^a-záéíóúüñ]+', ' ', 'g'))"


INTS = ["anno_firma_del_contrato", "plazo_de_ejec_del_contrato", "tiempo_adiciones_en_dias",
        "tiempo_adiciones_en_meses"]
FLOATS = ["cuantia_contrato", "valor_total_de_adiciones", "valor_contrato_con_adiciones"]
CATEGORIES = ["nivel_entidad", "regimen_de_contratacion", "id_clase", "rango_de_ejec_del_contrato",
              "origen_de_los_recursos", "moneda", "municipio_entidad", "departamento_entidad"]

PARSED_INTS_SQL = "SELECT uid, " + ", ".join(f"{int_expr(c)} AS {c}" for c in INTS) + \
    " FROM contracts_raw"

PARSED_FLOATS_SQL = "SELECT uid, " + ", ".join(f"{float_expr(c)} AS {c}" for c in FLOATS) + \
    " FROM contracts_raw"

CLEANED_CATEGORIES_SQL = "SELECT uid, " + \
    ", ".join(f"{category_expr(c)} AS {c}" for c in CATEGORIES) + " FROM contracts_raw"

CLEANED_TEXT_SQL = f"SELECT uid, {clean_text_expr('objeto_del_contrato_a_la_firma')} AS text " \
    "FROM contracts_raw"

PRODUCT_CLASS_CASE = """CASE
  WHEN c IN ('801417') THEN 'bono_medio_de_pago'
  WHEN c IN ('831115', '841315', '841316') THEN 'call_center'
  WHEN c IN ('801116', '811015') THEN 'disenho_arquitectonico'
  WHEN c IN ('931515', '841217') THEN 'fiducia_publica'
  WHEN c IN ('841218', '841217', '801318', '801317') THEN 'servicios_autorizados_sociedades_fiduciarias'
  WHEN c IN ('321016', '432332') THEN 'firma_digital'
  WHEN c IN ('801016', '811015') THEN 'inventoria_obras_publicas'
  WHEN c IN ('851016') THEN 'emergencias_medicas_domicilio'
  WHEN c IN ('551217', '721410') THEN 'senhalizacion_carreteras'
  WHEN c IN ('931515') THEN 'servicios_notariales'
  WHEN c IN ('781118') THEN 'tiquetes_bus'
  ELSE 'no_clase' END"""

CLASSIFIED_CODES_SQL = f"""
SELECT uid, c AS id_clase, {PRODUCT_CLASS_CASE} AS clase
FROM (SELECT uid, {category_expr('id_clase')} AS c FROM contracts_raw)
"""

_BRONZE = ("SELECT uid, nombre_de_la_entidad, nit_de_la_entidad, objeto_del_contrato_a_la_firma, "
           "fecha_de_cargue_en_el_secop, "
           + ", ".join(f"{int_expr(c)} AS {c}" for c in INTS) + ", "
           + ", ".join(f"{float_expr(c)} AS {c}" for c in FLOATS) + ", "
           + ", ".join(f"{category_expr(c)} AS {c}" for c in CATEGORIES)
           + " FROM contracts_raw")

COHORT_CTE = f"""
bronze AS ({_BRONZE}),
labelled AS (
  SELECT * EXCLUDE (departamento_entidad),
    CASE WHEN departamento_entidad = 'SAN ANDRES PROVIDENCIA Y SANTA CATALINA' THEN 'SAN ANDRES'
         ELSE departamento_entidad END AS departamento_entidad,
    {PRODUCT_CLASS_CASE.replace('WHEN c IN', 'WHEN id_clase IN')} AS clase,
    CASE WHEN greatest(tiempo_adiciones_en_dias, tiempo_adiciones_en_meses,
                       valor_total_de_adiciones) > 0 THEN 1 ELSE 0 END AS binary_adiciones
  FROM bronze),
cohort AS (
  SELECT * FROM labelled
  WHERE clase <> 'disenho_arquitectonico' AND moneda = 'PESO COLOMBIANO'
    AND cuantia_contrato > 0 AND valor_contrato_con_adiciones > 0)
"""

ADDITION_FLAGS_SQL = f"WITH {COHORT_CTE.replace('cohort AS', '_unused AS')} " \
    "SELECT uid, binary_adiciones FROM labelled"

CONTRACTS_BY_YEAR_CLASS_SQL = f"""WITH {COHORT_CTE}
SELECT anno_firma_del_contrato, clase, count(*) AS n FROM cohort GROUP BY ALL"""

AMOUNT_BY_YEAR_CLASS_SQL = f"""WITH {COHORT_CTE}
SELECT anno_firma_del_contrato, clase, sum(valor_contrato_con_adiciones) AS total_contrato
FROM cohort GROUP BY ALL"""

ADDITION_RATE_BY_CLASS_SQL = f"""WITH {COHORT_CTE}
SELECT clase, count(*) AS n, avg(binary_adiciones::DOUBLE) AS per_adiciones
FROM cohort GROUP BY ALL"""

TOP_DEPARTMENTS_BY_CLASS_SQL = f"""WITH {COHORT_CTE},
sums AS (SELECT clase, departamento_entidad, sum(valor_contrato_con_adiciones) AS total_contrato
         FROM cohort GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY clase ORDER BY total_contrato DESC,
                  departamento_entidad ASC NULLS LAST) AS rank FROM sums)
SELECT clase, rank::INTEGER AS rank, departamento_entidad, total_contrato FROM ranked
WHERE rank <= 5"""

CLASS_TOKEN_COUNTS_SQL = f"""WITH {COHORT_CTE},
toks AS (SELECT clase, unnest(string_split({clean_text_expr('objeto_del_contrato_a_la_firma')}, ' '))
         AS token FROM cohort)
SELECT clase, token, count(*) AS n FROM toks
WHERE length(token) >= 2 AND token NOT IN (SELECT word FROM stop_words WHERE lang = 'es')
GROUP BY ALL"""

def _weights_sql(select: str, extra: str = "") -> str:
    return f"""WITH {COHORT_CTE},
toks AS (SELECT clase, unnest(string_split({clean_text_expr('objeto_del_contrato_a_la_firma')}, ' '))
         AS token FROM cohort),
counts AS (SELECT clase, token, count(*) AS n FROM toks
           WHERE length(token) >= 2
             AND token NOT IN (SELECT word FROM stop_words WHERE lang = 'es')
           GROUP BY ALL),
docs AS (SELECT count(DISTINCT clase)::DOUBLE AS big_n FROM counts),
totals AS (SELECT clase, sum(n) AS total FROM counts GROUP BY ALL),
globals AS (SELECT token, sum(n) AS global_n, count(*) AS nt FROM counts GROUP BY ALL),
freq AS (SELECT c.clase, c.token, c.n, g.global_n, t.total, c.n / t.total AS tf,
                c.n / g.global_n AS p_ij, g.nt
         FROM counts c JOIN totals t USING (clase) JOIN globals g USING (token)),
ent AS (SELECT token, sum(-p_ij * log2(p_ij)) AS h FROM freq GROUP BY ALL),
w AS (SELECT f.*, ln((SELECT big_n FROM docs) / f.nt) AS idf,
             CASE WHEN (SELECT big_n FROM docs) = 1 THEN NULL
                  ELSE least(greatest(1 - e.h / log2((SELECT big_n FROM docs)), 0), 1) END
               AS entropy_weight
      FROM freq f JOIN ent e USING (token)){extra}
{select}"""


TERM_FREQUENCIES_SQL = _weights_sql(
    "SELECT clase, token, n, global_n::BIGINT AS global_n, total::BIGINT AS total, tf, p_ij FROM w")
TF_IDF_SQL = _weights_sql(
    "SELECT clase, token, n, global_n::BIGINT AS global_n, total::BIGINT AS total, tf, p_ij, idf,"
    " tf * idf AS tf_idf FROM w")
TF_ENT_SQL = _weights_sql(
    "SELECT clase, token, n, global_n::BIGINT AS global_n, total::BIGINT AS total, tf, p_ij,"
    " entropy_weight, tf * entropy_weight AS tf_ent FROM w")
LOG_ENT_SQL = _weights_sql(
    "SELECT clase, token, n, global_n::BIGINT AS global_n, total::BIGINT AS total, tf, p_ij,"
    " entropy_weight, log2(1 + tf) * entropy_weight AS log_ent FROM w")
TOKEN_ENTROPY_SQL = _weights_sql(
    "SELECT DISTINCT token, global_n::BIGINT AS global_n, nt::BIGINT AS nt, entropy_weight FROM w")

CLASS_TOP_TERMS_SQL = _weights_sql(
    "SELECT scheme, clase, rank::INTEGER AS rank, token, weight FROM ranked WHERE rank <= 10",
    """,
long AS (SELECT 'tf_idf' AS scheme, clase, token, tf * idf AS weight FROM w
         UNION ALL SELECT 'tf_ent', clase, token, tf * entropy_weight FROM w),
ranked AS (SELECT *, row_number() OVER (PARTITION BY scheme, clase
           ORDER BY round(weight, 12) DESC, token ASC) AS rank FROM long WHERE weight IS NOT NULL)""")

CLEANED_REGION_NAMES_SQL = f"""
SELECT codigo, nombre,
  CASE c WHEN 'SAN ANDRES Y PROVIDENCIA' THEN 'SAN ANDRES' WHEN 'GUANIA' THEN 'GUAINIA' ELSE c END
    AS nombre_clean
FROM (SELECT codigo, nombre, {category_expr('nombre')} AS c FROM department_regions)
"""

_MARKERS = """
lines AS (SELECT _c0, book, text, CAST(_c0 AS DECIMAL(38,0)) AS pos,
            CASE WHEN starts_with(text, 'VOLUME') THEN text END AS v,
            CASE WHEN starts_with(text, 'CHAPTER') OR starts_with(text, 'Chapter') THEN text END AS c
          FROM book_lines),
filled AS (SELECT _c0, book, text,
  last_value(v IGNORE NULLS) OVER (PARTITION BY book ORDER BY pos
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS volume,
  last_value(c IGNORE NULLS) OVER (PARTITION BY book ORDER BY pos
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS chapter_marker
  FROM lines),
labelled AS (SELECT *, CASE WHEN chapter_marker IS NULL THEN NULL
                            WHEN volume IS NULL THEN chapter_marker
                            ELSE volume || '-' || chapter_marker END AS section FROM filled)
"""

FILLED_MARKERS_SQL = f"WITH {_MARKERS} SELECT _c0, book, text, volume, chapter_marker FROM labelled"

SECTION_LABELS_SQL = f"""WITH {_MARKERS}
SELECT _c0, book, section, (text IS NOT NULL AND section IS NOT NULL) AS kept FROM labelled"""

CHAPTERS_PER_BOOK_SQL = f"""WITH {_MARKERS}
SELECT book, count(DISTINCT section) AS chapters FROM labelled
WHERE text IS NOT NULL AND section IS NOT NULL GROUP BY ALL"""

TRAINING_SET_SQL = f"""WITH {COHORT_CTE}
SELECT uid, nivel_entidad, regimen_de_contratacion, valor_contrato_con_adiciones,
       objeto_del_contrato_a_la_firma, origen_de_los_recursos, departamento_entidad, clase,
       binary_adiciones::INTEGER AS binary_adiciones
FROM cohort"""

CLASS_TF_HISTOGRAM_SQL = _weights_sql(
    "SELECT clase, bin::INTEGER AS bin, count(*) AS tokens FROM binned GROUP BY ALL",
    """,
binned AS (SELECT clase, least((n * 10000) // total + 1, 10) AS bin FROM w)""")

DOC_WORDPUNCT_COUNTS_SQL = f"""WITH {COHORT_CTE},
toks AS (SELECT clase, unnest(string_split({clean_text_expr('objeto_del_contrato_a_la_firma')}, ' '))
         AS token FROM cohort)
SELECT clase, token, count(*) AS n FROM toks
WHERE length(token) >= 1 AND token NOT IN (SELECT word FROM stop_words WHERE lang = 'es')
GROUP BY ALL"""

BOOKS_BRONZE_SQL = f"""WITH {_MARKERS}
SELECT text, book, section AS chapter FROM labelled
WHERE text IS NOT NULL AND section IS NOT NULL"""

_BOOK_COUNTS = f"""{_MARKERS.rstrip()},
bronze AS (SELECT text, book, section AS chapter FROM labelled
           WHERE text IS NOT NULL AND section IS NOT NULL),
toks AS (SELECT book, unnest(string_split({clean_text_expr('text')}, ' ')) AS token FROM bronze),
counts AS (SELECT book, token, count(*) AS n FROM toks
           WHERE length(token) >= 2
             AND token NOT IN (SELECT word FROM stop_words WHERE lang = 'en')
           GROUP BY ALL)"""

BOOK_TOKEN_COUNTS_SQL = f"WITH {_BOOK_COUNTS} SELECT book, token, n FROM counts"

BOOK_TERM_WEIGHTS_SQL = f"""WITH {_BOOK_COUNTS},
docs AS (SELECT count(DISTINCT book)::DOUBLE AS big_n FROM counts),
totals AS (SELECT book, sum(n) AS total FROM counts GROUP BY ALL),
globals AS (SELECT token, sum(n) AS global_n, count(*) AS nt FROM counts GROUP BY ALL),
freq AS (SELECT c.book, c.token, c.n, g.global_n, t.total, c.n / t.total AS tf,
                c.n / g.global_n AS p_ij, g.nt
         FROM counts c JOIN totals t USING (book) JOIN globals g USING (token)),
ent AS (SELECT token, sum(-p_ij * log2(p_ij)) AS h FROM freq GROUP BY ALL)
SELECT f.book, f.token, f.n, f.global_n::BIGINT AS global_n, f.total::BIGINT AS total, f.tf, f.p_ij,
       ln((SELECT big_n FROM docs) / f.nt) AS idf,
       f.tf * ln((SELECT big_n FROM docs) / f.nt) AS tf_idf,
       CASE WHEN (SELECT big_n FROM docs) = 1 THEN NULL
            ELSE least(greatest(1 - e.h / log2((SELECT big_n FROM docs)), 0), 1) END
         AS entropy_weight,
       f.tf * CASE WHEN (SELECT big_n FROM docs) = 1 THEN NULL
            ELSE least(greatest(1 - e.h / log2((SELECT big_n FROM docs)), 0), 1) END AS tf_ent
FROM freq f JOIN ent e USING (token)"""

RECODED_DEPARTMENTS_SQL = f"""
SELECT uid, CASE WHEN d = 'SAN ANDRES PROVIDENCIA Y SANTA CATALINA' THEN 'SAN ANDRES' ELSE d END
  AS departamento_entidad
FROM (SELECT uid, {category_expr('departamento_entidad')} AS d FROM contracts_raw)"""

PARSED_TIMESTAMPS_SQL = """
SELECT uid,
  CASE WHEN regexp_full_match(fecha_ini_ejec_contrato, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN try_strptime(fecha_ini_ejec_contrato, '%Y-%m-%d') END AS fecha_ini_ejec_contrato,
  CASE WHEN regexp_full_match(fecha_fin_ejec_contrato,
                              '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
       THEN try_strptime(fecha_fin_ejec_contrato, '%Y-%m-%d %H:%M:%S') END
    AS fecha_fin_ejec_contrato
FROM contracts_raw"""

LOWEST_CLASS_TERMS_SQL = _weights_sql(
    "SELECT clase, rank::INTEGER AS rank, token, weight FROM ranked WHERE rank <= 15",
    """,
ranked AS (SELECT clase, token, tf * idf AS weight, row_number() OVER (PARTITION BY clase
           ORDER BY round(tf * idf, 12) ASC, token ASC) AS rank FROM w)""")

BOOK_TF_HISTOGRAM_SQL = f"""WITH {_BOOK_COUNTS},
totals AS (SELECT book, sum(n) AS total FROM counts GROUP BY ALL)
SELECT book, least((n * 10000) // total + 1, 10)::INTEGER AS bin, count(*) AS tokens
FROM counts JOIN totals USING (book) GROUP BY ALL"""

_CHAPTER_COUNTS = f"""{_MARKERS.rstrip()},
bronze AS (SELECT text, book, section AS chapter FROM labelled
           WHERE text IS NOT NULL AND section IS NOT NULL),
toks AS (SELECT book, chapter, unnest(string_split({clean_text_expr('text')}, ' ')) AS token
         FROM bronze),
counts AS (SELECT book, chapter, token, count(*) AS n FROM toks
           WHERE length(token) >= 2
             AND token NOT IN (SELECT word FROM stop_words WHERE lang = 'en')
           GROUP BY ALL)"""

CHAPTER_TERM_WEIGHTS_SQL = f"""WITH {_CHAPTER_COUNTS},
docs AS (SELECT count(*)::DOUBLE AS big_n FROM (SELECT DISTINCT book, chapter FROM counts)),
totals AS (SELECT book, chapter, sum(n) AS total FROM counts GROUP BY ALL),
globals AS (SELECT token, sum(n) AS global_n, count(*) AS nt FROM counts GROUP BY ALL),
freq AS (SELECT c.book, c.chapter, c.token, c.n, t.total, c.n / t.total AS tf,
                c.n / g.global_n AS p_ij, g.nt
         FROM counts c JOIN totals t USING (book, chapter) JOIN globals g USING (token)),
ent AS (SELECT token, sum(-p_ij * log2(p_ij)) AS h FROM freq GROUP BY ALL),
w AS (SELECT f.*, ln((SELECT big_n FROM docs) / f.nt) AS idf,
             CASE WHEN (SELECT big_n FROM docs) = 1 THEN NULL
                  ELSE least(greatest(1 - e.h / log2((SELECT big_n FROM docs)), 0), 1) END
               AS entropy_weight
      FROM freq f JOIN ent e USING (token))
SELECT book, chapter, token, n, total::BIGINT AS total, tf, idf, tf * idf AS tf_idf,
       entropy_weight, tf * entropy_weight AS tf_ent FROM w"""

BOOK_TOP_TERMS_SQL = f"""WITH weights AS ({BOOK_TERM_WEIGHTS_SQL}),
long AS (SELECT 'tf_idf' AS scheme, book, token, tf_idf AS weight FROM weights
         UNION ALL SELECT 'tf_ent', book, token, tf_ent FROM weights),
ranked AS (SELECT *, row_number() OVER (PARTITION BY scheme, book
           ORDER BY round(weight, 12) DESC, token ASC) AS rank FROM long WHERE weight IS NOT NULL)
SELECT scheme, book, rank::INTEGER AS rank, token, weight FROM ranked WHERE rank <= 15"""
