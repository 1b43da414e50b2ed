"""Spark jobs agree with their reference SQL in DuckDB, on small and on odd data."""

import pytest

from compare import duck, rows_equal
from termweave.plans import books, contracts, descriptions, duckdb_sql, reports, text_model, timelines

CASES = [
    (contracts.parse_ints, duckdb_sql.PARSED_INTS_SQL),
    (contracts.parse_floats, duckdb_sql.PARSED_FLOATS_SQL),
    (contracts.clean_categories, duckdb_sql.CLEANED_CATEGORIES_SQL),
    (contracts.classify_codes, duckdb_sql.CLASSIFIED_CODES_SQL),
    (contracts.flag_any_positive, duckdb_sql.ADDITION_FLAGS_SQL),
    (contracts.clean_region_names, duckdb_sql.CLEANED_REGION_NAMES_SQL),
    (contracts.contracts_by_year_class, duckdb_sql.CONTRACTS_BY_YEAR_CLASS_SQL),
    (contracts.amount_by_year_class, duckdb_sql.AMOUNT_BY_YEAR_CLASS_SQL),
    (contracts.addition_rate_by_class, duckdb_sql.ADDITION_RATE_BY_CLASS_SQL),
    (contracts.top_departments_by_class, duckdb_sql.TOP_DEPARTMENTS_BY_CLASS_SQL),
    (text_model.clean_text, duckdb_sql.CLEANED_TEXT_SQL),
    (text_model.class_token_counts, duckdb_sql.CLASS_TOKEN_COUNTS_SQL),
    (text_model.term_frequencies, duckdb_sql.TERM_FREQUENCIES_SQL),
    (text_model.tf_idf, duckdb_sql.TF_IDF_SQL),
    (text_model.token_entropy, duckdb_sql.TOKEN_ENTROPY_SQL),
    (text_model.tf_ent, duckdb_sql.TF_ENT_SQL),
    (text_model.log_ent, duckdb_sql.LOG_ENT_SQL),
    (text_model.class_top_terms, duckdb_sql.CLASS_TOP_TERMS_SQL),
    (books.fill_markers, duckdb_sql.FILLED_MARKERS_SQL),
    (books.label_sections, duckdb_sql.SECTION_LABELS_SQL),
    (books.chapters_per_book, duckdb_sql.CHAPTERS_PER_BOOK_SQL),
    (contracts.build_training_set, duckdb_sql.TRAINING_SET_SQL),
    (text_model.class_tfidf_model, duckdb_sql.TF_IDF_SQL),
    (text_model.class_tfent_model, duckdb_sql.TF_ENT_SQL),
    (text_model.class_log_ent_model, duckdb_sql.LOG_ENT_SQL),
    (text_model.tf_histogram_by_class, duckdb_sql.CLASS_TF_HISTOGRAM_SQL),
    (text_model.doc_wordpunct_counts, duckdb_sql.DOC_WORDPUNCT_COUNTS_SQL),
    (books.load_books_bronze, duckdb_sql.BOOKS_BRONZE_SQL),
    (books.book_token_counts, duckdb_sql.BOOK_TOKEN_COUNTS_SQL),
    (books.book_term_weights, duckdb_sql.BOOK_TERM_WEIGHTS_SQL),
    (contracts.recode_values, duckdb_sql.RECODED_DEPARTMENTS_SQL),
    (contracts.parse_timestamps, duckdb_sql.PARSED_TIMESTAMPS_SQL),
    (text_model.top_terms, duckdb_sql.LOWEST_CLASS_TERMS_SQL),
    (books.book_tf_histogram, duckdb_sql.BOOK_TF_HISTOGRAM_SQL),
    (books.chapter_term_weights, duckdb_sql.CHAPTER_TERM_WEIGHTS_SQL),
    (books.book_top_terms, duckdb_sql.BOOK_TOP_TERMS_SQL),
    (timelines.entity_track_record, timelines.ENTITY_TRACK_RECORD_SQL),
    (timelines.entity_running_contracts, timelines.ENTITY_RUNNING_CONTRACTS_SQL),
    (timelines.department_rolling_amount, timelines.DEPARTMENT_ROLLING_AMOUNT_SQL),
    (descriptions.addition_terms, descriptions.ADDITION_TERMS_SQL),
    (reports.contract_totals_cube, reports.CONTRACT_TOTALS_CUBE_SQL),
    (reports.contract_amount_percentiles, reports.CONTRACT_AMOUNT_PERCENTILES_SQL),
]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, request, which, job, sql):
    source = request.getfixturevalue(which)
    got = job(spark, source).collect()
    want = duck(source).sql(sql).fetchall()
    rows_equal(got, want)
