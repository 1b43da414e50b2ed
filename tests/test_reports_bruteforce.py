"""Region maps, class suggestions and book-line scores against plain Python over DuckDB rows."""

from collections import Counter, defaultdict
from itertools import combinations

import pytest

from compare import duck
from termweave.plans import books, contracts, duckdb_sql, text_model
from test_scores_bruteforce import python_clean


@pytest.fixture(params=["small_dir", "odd_dir"])
def source(request):
    return request.getfixturevalue(request.param)


def cohort(source, columns):
    return duck(source).sql(f"WITH {duckdb_sql.COHORT_CTE} SELECT {columns} FROM cohort").fetchall()


def regions(spark, source):
    return {r.nombre_clean: r for r in contracts.region_names(spark, source).collect()}


def spread(values, classes):
    """Sum of squared deviations from the class means."""
    total = 0.0
    for members in classes:
        mean = sum(values[i] for i in members) / len(members)
        total += sum((values[i] - mean) ** 2 for i in members)
    return total


def assert_natural_classes(pairs):
    """Classes are intervals numbered upward, and no other five intervals fit better."""
    pairs = sorted(pairs)
    values, found = [v for v, _ in pairs], [c for _, c in pairs]
    distinct = sorted(set(values))
    assert found == sorted(found) and set(found) == set(range(1, min(5, len(distinct)) + 1))
    assert len({(v, c) for v, c in pairs}) == len(distinct)
    if len(distinct) <= 5:
        return
    grouped = defaultdict(list)
    for i, c in enumerate(found):
        grouped[c].append(i)
    # One bound moved to any other place must not lower the spread; all bounds are tried if few.
    bounds = [max(values[i] for i in grouped[c]) for c in range(1, 5)]
    trials = combinations(distinct[:-1], 4) if len(distinct) <= 25 else (
        sorted([*bounds[:k], b, *bounds[k + 1:]]) for k in range(4) for b in distinct[:-1] if b not in bounds)
    best = spread(values, grouped.values())
    for trial in trials:
        classes = defaultdict(list)
        for i, v in enumerate(values):
            classes[sum(v > b for b in trial)].append(i)
        assert spread(values, classes.values()) >= best * (1 - 1e-9)


METRICS = {"per_adiciones": (contracts.region_addition_rate, lambda rows: sum(r[1] for r in rows) / len(rows)),
           "total_contrato": (contracts.region_total_amount, lambda rows: sum(r[2] for r in rows)),
           "n": (contracts.region_contract_count, len)}


@pytest.mark.parametrize("metric", METRICS)
def test_region_maps(spark, source, metric):
    job, value = METRICS[metric]
    groups = defaultdict(list)
    for row in cohort(source, "departamento_entidad, binary_adiciones, valor_contrato_con_adiciones"):
        groups[row[0]].append(row)
    known = regions(spark, source)
    want = {known[d].codigo: value(rows) for d, rows in groups.items() if d in known}
    got = job(spark, source).collect()
    assert {r.codigo: r[metric] for r in got} == pytest.approx(want) and len(got) == len(want)
    assert_natural_classes([(r[metric], r.break_class) for r in got])


def test_region_maps_by_class(spark, source):
    groups = defaultdict(list)
    for clase, department, added in cohort(source, "clase, departamento_entidad, binary_adiciones"):
        groups[clase, department].append(added)
    known = regions(spark, source)
    want = {(c, known[d].nombre): (len(v), sum(v) / len(v)) for (c, d), v in groups.items() if d in known}
    got = contracts.region_addition_rate_by_class(spark, source).collect()
    assert {(r.clase, r.nombre): (r.n, r.per_adiciones) for r in got} == want and len(got) == len(want)
    assert_natural_classes([(r.per_adiciones, r.break_class) for r in got])


def test_suggested_classes(spark, source):
    weights = {(r[0], r[1]): r[-1] for r in duck(source).sql(duckdb_sql.TF_IDF_SQL).fetchall()}
    classes = sorted({c for c, _ in weights} - {contracts.NO_CLASS})
    want = Counter()
    for uid, clase, text in set(cohort(source, "uid, clase, objeto_del_contrato_a_la_firma")):
        if clase != contracts.NO_CLASS:
            continue
        tokens = python_clean(text or "")
        scores = [(-round(sum(weights.get((c, t)) or 0.0 for t in tokens), 12), c) for c in classes]
        (first, name), (second, _) = sorted(scores)[:2]
        want[uid, name if first else None, round(-first, 9), round(-second, 9)] += 1
    got = Counter((r.uid, r.suggested_class, round(r.score, 9), round(r.runner_up_score, 9))
                  for r in text_model.suggest_classes(spark, source).collect())
    assert got == want


def test_line_scores(spark, source):
    weights = {(r.book, r.chapter, r.token): (r.tf_idf, r.tf_ent)
               for r in books.chapter_term_weights(spark, source).collect()}
    chapters = {key[:2] for key in weights}
    sections = {r["_c0"]: r.section for r in books.label_sections(spark, source).where("kept").collect()}
    want = {}
    for number, text, book in duck(source).sql('SELECT _c0, text, book FROM book_lines').fetchall():
        key = (book, sections.get(number))
        if key in chapters:
            found = [weights.get((*key, t), (0, 0)) for t in (text or "").split()]
            want[number] = (*key, *[pytest.approx(sum(f[i] or 0 for f in found)) for i in (0, 1)])
    got = books.score_books_by_chapter(spark, source).collect()
    assert len(got) == len(want)
    assert {r["_c0"]: (r.book, r.chapter, r.score_tf_idf, r.score_tf_ent) for r in got} == want
