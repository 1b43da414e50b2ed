"""Spans against Python's own regular expressions. All names, numbers and accounts are made up for the test."""

import hashlib
import re

import pytest

from termweave.llm.personal_data import find_personal_data, replace_personal_data, summarize_personal_data

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(d):
    return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(d))) % 10 == 0


def fits(kind, m):
    d = re.sub("[^0-9]", "", m)
    return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m.split(".")),
            "card": 16 <= len(d) <= 19 and luhn(d), "phone": 8 <= len(d) <= 15}[kind]


def plain_spans(text):
    return [f"{k}:{m.start()}:{m.end()}" for k, p in PLAIN.items() for m in re.finditer(p, text or "") if fits(k, m[0])]


TEXTS = [None, "", "nothing here", "ü mail a.b@c.de, x@y, a@b.c_d@e.f and @q.r", "🙂 1.2.3.4 and 1.2.3.4.5.6.7.8 or 256.1.1.1 000.0.0.01 1.2.3",
         "card 4111 1111 1111 1111, 4111-1111-1111-1112, 41111111111111111111 5500 0000 0000 0004-", "+49 (30) 123-4567. +1 2 +123456789012345678 ++12345678",
         "+1 10.0.0.1 5555 4111111111111111", "a" * 50_000, "1 " * 30_000 + "x", "me@a.io " * 700, "a@b.c" + "@d.e" * 50, "%.+-@-.-", "5 5@5.5.5.5"]


def test_spans_equal_a_plain_search(spark):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS + TEXTS[3:4])], "doc_id long, text string, entities int")
    got = summarize_personal_data(docs, "doc_id", "text").collect()
    assert len(got) == len(TEXTS) + 1
    for r in got:
        want = plain_spans((TEXTS + TEXTS[3:4])[r.doc_id])
        assert ",".join(s for s in r.spans.split(",") if not s.startswith("iban")) == ",".join(want), r.doc_id
        assert r.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest()
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s.startswith(k) for s in want) for k in PLAIN]


def test_bank_accounts_and_context(spark):
    docs = spark.createDataFrame([(1, "IBAN DE89 3704 0044 0532 0130 00 or DE89370400440532013001."), (2, "please call +49 30 1234567"), (3, "lot +49 30 1234567")], "id long, t string")
    got = {r.id: r.entities for r in find_personal_data(docs, "id", "t").collect()}
    assert [(e.kind, e.start, e.end) for e in got[1] if e.kind == "iban"] == [("iban", 5, 32)]
    assert got[2][0].score > got[3][0].score


def test_replaced_texts_hold_no_more(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, _found string")
    clean = replace_personal_data(docs, "text")
    assert clean.columns == docs.columns
    assert {r._found for r in clean.collect()} == {"x"}
    rows = {r.doc_id: r.text for r in clean.collect()}
    assert rows[0] is None and rows[2] == TEXTS[2]
    assert rows[10] == "[EMAIL] " * 700
    assert all(not plain_spans(t) for t in rows.values())


@pytest.mark.parametrize("n", [1, 63, 64, 65, 300])
def test_positions_over_many_matches(spark, n):
    text = "".join(f"{'é' * (i % 7)} u{i}@h.org" for i in range(n))
    docs = spark.createDataFrame([(1, text)], "id long, t string")
    assert [(e.start, e.end) for e in find_personal_data(docs, "id", "t").first().entities] == [m.span() for m in re.finditer(PLAIN["email"], text)]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "id long, t string")
    assert find_personal_data(docs, "id", "t").count() == replace_personal_data(docs, "t").count() == 0
