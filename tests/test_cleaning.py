"""Cleaning rules on edge cases, under ANSI mode."""

import datetime

import pytest
from pyspark.sql import functions as F

from termweave.functions import cleaning as C
from termweave.functions import text as T


def one_col(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v string")


def test_clean_names():
    assert C.clean_name("Una Columna") == "una_columna"
    assert C.clean_name("Año 2020") == "a_o"
    assert C.clean_name("Fecha de Cargue en el SECOP") == "fecha_de_cargue_en_el_secop"
    with pytest.raises(ValueError):
        C.clean_names(["Col 1", "Col 2"])
    with pytest.raises(ValueError):
        C.clean_names(["123"])


def test_parse_int(spark):
    vals = ["12,7", "-5", "30 días", "n/a", "3000000000", "156,0", "1.234", "2.018", "", None,
            "N/A", ".5", "5."]
    got = [r[0] for r in one_col(spark, vals).select(C.parse_int("v")).collect()]
    assert got == [12, 5, 30, None, None, 156, 1, 2, None, None, None, 0, 5]


def test_parse_float(spark):
    vals = ["$ 12,5", "1e3", "-5000", "86344499.00", "$ 12.500.000", "1.234,56", "N/D", "", None]
    got = [r[0] for r in one_col(spark, vals).select(C.parse_float("v")).collect()]
    assert got == [12.5, 13.0, 5000.0, 86344499.0, None, None, None, None, None]


def test_parse_timestamp(spark):
    vals = ["2020-02-30", "2020-1-5", "2020-01-05 10:00:00", "2020-01-05", "", None, "2020-01-05\n"]
    got = [r[0] for r in one_col(spark, vals).select(C.parse_timestamp("v", "yyyy-MM-dd")).collect()]
    assert got == [None, None, None, datetime.datetime(2020, 1, 5), None, None, None]
    vals = ["2020-01-05 10:11:12", "2020-01-05", "2020-01-05 25:00:00", "2020-01-05 10:00:60"]
    got = [r[0] for r in one_col(spark, vals)
           .select(C.parse_timestamp("v", "yyyy-MM-dd HH:mm:ss")).collect()]
    assert got == [datetime.datetime(2020, 1, 5, 10, 11, 12), None, None, None]


def test_clean_category(spark):
    vals = ["Bogotá, D.C.", "Nariño", "Itagüí", "crèdito", "Peso Colombiano", "801116 ", "", None,
            "straße", " bogotá d.c. "]
    got = [r[0] for r in one_col(spark, vals).select(C.clean_category("v")).collect()]
    assert got == ["BOGOTA D C", "NARIÑO", "ITAGUI", "CR DITO", "PESO COLOMBIANO", "801116", "",
                   None, "STRASSE", "BOGOTA D C"]
    twice = one_col(spark, vals).select(C.clean_category(C.clean_category("v"))).collect()
    assert [r[0] for r in twice] == got


def test_classify_codes_first_match(spark):
    labels = [("a", ["1", "2"]), ("b", ["2", "3"])]
    got = [r[0] for r in one_col(spark, ["1", "2", "3", "4", None])
           .select(C.classify_codes("v", labels, "none")).collect()]
    assert got == ["a", "a", "b", "none", "none"]


def test_any_positive(spark):
    df = spark.createDataFrame([(0, None, 5.0), (0, None, 0.0), (None, None, None)],
                               "a int, b int, c double")
    assert [r[0] for r in df.select(C.any_positive("a", "b", "c")).collect()] == [1, 0, 0]


def test_clean_text(spark):
    vals = ["PRESTACIÒN de Servicios #12, AÑO-2020", "don't", "straße", "123 !!", None]
    got = [r[0] for r in one_col(spark, vals).select(T.clean_text("v")).collect()]
    assert got == ["prestación de servicios año", "don t", "stra e", "", None]


def test_tokenize(spark):
    joined = one_col(spark, ["x\u203fy\u200d_z"]).select(T.word_punct_tokens("v")).first()[0]
    assert joined == ["x", "\u203f", "y", "\u200d", "_z"]
    got = one_col(spark, ["Año 2020, S.A.S.", "", None]).select(T.word_punct_tokens("v")).collect()
    assert [r[0] for r in got] == [["Año", "2020", ",", "S", ".", "A", ".", "S", "."], [], []]
