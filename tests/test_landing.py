"""Landed files: decoding, CSV fields against Python's csv module, idempotent ingestion."""

import csv
import datetime
import hashlib

import pytest
from pyspark.sql import functions as F

from termweave.lake import Lake
from termweave.plans import contracts as K
from termweave.plans import landing as LD
from termweave.sources import landing as L

# Made-up CSV lines with quoting corner cases.
LINES = [
    'a,b,c', 'a,,c', ',', '', 'a,"b,c",d', '"he said ""hi""",x', '"",""', 'a,b,', '"x"y,z',
    '"' + 'w' * 20000 + '",tail',
]


def test_csv_fields_match_python(spark):
    df = spark.createDataFrame([(x,) for x in LINES], "line string")
    got = [r[0] for r in df.select(L.csv_fields("line")).collect()]
    for line, fields in zip(LINES, got):
        if line == '"x"y,z':
            assert len(fields) == 2
            continue
        assert fields == next(csv.reader([line])) or (line == "" and fields == [""])


def test_cp1252_and_bom(spark):
    text = "naïve “quotes” – dash €"
    rows = [(bytearray(text.encode("cp1252")), "windows-1252"),
            (bytearray(b"\xef\xbb\xbf" + text.encode("utf-8")), "utf-8")]
    df = spark.createDataFrame(rows, "content binary, encoding string")
    assert [r[0] for r in df.select(L.decode_text("content", "encoding")).collect()] == [text, text]


def header():
    names = ["UID", "Anno Firma del Contrato", "Nivel Entidad", "Nombre de la Entidad",
             "NIT de la Entidad", "Departamento Entidad", "Municipio Entidad",
             "Regimen de Contratacion", "ID Clase", "Objeto del Contrato a la Firma",
             "Cuantia Contrato", "Valor Total de Adiciones", "Valor Contrato con Adiciones",
             "Plazo de Ejec del Contrato", "Rango de Ejec del Contrato",
             "Tiempo Adiciones en Dias", "Tiempo Adiciones en Meses", "Fecha Ini Ejec Contrato",
             "Fecha Fin Ejec Contrato", "Origen de los Recursos", "Moneda",
             "Fecha de Cargue en el SECOP"]
    return ",".join(names)


def row(uid, load, obj="obra", money="100"):
    # A made-up contract line.
    vals = [uid, "2020", "TERRITORIAL", "ALCALDIA", "1-1", "Antioquia", "X", "Regimen Especial",
            "781118", f'"{obj}"', money, "0", money, "10", "D", "0", "0", "2020-01-01",
            "2020-02-01 00:00:00", "Recursos Propios", "Peso Colombiano", load]
    return ",".join(vals)


def files(spark):
    good = "\r\n".join([header(), row("u1", "2022-01-26"), "", "too,few",
                        row("u2", "2022-01-26", 'a, ""b""')]) + "\r\n"
    bad_header = "\n".join(["UID,Other", "x,y"]) + "\n"
    t0 = datetime.datetime(2022, 1, 26, 5, 0, 0)
    rows = [
        ("contratos/a.csv", t0, "utf-8", bytearray(b"\xef\xbb\xbf" + good.encode())),
        ("contratos/a_again.csv", t0 + datetime.timedelta(hours=1), "utf-8",
         bytearray(b"\xef\xbb\xbf" + good.encode())),
        ("contratos/b.csv", t0, "utf-8", bytearray(bad_header.encode())),
        ("libros/x.csv", t0, "windows-1252", bytearray(b",text,book\n")),
    ]
    return spark.createDataFrame(rows, "file_name string, received_at timestamp, encoding string, "
                                 "content binary")


def test_ingest_quarantine_and_rerun(spark):
    flow = LD.ContractLanding(Lake.fresh(spark, "test_ingest"))
    landed = files(spark)
    flow.ingest(spark, landed)
    rows = flow.rows(spark).collect()
    assert sorted((r.uid, r.file_name) for r in rows) == [("u1", "contratos/a.csv"),
                                                         ("u2", "contratos/a.csv")]
    assert [r.objeto_del_contrato_a_la_firma for r in rows if r.uid == "u2"] == ['a, "b"']
    bad = sorted((r.file_name, r.line_number, r.fields, r.reason)
                 for r in flow.quarantine(spark).collect())
    assert bad == [("contratos/a.csv", 4, 2, "field_count"), ("contratos/b.csv", 2, 2, "header")]
    flow.ingest(spark, landed)
    assert flow.rows(spark).count() == 2


def test_replayed_batch_replaces_its_own_output(spark):
    flow = LD.ContractLanding(Lake.fresh(spark, "test_replay"))
    landed = files(spark)
    flow.ingest(spark, landed, batch_id=0)
    first = sorted(tuple(r) for r in flow.rows(spark).collect())
    flow.ingest(spark, landed, batch_id=0)
    assert sorted(tuple(r) for r in flow.rows(spark).collect()) == first
    assert flow.quarantine(spark).count() == 2
