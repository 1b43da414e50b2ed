"""Addition periods per contract against plain Python, and losses of cleaning."""

from termweave.operators.cleaning import ColumnDictionary, cleaning_losses
from termweave.plans import contracts as K

SCHEMA = ("uid string, fecha_de_cargue_en_el_secop string, _source_rank int, _received_at timestamp, "
          "_file_name string, _line_number long, tiempo_adiciones_en_dias int, "
          "tiempo_adiciones_en_meses int, valor_total_de_adiciones double")


def test_cleaning_losses(spark):
    rules = ColumnDictionary(ints=["n"], categories=["c"])
    raw = spark.createDataFrame([("1", "x"), ("n/a", "--"), ("N/D", None), ("n/a", " \t"),
                                 (" ", "..")], "n string, c string")
    got = {r.column_name: tuple(r)[1:] for r in cleaning_losses(raw, rules).collect()}
    assert got == {"n": (5, 1, 3, 1, 2, "n/a", 2), "c": (5, 2, 2, 1, 2, "--", 1)}
    empty = cleaning_losses(raw.limit(0), rules).collect()
    assert sorted(tuple(r) for r in empty) == [("c", 0, 0, 0, 0, 0, None, 0), ("n", 0, 0, 0, 0, 0, None, 0)]


def test_losses_of_the_extract(spark, odd_dir):
    raw = K.raw_contracts(spark, odd_dir)
    n = raw.count()
    losses = K.data_quality_summary(spark, odd_dir).collect()
    assert len(losses) == 17
    for r in losses:
        values = [x[0] for x in raw.select(r.column_name).collect()]
        assert r["rows"] == n and r.missing == sum(v is None or not v.strip() for v in values)
        assert r.missing + r.lost + r.kept == n
        if r.lost:
            assert values.count(r.top_lost) == r.top_lost_rows
