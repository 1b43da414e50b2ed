"""Estimated overlaps against plain sets; batches merge in any order and repeats change nothing."""

from pyspark.sql import functions as F

from termweave.lake import Lake
from termweave.operators import vocabularies
from termweave.plans import landing, text_model
from termweave.plans import contracts as K
from termweave.streaming.vocabulary import class_vocabulary_overlap


def test_large_vocabularies_stay_within_the_bound(spark):
    sizes = {"a": (0, 60_000), "b": (30_000, 90_000), "c": (89_000, 89_500), "d": (200_000, 200_010)}
    table = vocabularies.sketch_table(Lake.fresh(spark, "test_vocabularies").path("gold", "sketches"), "doc")
    for batch in (2, 0, 1, 2):
        parts = [spark.range(low, high).where(F.col("id") % 3 == batch).select(F.lit(d).alias("doc"), F.concat(F.lit("t"), "id").alias("token")) for d, (low, high) in sizes.items()]
        tokens = parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])
        table.append(vocabularies.sketch_tokens(tokens.unionByName(parts[2]), "doc"), batch)
    table.compact(spark)
    got = {(r.doc_a, r.doc_b): r for r in vocabularies.vocabulary_overlaps(table.read(spark), "doc", [*sizes, "none"]).collect()}
    assert got.keys() == {(a, b) for a in sizes for b in sizes if a < b}
    for (a, b), r in got.items():
        x, y = set(range(*sizes[a])), set(range(*sizes[b]))
        for estimate, exact in ((r.shared, x & y), (r.only_a, x - y), (r.only_b, y - x)):
            assert abs(estimate - len(exact)) <= 0.04 * len(x | y)


def test_classes_equal_plain_sets(spark, small_dir):
    flow = landing.ContractLanding(Lake.fresh(spark, "test_class_vocabularies"))
    flow.ingest(spark, landing.landing_files(spark, small_dir))
    landed = K.cohort_of(flow.rows(spark).select(*K.CONTRACT_COLUMNS))
    stops = K.stop_words(spark, small_dir, "es")
    sets = {}
    for cohort in (K.cohort(spark, small_dir), landed):
        for r in text_model.counting.doc_token_counts(cohort, "clase", text_model.TEXT, stops).collect():
            sets.setdefault(r.clase, set()).add(r.token)
    want = {(a, b, len(sets[a] & sets[b]), len(sets[a] - sets[b]), len(sets[b] - sets[a])) for a in sets for b in sets if a < b}
    assert set(map(tuple, class_vocabulary_overlap(spark, small_dir).collect())) == want
