"""Mix the texts of several sources to target weights.

Each source's texts are packed end to end into blocks of ``BLOCK_WORDS`` words. The mixture is a
row of output shards with one slot per block. Every shard gets the whole part of each source's
expected number of slots, and its remaining slots are drawn from a multinomial distribution over
the fractions, so that totals stay close to the targets. A source's slots, counted through all
shards, go to its blocks by a pseudorandom permutation per pass; a last join by block number tells
which words of which text each slot takes. A block is used at most ``MAX_PASSES`` times.

Everything random is a hash of the seed and a number, so reruns agree. The work is split by block
and by hashed groups of texts, never by source alone, so one source may hold most rows.

A null text has no words and is never taken; null is a source of its own, after all others.
Repeated rows count as texts of their own. Without any words all targets are zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from termweave.lake import Lake

BLOCK_WORDS = 64
SHARD_SLOTS = 4096
MAX_SHARDS = 10_000
MAX_PASSES = 2
GROUPS = 4096              # hashed groups of a source's texts, each laid out by one task
SLOTS_PER_TASK = 500_000
_SPACE = r"[\x20\x09-\x0D]"
_WORD = r"[^\x20\x09-\x0D]++"


def _uniform(*what) -> Column:
    """A number from 0 (included) to 1 that depends on nothing but its arguments."""
    return F.shiftrightunsigned(F.xxhash64(*[F.lit(x) if not isinstance(x, Column) else x for x in what]), 11) / float(1 << 53)


def source_targets(sizes: DataFrame, weights: list[float], share: float) -> DataFrame:
    """``(source, number, source_size, blocks, target)`` from one row per text with ``source`` and ``size``.

    ``weights`` repeat over the sources in code-point order, null last. The targets add up to
    ``share`` of all words; none passes ``MAX_PASSES`` times its source's size, and what it can't
    take goes to the others by weight. Over sources ordered by size per weight, the level that
    words per weight reach is the largest that any prefix of full sources leaves to the rest.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    full_first = Window.orderBy(F.col("most") / F.col("weight"), "number")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("number") % len(weights) + 1).cast("int"))
    mix = (sources.withColumn("number", F.row_number().over(by_name) - 1)
           .withColumn("weight", weight).withColumn("most", F.col("source_size") * float(MAX_PASSES))
           .withColumn("all", F.sum("source_size").over(everything) * share))
    before = F.coalesce(F.sum("most").over(full_first.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(full_first.rowsBetween(0, Window.unboundedFollowing))
    return (mix.withColumn("level", (F.col("all") - before) / left).withColumn("level", F.max("level").over(everything))
            .select("source", "number", "source_size", F.ceil(F.col("source_size") / BLOCK_WORDS).alias("blocks"),
                    F.least(F.col("weight") * F.col("level"), F.col("most")).alias("target")))


def permuted(place: Column, size: Column, *key, rounds: int = 20) -> Column:
    """A pseudorandom permutation of 0..size-1, for any size (Hoang, Morris and Rogaway's swap-or-not).

    Each round pairs every number with its mirror image around a secret point and swaps a pair or
    not by a secret bit of the larger one.
    """
    salt = F.xxhash64(*[F.lit(k) if not isinstance(k, Column) else k for k in key])

    def step(x: Column, i: Column) -> Column:
        mirror = F.pmod(F.pmod(F.xxhash64(salt, i), size) - x, size)
        return F.when(F.xxhash64(salt, i, F.greatest(x, mirror)).bitwiseAND(1) == 1, mirror).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), place, step)


def mixture_slots(targets: DataFrame, seed: int) -> DataFrame:
    """``(shard, number, pass, block)``: a row for every slot of the mixture.

    A slot that would begin a source's third pass stays empty.
    """
    words = targets.agg(F.coalesce(F.sum("target"), F.lit(0.0))).first()[0]
    slots = round(words / BLOCK_WORDS)
    shards = max(1, min(MAX_SHARDS, slots // SHARD_SLOTS))
    tasks = -(-slots // SLOTS_PER_TASK) or 1
    every_shard = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")))
    size = F.floor((F.col("shard") + 1) * slots / shards) - F.floor(F.col("shard") * slots / shards)
    counts = targets.where("target > 0").select("number", "blocks", (F.col("target") / max(words, 1.0)).alias("part"), every_shard.alias("shard")).withColumn("slots", size)
    counts = counts.withColumn("expected", F.col("slots") * F.col("part")).withColumn("sure", F.floor("expected"))
    in_shard = Window.partitionBy("shard")
    upto = F.sum(F.col("expected") - F.col("sure")).over(in_shard.orderBy("number"))
    counts = (counts.withColumn("upto", upto).withColumn("open", F.col("slots") - F.sum("sure").over(in_shard))
              .withColumn("from", F.col("upto") - (F.col("expected") - F.col("sure"))).withColumn("width", F.max("upto").over(in_shard)))
    draw = lambda i: _uniform(seed, "draw", F.col("shard"), i) * F.col("width")
    drawn = F.size(F.filter(F.sequence(F.lit(1), F.col("open")), lambda i: (draw(i) >= F.col("from")) & (draw(i) < F.col("upto"))))
    counts = counts.withColumn("count", F.col("sure") + F.when(F.col("open") > 0, drawn).otherwise(0))
    first = F.sum("count").over(Window.partitionBy("number").orderBy("shard")) - F.col("count")
    counts = counts.withColumn("first", first).where("count > 0").select("shard", "number", "blocks", "first", "count").repartition(tasks, "shard", "number")
    every = counts.select("*", F.explode(F.sequence(F.lit(0), F.col("count") - 1)).alias("i")).withColumn("k", F.col("first") + F.col("i"))
    every = every.withColumn("pass", F.floor(F.col("k") / F.col("blocks"))).where(F.col("pass") < MAX_PASSES)
    block = permuted(F.col("k") % F.col("blocks"), F.col("blocks"), seed, F.col("number"), F.col("pass"))
    return every.select("shard", "number", "pass", block.alias("block"))


def packed_texts(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Each text's place in its source's row of words: ``(id, size, number, group, place, first)``."""
    numbered = sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).select("id", "size", "number", "source_size", "target", "group")
    laid = Window.partitionBy("number", "group").orderBy("id", "size")
    texts = numbered.withColumn("place", F.row_number().over(laid)).withColumn("upto", F.sum("size").over(laid.rowsBetween(Window.unboundedPreceding, 0)))
    groups = numbered.groupBy("number", "group").agg(F.sum("size").alias("words"))
    groups = groups.select("number", "group", (F.sum("words").over(Window.partitionBy("number").orderBy("group")) - F.col("words")).alias("before"))
    return texts.join(groups, ["number", "group"]).withColumn("first", F.col("before") + F.col("upto") - F.col("size")).drop("upto", "before")


def mix_sources(docs: DataFrame, id_col: str, text_col: str, source_col: str, weights: list[float], share: float, seed: int = 1) -> tuple[DataFrame, DataFrame]:
    """The mixture as two tables: what each text gives, and the slots with their pieces of text.

    The first is ``(id, size, source_size, target, taken)`` with a row for every input row. The
    second is ``(shard, pass, id, from_word, words, size, target)``: which words of a text a slot takes.
    """
    spark, lake = docs.sparkSession, Lake.fresh(docs.sparkSession, "source-mix")
    sizes = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.coalesce(F.regexp_count(text_col, F.lit(_WORD)), F.lit(0)).cast("long").alias("size"))
    sizes = lake.store(spark, sizes.withColumn("group", F.pmod(F.xxhash64("id", "size"), F.lit(GROUPS)).cast("int")), "mix", "sizes")
    targets = lake.store(spark, source_targets(sizes, weights, share), "mix", "targets")
    texts = packed_texts(sizes, targets)
    last = F.floor((F.col("first") + F.col("size") - 1) / BLOCK_WORDS)
    blocks = F.when(F.col("size") > 0, F.sequence(F.floor(F.col("first") / BLOCK_WORDS), last))
    pieces = texts.select("*", F.explode_outer(blocks).alias("block"))
    begin = F.greatest(F.col("first"), F.col("block") * BLOCK_WORDS)
    pieces = pieces.withColumn("from_word", begin - F.col("first")) \
        .withColumn("words", F.least(F.col("first") + F.col("size"), (F.col("block") + 1) * BLOCK_WORDS) - begin)
    # Spark takes the slots for as small as the counts they come from and would broadcast them; they grow with the texts.
    slots = mixture_slots(targets, seed).hint("merge")
    times = slots.groupBy("number", "block").agg(F.count("*").alias("times")).hint("merge")
    given = (pieces.join(times, ["number", "block"], "left")
             .groupBy("number", "group", "place", "id", "size", "source_size", "target")
             .agg(F.coalesce(F.sum(F.col("words") * F.col("times")), F.lit(0)).cast("long").alias("taken"))
             .select(F.col("id").alias(id_col), "size", "source_size", "target", "taken"))
    taken = slots.join(pieces, ["number", "block"]).select("shard", "pass", F.col("id").alias(id_col), "from_word", "words", "size", "target")
    return given, taken


def cut_texts(docs: DataFrame, text_col: str, pieces_col: str) -> DataFrame:
    """A row for every piece of a text, with ``text_col`` cut down to it.

    ``pieces_col`` lists pieces that ``mix_sources`` gives for the text, as structs with ``from_word`` and ``words``; the
    structs' fields become columns. White space within a piece stays as it is.

    Blocks divide a text into a first piece, which ends with its block, and pieces of ``BLOCK_WORDS`` words. One
    regular expression takes the first piece and another all others, so that a text is read once.
    """
    others = [c for c in docs.columns if c not in (text_col, pieces_col)]
    fields = docs.schema[pieces_col].dataType.elementType.names
    first = F.array_max(F.transform(pieces_col, lambda p: F.when(p["from_word"] > 0, (p["from_word"] - 1) % BLOCK_WORDS + 1).otherwise(p["words"])))
    docs = docs.withColumn("_first", first)
    head = F.format_string(f"^{_SPACE}*+{_WORD}(?:{_SPACE}++{_WORD}){{%d}}", F.col("_first") - 1)
    docs = docs.withColumn("_head", F.call_function("regexp_extract", F.col(text_col), head, F.lit(0)))
    docs = docs.withColumn("_rest", F.substring(F.col(text_col), F.length("_head") + 1, F.length(text_col)))
    rest = F.regexp_extract_all("_rest", F.lit(f"{_WORD}(?:{_SPACE}++{_WORD}){{0,{BLOCK_WORDS - 1}}}+"), F.lit(0))
    docs = docs.withColumn("_cuts", F.concat(F.array(F.regexp_replace("_head", f"^{_SPACE}+", "")), rest))
    number = lambda p: F.when(p["from_word"] > 0, F.floor((p["from_word"] - F.col("_first")) / BLOCK_WORDS) + 2).otherwise(1).cast("int")
    cut = F.transform(pieces_col, lambda p: F.struct(F.element_at("_cuts", number(p)).alias("cut"), p.alias("piece")))
    return docs.select(*others, F.explode(cut).alias("_cut")).select(F.col("_cut.cut").alias(text_col), *others, *[f"_cut.piece.{f}" for f in fields])
