"""Find groups of texts that share most of their five-word shingles.

Two texts are linked when their shingle sets have a Jaccard similarity of at least 0.75; groups are
the connected components of all links.

1. Texts with equal sets form classes. One text stands for each.
2. A set's sketch has ``REGISTERS`` registers (SetSketch: Ertl, 2021): each keeps the smallest of
   its own hash values, as the exponent of a fine geometric scale in 16 bits. Bands of ``BAND``
   registers are equal for two sets with a similarity of 0.75 in all but 5 of a million cases. Texts that share
   a band, directly or through others, make a family. Families hold all links.
3. Families are cut into blocks of bounded size, and each pair of blocks is one task's work, so a
   family of any size is spread out. There the joint likelihood of two sketches, given the sets'
   sizes, says which pairs could be similar enough, and the full sets decide.

Repeated rows count as copies. Null texts and those without words have no shingles and are linked
with nothing. Only hashes leave the tasks that read texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.lake import Lake
from termweave.llm.components import connected
from termweave.llm.flat_text import U64, find_words, hash_words, mixed, text_slices
from termweave.llm.shingles import shingle_sets

REGISTERS = 128
BAND = 4
SCALE = 1.001              # base of the registers' scale
OFFSET = 4000              # moves the scale's exponents, -3700 to 44400, into 16 bits
LIKELY = 0.5               # pairs whose likeliest similarity is lower are not compared in full
BLOCK_TEXTS = 2048
BLOCK_SHINGLES = 1_500_000
_SEEDS = mixed(np.arange(1, REGISTERS + 1, dtype=U64)) | U64(1)


def sketches(shingles: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Registers of each non-empty set, one row of 16-bit numbers each; 0 for empty sets."""
    out = np.zeros((len(rows) - 1, REGISTERS), np.uint16)
    full = np.flatnonzero(np.diff(rows))
    if len(full):
        least = np.stack([np.minimum.reduceat(shingles * seed, rows[:-1][full]) for seed in _SEEDS], axis=1)
        # A uniform minimum is an exponential one after -log(1 - u); smaller minima give larger registers.
        uniform = np.minimum((least.astype(np.float64) + 1) / 2.0**64, 1 - 2.0**-53)
        out[full] = np.floor(OFFSET - np.log(-np.log1p(-uniform)) / np.log(SCALE))
    return out


def likely_pairs(mine: np.ndarray, theirs: np.ndarray, my_sizes: np.ndarray, their_sizes: np.ndarray) -> np.ndarray:
    """Where the joint likelihood of two sketches rises at similarity ``LIKELY``: its maximum is above.

    The likelihood of the numbers of larger, smaller and equal registers has one maximum.
    """
    u = (my_sizes[:, None] / (my_sizes[:, None] + their_sizes[None, :])).astype(np.float32)
    v = 1 - u
    larger, smaller = np.zeros(u.shape, np.float32), np.zeros(u.shape, np.float32)
    for k in range(mine.shape[1]):
        larger += mine[:, None, k] > theirs[None, :, k]
        smaller += mine[:, None, k] < theirs[None, :, k]
    equal = mine.shape[1] - larger - smaller
    up, down = u - v * LIKELY, v - u * LIKELY      # chances of a larger and of a smaller register
    possible = (up > 0) & (down > 0)
    slope = equal / LIKELY - larger * v / np.where(possible, up, 1) - smaller * u / np.where(possible, down, 1)
    return possible & (slope > 0)


def _set_keys(shingles: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """A hash of each whole set."""
    sums = np.concatenate((np.zeros(1, U64), np.cumsum(mixed(shingles))))
    return mixed(sums[rows[1:]] - sums[rows[:-1]] + np.diff(rows).astype(U64)).view(np.int64)


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        ids = batch.column(0)
        for row, text, offsets in text_slices(batch.column(1)):
            words = find_words(text, offsets)
            shingles, rows = shingle_sets(hash_words(text, words), words)
            yield ids.slice(row, len(rows) - 1), shingles, rows


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text: size and hash of its set, and a hash of each band of its sketch."""
    for ids, shingles, rows in _sets(batches):
        registers, sizes = sketches(shingles, rows), np.diff(rows)
        bands = registers.reshape(len(sizes), -1, BAND).copy().view(U64).reshape(len(sizes), -1)
        bands = mixed(bands + np.arange(1, bands.shape[1] + 1, dtype=U64) * _SEEDS[0]).view(np.int64)
        places = pa.array(np.arange(len(sizes) + 1) * bands.shape[1], pa.int32())
        yield pa.RecordBatch.from_arrays([ids, pa.array(sizes), pa.array(_set_keys(shingles, rows)), pa.ListArray.from_arrays(places, pa.array(bands.ravel()))], ["id", "n_shingles", "set_key", "bands"])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text: the hash of its set and the set."""
    for _, shingles, rows in _sets(batches):
        sets = [shingles[rows[i]:rows[i + 1]].tobytes() for i in range(len(rows) - 1)]
        yield pa.RecordBatch.from_arrays([pa.array(_set_keys(shingles, rows)), pa.array(sets, pa.binary())], ["id", "shingles"])


def _links_of_blocks(least_percent: int):
    """Links within a pair of blocks: enough of them to connect all texts that are linked there."""

    def links(batches: pa.Table) -> pa.Table:
        sides = batches.column("side").to_numpy()
        order = np.argsort(sides, kind="stable")
        ids, sides = batches.column("id").to_numpy()[order], sides[order]
        parts = batches.column("shingles").combine_chunks()
        sets = [np.frombuffer(parts[int(i)].as_buffer(), U64) for i in order]
        sizes = np.array([len(s) for s in sets])
        rows = np.concatenate(([0], np.cumsum(sizes)))
        shingles = np.concatenate(sets)
        registers = sketches(shingles, rows)
        half = int((sides == 0).sum())
        mine, theirs = np.arange(half if half < len(ids) else len(ids)), np.arange(half if half < len(ids) else 0, len(ids))
        parent = np.arange(len(ids))

        def root(x: int) -> int:
            while parent[x] != x:
                parent[x] = parent[parent[x]]
                x = parent[x]
            return x

        found = []
        for a in range(0, len(mine), 256):
            for b in range(0, len(theirs), 256):
                left, right = mine[a:a + 256], theirs[b:b + 256]
                if half == len(ids) and right[-1] < left[0]:
                    continue
                label_left, label_right = (np.array([root(int(i)) for i in who]) for who in (left, right))
                apart = label_left[:, None] != label_right[None, :]
                if not apart.any():
                    continue
                maybe = apart & likely_pairs(registers[left], registers[right], sizes[left], sizes[right])
                x, y = maybe.any(axis=1), maybe.any(axis=0)
                if not x.any():
                    continue
                left, right, maybe = left[x], right[y], maybe[x][:, y]
                both = _shared(shingles, rows, left, right)
                linked = maybe & (100 * both >= least_percent * (sizes[left][:, None] + sizes[right][None, :] - both))
                for i, j in zip(*np.nonzero(linked)):
                    p, q = root(int(left[i])), root(int(right[j]))
                    if p != q:
                        parent[max(p, q)] = min(p, q)
                        found.append((ids[left[i]], ids[right[j]]))
        return pa.table({"a": pa.array([f[0] for f in found], pa.int64()), "b": pa.array([f[1] for f in found], pa.int64())})

    return links


def _shared(shingles: np.ndarray, rows: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Sizes of the intersections of all pairs of sets, as products of membership matrices."""
    take = lambda who: (np.concatenate([shingles[rows[i]:rows[i + 1]] for i in who]), np.repeat(np.arange(len(who)), rows[who + 1] - rows[who]))
    (a, in_a), (b, in_b) = take(left), take(right)
    common = np.intersect1d(a, b)
    out = np.zeros((len(left), len(right)))
    for at in range(0, len(common), 8192):
        part = common[at:at + 8192]
        sides = []
        for values, owner, n in ((a, in_a, len(left)), (b, in_b, len(right))):
            place = np.minimum(np.searchsorted(part, values), len(part) - 1)
            hit = part[place] == values
            member = np.zeros((n, len(part)), np.float32)
            member[owner[hit], place[hit]] = 1
            sides.append(member)
        out += sides[0] @ sides[1].T
    return out


def group_near_duplicates(docs: DataFrame, id_col: str, text_col: str, least_percent: int = 75) -> DataFrame:
    """``(id, n_shingles, component_id, kept)`` of every row.

    ``component_id`` is the smallest id of the row's group, and ``kept`` says whether the row has
    it. Ids are whole numbers; a row with a null id is never linked and is kept.
    """
    spark, lake = docs.sparkSession, Lake.fresh(docs.sparkSession, "near-duplicates")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketched = lake.store(spark, texts.mapInArrow(_sketch, "id long, n_shingles long, set_key long, bands array<long>"), "sets", "sketches")
    usable = sketched.where("n_shingles > 0 AND id IS NOT NULL")
    classes = usable.groupBy("set_key").agg(F.min("id").alias("first"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"))
    classes = lake.store(spark, classes, "sets", "classes")

    members = classes.select("set_key", F.explode("bands").alias("band"))
    hubs = members.groupBy("band").agg(F.min("set_key").alias("hub"), F.count("*").alias("n")).where("n > 1").select("band", "hub")
    family = connected(members.join(hubs, "band").where("set_key != hub").select("set_key", "hub"), lake, "families")
    family = classes.drop("bands").join(family.withColumnsRenamed({"node": "set_key", "root": "family"}), "set_key")
    family = lake.store(spark, family, "sets", "families")

    blocks = F.greatest(F.ceil(F.count("*") / BLOCK_TEXTS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int")
    placed = family.join(family.groupBy("family").agg(blocks.alias("blocks")), "family")
    placed = placed.select(F.col("set_key").alias("id"), "family", "blocks", F.pmod(F.xxhash64("set_key"), F.col("blocks")).cast("int").alias("block"))
    sets = texts.join(family.select(F.col("first").alias("id")).hint("shuffle_hash"), "id", "left_semi").mapInArrow(_full_sets, "id long, shingles binary")
    others = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda o: F.struct(
        F.least("block", o).alias("low"), F.greatest("block", o).alias("high"), F.when(F.col("block") > o, 1).otherwise(0).alias("side")))
    pairs = sets.join(placed, "id").select("id", "shingles", "family", F.explode(others).alias("p")).select("id", "shingles", "family", "p.*")
    links = pairs.groupBy("family", "low", "high").applyInArrow(_links_of_blocks(least_percent), "a long, b long")
    groups = connected(links, lake, "groups").withColumnRenamed("node", "set_key")

    named = classes.select("set_key", "first").join(groups, "set_key", "left").withColumn("root", F.coalesce("root", "set_key"))
    smallest = named.groupBy("root").agg(F.min("first").alias("component"))
    named = lake.store(spark, named.join(smallest, "root").select("set_key", "component"), "sets", "groups")
    own = F.when(F.col("id").isNotNull() & (F.col("n_shingles") > 0), F.col("component"))
    return (sketched.select("id", "n_shingles", "set_key").join(named, "set_key", "left").select("id", "n_shingles", F.coalesce(own, "id").alias("component_id"))
            .select(F.col("id").alias(id_col), "n_shingles", "component_id", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept")))
