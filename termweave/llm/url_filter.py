"""Allow and block pages by listed addresses.

A rule names a host and the beginning of a path, such as ``example.org/en/``. It fits its host and
all subdomains when the page's path starts with the rule's; the longest fitting rule decides, then
the longer host, and of two equal rules ``block``.

Every page has a few addresses that could be listed: each ending of its host with each beginning
of its path, of the lengths that rules have. A blocked Bloom filter of all listed addresses (one
64-bit word per block, four bits per address) drops nearly all of them where the page is read. The
survivors meet the rules in an exact hash join, so the filter's false hits change nothing, and a
list of any size is allowed: its filter stays within ``MAX_WORDS`` words.

Null addresses and those without ``://`` have an empty host and path and fit no rule. Repeated
pages each get their row; other columns than the two named ones are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_WORDS = 1 << 20
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty without ``://``."""
    part = lambda k: F.coalesce(F.regexp_extract(url, _ADDRESS, k), F.lit(""))
    return F.translate(part(1), _UPPER, _LOWER), part(2)


def _block(key: Column, words: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(words)).cast("int")


def _bits(key: Column) -> Column:
    """Four of a word's 64 bits, from a second hash of the address."""
    h = F.xxhash64(key, F.lit("bits"))
    bit = lambda k: F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(h, 6 * k).bitwiseAND(63).cast("int"))
    return bit(0).bitwiseOR(bit(1)).bitwiseOR(bit(2)).bitwiseOR(bit(3))


def bloom_words(keys: DataFrame, words: int) -> DataFrame:
    """One row: an array of the filter's words, from a table with one column of addresses."""
    key = F.col(keys.columns[0])
    filled = keys.select(_block(key, words).alias("block"), _bits(key).alias("bits"))
    empty = keys.sparkSession.range(words).select(F.col("id").cast("int"), F.lit(0).cast("long"))
    return (filled.union(empty).groupBy("block").agg(F.bit_or("bits").alias("word"))
            .agg(F.sort_array(F.collect_list(F.struct("block", "word"))).alias("blocks"))
            .select(F.col("blocks.word").alias("words")))


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str, url_col: str, default: str = "allow") -> DataFrame:
    """``(id, host, path, rule, verdict)`` of every page.

    ``rules`` has the strings ``host``, ``path`` (empty or beginning with ``/``) and ``verdict``
    (``allow`` or ``block``). ``rule`` is host and path of the rule that decided, or null, and then
    ``verdict`` is ``default``. Without rules every page gets the default.
    """
    host, path = host_and_path(F.col("_url"))
    seen = pages.select(F.col(id_col).alias("_id"), F.col(url_col).alias("_url")).select("_id", "_url", host.alias("host"), path.alias("path"))
    listed = rules.select(F.concat("host", "path").alias("key"), F.length("host").alias("host_length"), "verdict",
                          F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("length")).where("key IS NOT NULL")
    shape = listed.agg(F.collect_set("labels").alias("labels"), F.collect_set("length").alias("lengths"), F.count("*").alias("n")).first()
    labels, lengths = (F.array(*map(F.lit, sorted(x) or [0])) for x in (shape.labels, shape.lengths))
    words = 1 << max(4, min(MAX_WORDS.bit_length() - 1, (shape.n // 4).bit_length()))

    names = F.split("host", r"\.")
    hosts = F.transform(F.filter(labels, lambda n: n <= F.size(names)), lambda n: F.array_join(F.slice(names, -n, n), "."))
    paths = F.transform(F.filter(lengths, lambda n: n <= F.length("path")), lambda n: F.substring(F.col("path"), F.lit(1), n))
    keys = F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: F.concat(h, p))))
    word = F.element_at(bloom_words(listed.select("key"), words).scalar(), _block(F.col("key"), words) + 1)
    possible = seen.select("_id", "_url", F.explode(keys).alias("key")).where(word.bitwiseAND(_bits(F.col("key"))) == _bits(F.col("key")))
    best = F.max(F.struct(F.length("key"), "host_length", "verdict", "key")).alias("best")
    decided = possible.join(listed, "key").groupBy(F.col("_id").alias("i"), F.col("_url").alias("u")).agg(best)
    return (seen.join(decided, F.col("_id").eqNullSafe(F.col("i")) & F.col("_url").eqNullSafe(F.col("u")), "left")
            .select(F.col("_id").alias(id_col), "host", "path", F.col("best.key").alias("rule"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))
