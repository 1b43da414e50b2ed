"""Find personal data in texts, and replace it.

Regular expressions propose spans, validators confirm them (ranges of address parts, numbers of
digits, the Luhn sum of card numbers, the mod-97 sum of bank accounts), and words before a span
that name its kind raise its score. All of it runs as built-in column expressions on whole texts.

The patterns take what a plain leftmost search takes, but begin at the start of a run of fitting
characters only and give nothing back, so that a very long run costs no more than its length.
Positions count characters; ends are exclusive. A null text has no spans.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTEXT_CHARS = 40


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: what proposes it, what confirms it, what is near it."""

    name: str
    needs: str                              # a text without this pattern has none of the kind
    pattern: str
    confirmed: Callable[[Column], Column]
    context: str
    score: float                            # without context; with it, halfway to 1


def _digits(x: Column) -> Column:
    return F.regexp_replace(x, "[^0-9]", "")


def _mod97(account: Column) -> Column:
    """True for bank accounts whose digits, country and check digits last, leave 1 modulo 97."""
    plain = F.regexp_replace(account, " ", "")
    turned = F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4))
    codes = F.transform(F.sequence(F.lit(1), F.length(turned)), lambda i: F.ascii(F.substring(turned, i, F.lit(1))))
    step = lambda left, c: F.when(c < 65, (left * 10 + c - 48) % 97).otherwise((left * 100 + c - 55) % 97)
    return F.length(plain).between(15, 34) & (F.aggregate(codes, F.lit(0), step) == 1)


_PART = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
KINDS = (
    Kind("email", "@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda m: F.lit(True), "mail|contact|write to|schreib|escrib|courriel", 0.9),
    Kind("ip", r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         lambda m: m.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$"), r"\bip\b|address|host|server|adresse|direcci", 0.6),
    Kind("card", "[0-9]{2}|[0-9][ -][0-9]", r"[0-9]++(?:[\x20-][0-9]++)*+",
         lambda m: F.length(_digits(m)).between(16, 19) & F.call_function("luhn_check", _digits(m)), "card|visa|karte|carte|tarjeta", 0.8),
    Kind("phone", r"\+[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]",
         lambda m: F.length(_digits(m)).between(8, 15), r"phone|call|\btel|fax|mobil|anruf|appel|llam", 0.7),
)
BANK_ACCOUNT = Kind("iban", "[A-Z]{2}[0-9]{2}", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
                    _mod97, "iban|account|bank|konto|compte|cuenta", 0.9)
ALL_KINDS = (*KINDS, BANK_ACCOUNT)
_RUN = 64


def _running_sums(x: Column) -> Column:
    """Sums of an array's first 1, 2, ... entries: within runs of 64, on top of the runs before."""
    total = lambda part: F.aggregate(part, F.lit(0), lambda a, b: a + b)
    runs = F.sequence(F.lit(0), F.floor((F.size(x) - 1) / _RUN).cast("int"))
    whole = F.transform(runs, lambda r: total(F.slice(x, r * _RUN + 1, _RUN)))
    before = F.transform(runs, lambda r: total(F.slice(whole, 1, r)))
    return F.flatten(F.transform(F.arrays_zip(runs.alias("r"), before.alias("b")), lambda run: F.transform(
        F.slice(x, run["r"] * _RUN + 1, _RUN), lambda _, i: run["b"] + total(F.slice(x, run["r"] * _RUN + 1, i + 1)))))


def _proposed(text: Column, kind: Kind) -> tuple[Column, Column]:
    """A kind's matches, and the texts before, between and after them; null without a match."""
    possible = text.contains(kind.needs) if kind.needs == "@" else text.rlike(kind.needs)
    return (F.when(possible, F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))),
            F.when(possible, F.split(text, kind.pattern, -1)))


def find_personal_data(docs: DataFrame, id_col: str, text_col: str, kinds: tuple[Kind, ...] = ALL_KINDS) -> DataFrame:
    """``(id, entities)`` of every row; entities are ``(kind, start, end, score)`` by kind and start."""
    found = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    found = found.select("_id", *[c.alias(f"{what}_{k.name}") for k in kinds for what, c in zip(("m", "g"), _proposed(F.col("_text"), k))])
    none = F.array().cast("array<struct<kind:string,start:int,end:int,score:double>>")

    def spans(kind: Kind) -> Column:
        m, g, ends = F.col(f"m_{kind.name}"), F.col(f"g_{kind.name}"), F.col(f"e_{kind.name}")
        near = lambda gap: F.lower(F.substring(gap, -CONTEXT_CHARS, CONTEXT_CHARS)).rlike(kind.context)
        every = F.transform(m, lambda x, i: F.struct(
            F.lit(kind.name).alias("kind"), (F.get(ends, i) - F.length(x)).alias("start"), F.get(ends, i).alias("end"),
            F.when(near(F.get(g, i)), (1 + kind.score) / 2).otherwise(kind.score).alias("score"), kind.confirmed(x).alias("ok")))
        kept = F.transform(F.filter(every, lambda s: s["ok"]), lambda s: F.struct(*[s[c].alias(c) for c in ("kind", "start", "end", "score")]))
        return F.when(F.size(m) > 0, kept).otherwise(none)

    sizes = lambda k: F.zip_with(F.slice(F.col(f"g_{k.name}"), 1, F.size(f"m_{k.name}")), F.col(f"m_{k.name}"), lambda g, m: F.length(g) + F.length(m))
    found = found.select("*", *[F.when(F.size(f"m_{k.name}") > 0, sizes(k)).alias(f"s_{k.name}") for k in kinds])
    found = found.select("*", *[F.when(F.size(f"m_{k.name}") > 0, _running_sums(F.col(f"s_{k.name}"))).alias(f"e_{k.name}") for k in kinds])
    return found.select(F.col("_id").alias(id_col), F.concat(*[spans(k) for k in kinds]).alias("entities"))


def summarize_personal_data(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Counts, and the spans as ``kind:start:end`` joined by commas.

    ``base_sha256`` is the digest of the spans of the four plain kinds; ``spans`` also has bank
    accounts, and ``entities`` the scores. A text without any has an empty string.
    """
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kind = lambda name: F.filter("entities", lambda s: s["kind"] == name)
    plain = F.filter("entities", lambda s: s["kind"] != BANK_ACCOUNT.name)
    return find_personal_data(docs, id_col, text_col).select(
        id_col, *[F.size(of_kind(k.name)).cast("long").alias(f"n_{k.name}") for k in KINDS],
        F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("entities")).alias("spans"), "entities")


def free_name(name: str, taken: list[str]) -> str:
    """``name``, with as many underscores as it takes to differ from all names in use."""
    used = {c.lower() for c in taken}
    while name.lower() in used:
        name += "_"
    return name


def replace_personal_data(docs: DataFrame, text_col: str) -> DataFrame:
    """All rows and columns, with confirmed personal data in the text replaced by its kind, as ``[EMAIL]``.

    Kinds are replaced one after the other, so that of two overlapping spans the earlier kind's
    goes first and the rest is searched again. A null text stays null. Other columns keep their values, whatever their names.
    """
    order = docs.columns
    found_col, between_col = free_name("_found", order), free_name("_between", order)
    for kind in (KINDS[0], BANK_ACCOUNT, KINDS[3], KINDS[2], KINDS[1]):
        found, between = _proposed(F.col(text_col), kind)
        docs = docs.withColumns({found_col: found, between_col: between})
        tag = F.lit(f"[{kind.name.upper()}]")
        parts = F.zip_with(between_col, found_col, lambda gap, m: F.concat(gap, F.when(m.isNull(), F.lit("")).when(kind.confirmed(m), tag).otherwise(m)))
        docs = docs.withColumn(text_col, F.when(F.size(found_col) > 0, F.array_join(parts, "")).otherwise(F.col(text_col)))
    return docs.select(*order)
