"""Cleaning rules for raw, all-string tables, as native column expressions.

The rules follow the procurement workload's conventions: numbers are scrubbed rather than
validated, dates must fit their declared pattern exactly, and categories are upper-cased,
accent-folded labels. Every function is ANSI-safe: malformed input gives NULL, never an error.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from termweave.functions.text import _col

# Upper-case vowels folded by ``clean_category``; other accented letters become spaces.
ACCENTED_UPPER = "ÁÉÍÓÚÜ"
PLAIN_UPPER = "AEIOUU"
CATEGORY_ALPHABET = "A-Z0-9Ñ"


def clean_name(raw: str) -> str:
    """Snake-case a raw column name: lower-case, runs outside a-z become '_', outer '_' go."""
    return re.sub(r"[^a-z]+", "_", raw.lower()).strip("_")


def clean_name_col(c: Column | str) -> Column:
    """``clean_name`` as a column expression, for header rows held in a table."""
    snake = F.regexp_replace(F.lower(_col(c)), "[^a-z]+", "_")
    return F.regexp_replace(snake, "^_+|_+$", "")


def clean_names(names: Sequence[str]) -> list[str]:
    """Clean every name and refuse empty or colliding results, which would lose columns."""
    cleaned = [clean_name(n) for n in names]
    seen: dict[str, str] = {}
    for raw, name in zip(names, cleaned):
        if not name:
            raise ValueError(f"column name {raw!r} is empty once cleaned")
        if name in seen:
            raise ValueError(f"columns {seen[name]!r} and {raw!r} both clean to {name!r}")
        seen[name] = raw
    return cleaned


def _number_scrub(c: Column | str) -> Column:
    # Any comma is a decimal point; everything but digits and dots goes (signs and exponents too).
    return F.regexp_replace(F.translate(_col(c), ",", "."), "[^0-9.]", "")


_DECIMAL_TEXT = r"^([0-9]+\.?[0-9]*|\.[0-9]+)$"


def parse_int(c: Column | str) -> Column:
    """Scrub, read as a decimal number and truncate toward zero into a 32-bit int.

    NULL when nothing numeric is left, when two dots remain, or outside the int range.
    Truncation is done on the text (the integer part), so no rounding can creep in.
    """
    s = _number_scrub(c)
    int_part = F.regexp_extract(s, r"^([0-9]*)", 1)
    whole = F.when(int_part == "", F.lit("0")).otherwise(int_part)
    return F.when(s.rlike(_DECIMAL_TEXT), whole.try_cast("int"))


def parse_float(c: Column | str, dtype: str = "double") -> Column:
    """Scrub and read as a decimal number; NULL when nothing numeric (or two dots) remains."""
    s = _number_scrub(c)
    return F.when(s.rlike(_DECIMAL_TEXT), s.try_cast(dtype))


_FIELD_LETTERS = {"yyyy": 4, "MM": 2, "dd": 2, "HH": 2, "mm": 2, "ss": 2}


def _pattern_regex(pattern: str) -> tuple[str, list[str]]:
    """Turn a fixed-width date pattern into an anchored regex and its field order."""
    out, fields, i = [], [], 0
    while i < len(pattern):
        for field, width in _FIELD_LETTERS.items():
            if pattern.startswith(field, i):
                out.append("[0-5][0-9]" if field == "ss" else f"[0-9]{{{width}}}")
                fields.append(field)
                i += len(field)
                break
        else:
            if pattern[i].isalpha():
                raise ValueError(f"unsupported pattern letter {pattern[i]!r} in {pattern!r}")
            out.append(re.escape(pattern[i]))
            i += 1
    if "yyyy" not in fields or "MM" not in fields or "dd" not in fields:
        raise ValueError(f"pattern {pattern!r} needs yyyy, MM and dd")
    return r"\A" + "".join(out) + r"\z", fields


def parse_timestamp(c: Column | str, pattern: str) -> Column:
    """Parse text that fits ``pattern`` exactly (two-digit fields) into a UTC timestamp.

    Supported fields are ``yyyy MM dd HH mm ss`` with literal separators. Impossible dates such
    as 30 February, second 60, short fields and trailing text all give NULL; a date alone means midnight.
    """
    regex, fields = _pattern_regex(pattern)
    text = _col(c)
    # All fields have fixed widths, so a text that fits has each at the pattern's own position.
    parts = {f: F.substring(text, pattern.index(f) + 1, len(f)).try_cast("int") for f in fields}
    zero = F.lit(0)
    ts = F.try_make_timestamp(
        parts["yyyy"], parts["MM"], parts["dd"],
        parts.get("HH", zero), parts.get("mm", zero), parts.get("ss", zero).cast("decimal(16,6)"),
        F.lit("UTC"),
    )
    return F.when(text.rlike(regex), ts)


def clean_category(c: Column | str) -> Column:
    """Upper-case, fold ÁÉÍÓÚÜ, turn runs outside A-Z 0-9 Ñ into one space, trim. Idempotent."""
    folded = F.translate(F.upper(_col(c)), ACCENTED_UPPER, PLAIN_UPPER)
    return F.trim(F.regexp_replace(folded, f"[^{CATEGORY_ALPHABET}]+", " "))


def recode(c: Column | str, mapping: Mapping[str, str]) -> Column:
    """Replace exact matches of ``mapping``'s keys by their values; keep everything else."""
    col = _col(c)
    if not mapping:
        return col
    out = None
    for old, new in mapping.items():
        out = (F.when(col == old, F.lit(new)) if out is None
               else out.when(col == old, F.lit(new)))
    return out.otherwise(col)


def classify_codes(c: Column | str, labels: Sequence[tuple[str, Sequence[str]]],
                   default: str) -> Column:
    """First label, in order, whose code list holds the value; ``default`` otherwise (NULL too).

    The ordered lists are resolved into one code -> label map when the expression is built
    (the earliest label wins a code), so the value is looked up once: when Catalyst pushes a
    filter on the label down to the scan, the cleaning of the code is not repeated per branch.
    """
    first: dict[str, str] = {}
    for label, codes in labels:
        for code in codes:
            first.setdefault(code, label)
    if not first:
        return F.lit(default)
    lookup = F.create_map(*[F.lit(x) for kv in sorted(first.items()) for x in kv])
    return F.coalesce(F.try_element_at(lookup, _col(c)), F.lit(default))


def any_positive(*cols: Column | str) -> Column:
    """1 when at least one value is above 0, NULLs ignored; 0 otherwise (all NULL included)."""
    values = [_col(c) for c in cols]
    top = values[0] if len(values) == 1 else F.greatest(*values)
    return F.when(top > 0, 1).otherwise(0).cast("int")
