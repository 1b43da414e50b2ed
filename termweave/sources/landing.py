"""Files delivered to a landing folder, held as rows ``(file_name, received_at, encoding, content)``.

Decoding, line splitting and CSV field splitting are native expressions, so a file is parsed
inside the task that reads it: lines never travel to the driver and each file's lines stay
with its row until they are exploded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweave.functions.text import _col

# windows-1252 agrees with ISO-8859-1 except in bytes 0x80-0x9F. These are that block's
# characters for bytes 0x80, 0x82-0x8C, 0x8E, 0x91-0x9C, 0x9E and 0x9F, in byte order (the
# five unassigned bytes 0x81, 0x8D, 0x8F, 0x90 and 0x9D keep their ISO-8859-1 code point).
CP1252_BYTES = ("\x80\x82\x83\x84\x85\x86\x87\x88\x89\x8a\x8b\x8c\x8e"
                "\x91\x92\x93\x94\x95\x96\x97\x98\x99\x9a\x9b\x9c\x9e\x9f")
CP1252_CHARS = "€‚ƒ„…†‡ˆ‰Š‹ŒŽ‘’“”•–—˜™š›œžŸ"

# Charsets Spark's ``decode`` accepts directly.
NATIVE_CHARSETS = ("utf-8", "iso-8859-1", "us-ascii", "utf-16", "utf-16be", "utf-16le", "utf-32")

# A CSV field: double-quoted (quotes doubled inside) when followed by a comma or the end,
# otherwise everything up to the next comma. The quoted form is an unrolled loop with possessive
# quantifiers, so the regex engine does not recurse once per character of a long field.
# Each field starts at the line start or right after a comma (a lookbehind, so an empty field
# never swallows the comma that starts the next one).
CSV_FIELD_PATTERN = r'(?:^|(?<=,))("[^"]*+(?:""[^"]*+)*+"(?=,|$)|[^,]*+)'


def decode_text(content: Column | str, encoding: Column | str) -> Column:
    """Decode bytes by their declared charset; a leading byte-order mark is dropped.

    ``windows-1252`` (``cp1252``) is decoded as ISO-8859-1 and its 0x80-0x9F block mapped to
    the code page's characters. Undeclared or unknown charsets give NULL.
    """
    enc = F.lower(F.trim(_col(encoding)))
    raw = _col(content)
    latin = F.decode(raw, "ISO-8859-1")
    out = F.when(enc.isin("windows-1252", "cp1252"), F.translate(latin, CP1252_BYTES, CP1252_CHARS))
    for cs in NATIVE_CHARSETS:
        aliases = [cs, cs.replace("-", "")] + (["latin-1", "latin1"] if cs == "iso-8859-1" else [])
        out = out.when(enc.isin(*aliases), F.decode(raw, cs.upper()))
    return F.regexp_replace(out, "^\ufeff", "")


def file_lines(files: DataFrame, text: Column, keep: list[str]) -> DataFrame:
    """One row per physical line: ``keep..., line_number`` (1-based) and ``line``.

    Lines end at LF or CRLF; the line end is not part of the line. A final line end does not
    start a new line.
    """
    body = F.regexp_replace(text, r"\r?\n$", "")
    return files.select(*keep, F.posexplode(F.split(body, r"\r?\n", -1)).alias("_pos", "line")) \
        .select(*keep, (F.col("_pos") + 1).cast("bigint").alias("line_number"), "line")


def first_line(text: Column | str) -> Column:
    """Everything before the first line end."""
    return F.regexp_extract(_col(text), r"^([^\r\n]*)", 1)


def is_blank(line: Column | str) -> Column:
    return _col(line).rlike(r"^\s*$")


def csv_fields(line: Column | str) -> Column:
    """The fields of one CSV line, unquoted; an empty field stays ''."""
    raw = F.regexp_extract_all(_col(line), F.lit(CSV_FIELD_PATTERN), 1)

    def unquote(f: Column) -> Column:
        quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
        inner = F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
        return F.when(quoted, inner).otherwise(f)

    return F.transform(raw, unquote)


def field_or_null(fields: Column, i: int) -> Column:
    """The i-th (0-based) field, NULL when empty or missing."""
    v = F.try_element_at(fields, F.lit(i + 1))
    return F.when(v != "", v)
