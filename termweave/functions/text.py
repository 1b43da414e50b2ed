"""Text normalisation and tokenisation as native Spark column expressions.

Everything here is a ``Column -> Column`` function built from Spark SQL built-ins, so it stays
inside whole-stage code generation and never ships rows to Python.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lower-case Spanish alphabet kept by ``clean_text``; everything else becomes a space.
SPANISH_LETTERS = "a-záéíóúüñ"
# Grave accents folded onto the acute accent of the same vowel.
GRAVE_VOWELS = "àèìòù"
ACUTE_VOWELS = "áéíóú"

# A word token is a maximal run of letters, digits, marks and underscores; a punctuation token is a maximal run
# of characters that are neither those nor white space.
WORD_OR_PUNCT_PATTERN = r"(?U)[\p{L}\p{M}\p{Nd}_]+|[^\p{L}\p{M}\p{Nd}_\s]+"
# Runs of white space as Python's ``str.split()`` sees them: Unicode white space (tabs and
# no-break spaces included) plus the four ASCII information separators.
WHITESPACE_RUN_PATTERN = r"(?U)[\s\x{1c}-\x{1f}]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str, alphabet: str = SPANISH_LETTERS) -> Column:
    """Lower-case, fold grave accents to acute, blank everything outside ``alphabet``, squeeze.

    ``alphabet`` is the body of a regex character class. NULL stays NULL; the result is
    idempotent, so cleaning twice changes nothing.
    """
    lowered = F.translate(F.lower(_col(c)), GRAVE_VOWELS, ACUTE_VOWELS)
    return F.trim(F.regexp_replace(lowered, f"[^{alphabet}]+", " "))


def space_tokens(cleaned: Column) -> Column:
    """Split already-cleaned text on single spaces; NULL gives an empty array."""
    return F.coalesce(F.split(cleaned, " "), F.array().cast("array<string>"))


def whitespace_tokens(c: Column | str) -> Column:
    """Split raw text on runs of white space, as ``str.split()`` does; NULL gives [].

    Leading or trailing white space yields empty tokens, which match no vocabulary entry.
    """
    return F.coalesce(F.split(_col(c), WHITESPACE_RUN_PATTERN), F.array().cast("array<string>"))


def word_punct_tokens(c: Column | str) -> Column:
    """Ordered word and punctuation tokens of raw text, keeping case; NULL or '' give []."""
    return F.coalesce(
        F.regexp_extract_all(_col(c), F.lit(WORD_OR_PUNCT_PATTERN), 0),
        F.array().cast("array<string>"),
    )


def drop_tokens(tokens: Column, stop_words: Iterable[str] = (), min_length: int = 1) -> Column:
    """Keep tokens at least ``min_length`` characters long that are not in ``stop_words``.

    The stop list is compared exactly (case-sensitive). Catalyst turns the literal list into a
    hash set, so each test is O(1).
    """
    words = sorted(set(stop_words))

    def keep(t: Column) -> Column:
        cond = F.length(t) >= F.lit(min_length)
        if words:
            cond = cond & ~t.isin(words)
        return cond

    return F.filter(tokens, keep)


def bag_tokens(tokens: Column) -> Column:
    """Tokens prepared for bagging: sorted in code-point order."""
    return F.array_sort(tokens)
