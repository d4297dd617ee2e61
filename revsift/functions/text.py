"""Text expressions.

All of them are built-in Spark functions, so they run inside whole-stage code
generation (the higher-order array functions are interpreted but stay in the
JVM).  White space follows Python's ``str.split``: the class below lists every
character Python treats as white space, which Spark's ``\\s`` does not.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Python's white-space characters as a regular-expression class body
# (tab to carriage return, file/group/record/unit separators, space, NEL,
# NO-BREAK SPACE, OGHAM SPACE MARK, the U+2000 spaces, line and paragraph
# separators, narrow no-break, medium mathematical and ideographic space).
WS = r"\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"

WORD_RUN = f"[^{WS}]+"
LINK_RUN = f"(?:http|www)[^{WS}]+"

# Codes the glossary translator handles; every other code passes text through.
TRANSLATED_LANGUAGES = ("fr", "es", "de", "zh", "ja", "ko", "id", "ms")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """Lower-case; a link run becomes a space; every run outside a-z0-9 becomes one space; trim.

    NULL gives the empty string.
    """
    text = F.lower(F.coalesce(_col(c), F.lit("")))
    text = F.regexp_replace(text, LINK_RUN, " ")
    text = F.regexp_replace(text, "[^a-z0-9]+", " ")
    return F.trim(text)


def strip_punctuation(c: Column | str) -> Column:
    """Lower-case, trim white space, delete every character but a-z, 0-9 and white space."""
    text = F.lower(F.coalesce(_col(c), F.lit("")))
    return F.regexp_replace(trim_space(text), f"[^a-z0-9{WS}]", "")


def trim_space(c: Column | str) -> Column:
    """The text without white space of any kind at its ends."""
    return F.regexp_replace(_col(c), f"^[{WS}]+|[{WS}]+$", "")


def words(c: Column | str) -> Column:
    """The white-space separated words of a text, as Python's ``str.split()``; NULL gives []."""
    return F.regexp_extract_all(F.coalesce(_col(c), F.lit("")), F.lit(WORD_RUN), 0)


def word_count(c: Column | str) -> Column:
    """Number of white-space separated words; NULL, empty and blank give 0."""
    return F.regexp_count(F.coalesce(_col(c), F.lit("")), F.lit(WORD_RUN)).cast("int")


def non_space_chars(c: Column | str) -> Column:
    """Number of characters that are not white space."""
    return F.length(F.regexp_replace(F.coalesce(_col(c), F.lit("")), f"[{WS}]+", "")).cast("int")


def has_visible_text(c: Column | str) -> Column:
    """True when the value holds a non-white-space character; false for NULL."""
    return F.coalesce(_col(c).rlike(f"[^{WS}]"), F.lit(False))


def is_blank(c: Column | str) -> Column:
    """True for NULL, empty and white-space-only values."""
    return ~has_visible_text(c)


def clean_tokens(cleaned: Column | str) -> Column:
    """Space-separated tokens of an already cleaned text; the empty text has none."""
    cleaned = _col(cleaned)
    return F.when(cleaned == "", F.array().cast("array<string>")).otherwise(F.split(cleaned, " "))


def contains_any(c: Column | str, phrases: Iterable[str]) -> Column:
    """True when the text contains one of ``phrases`` as a substring."""
    c = _col(c)
    out = F.lit(False)
    for phrase in phrases:
        out = out | c.contains(phrase)
    return out


def repeats_more_than(tokens: Column | str, times: int) -> Column:
    """True when some element of ``tokens`` occurs more than ``times`` times.

    After sorting, equal tokens are adjacent, so a token occurs more than
    ``times`` times exactly when it equals the element ``times`` places on.
    """
    s = F.sort_array(_col(tokens))
    n = F.size(s)
    steps = F.sequence(F.lit(1), F.greatest(n - times, F.lit(1)))
    return (n > times) & F.exists(steps, lambda i: F.element_at(s, i) == F.element_at(s, i + times))


# Scripts written without spaces between words: each character is a token.
UNSPACED_SCRIPTS = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsHangul}"
LANGUAGE_TOKEN = f"[{UNSPACED_SCRIPTS}]|[\\p{{L}}\\p{{M}}\\p{{N}}&&[^{UNSPACED_SCRIPTS}]]+"


def language_tokens(c: Column | str) -> Column:
    """Tokens that identify a language: lower-cased words, and single characters of unspaced scripts."""
    return F.regexp_extract_all(F.lower(F.coalesce(_col(c), F.lit(""))), F.lit(LANGUAGE_TOKEN), 0)
