"""Review-table building blocks: cleaned text, business search, bands, first rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revsift.functions.text import clean_text, clean_tokens


def with_clean_text(df: DataFrame, text_col: str = "text", out: str = "text_clean",
                    tokens: str | None = "tokens") -> DataFrame:
    """Add the cleaned text (computed once) and, optionally, its space-separated tokens."""
    df = df.withColumn(out, clean_text(text_col))
    if tokens:
        df = df.withColumn(tokens, clean_tokens(out))
    return df


def business_match(name: Column, pattern: str | Column, literal: bool = False) -> Column:
    """Case-insensitive search of ``pattern`` in ``name``; NULL names never match.

    The pattern is a regular expression used as typed (Unicode case folding);
    ``literal=True`` searches for the plain text instead.
    """
    if literal:
        pat = F.lower(pattern if isinstance(pattern, Column) else F.lit(pattern))
        return F.coalesce(F.lower(name).contains(pat), F.lit(False))
    if isinstance(pattern, Column):
        return F.coalesce(F.regexp_like(name, F.concat(F.lit("(?iu)"), pattern)), F.lit(False))
    return F.coalesce(name.rlike("(?iu)" + pattern), F.lit(False))


def filter_business(df: DataFrame, pattern: str, name_col: str = "business_name",
                    literal: bool = False) -> DataFrame:
    """Rows whose business name contains a match of ``pattern``."""
    return df.filter(business_match(F.col(name_col), pattern, literal))


def rating_band(rating: Column, high: float = 4, low: float = 2) -> Column:
    """``high`` for ratings of at least ``high``, ``low`` for at most ``low``, else NULL."""
    return F.when(rating >= high, F.lit("high")).when(rating <= low, F.lit("low"))


def first_rows(df: DataFrame, n: int = 100, order_col: str = "ingest_seq") -> DataFrame:
    """The ``n`` rows with the smallest ``order_col`` (a top-n, no global sort)."""
    return df.orderBy(order_col).limit(n)
