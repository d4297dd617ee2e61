"""Glossary translation of Chinese and Japanese, which put no spaces between words."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revsift.operators.reference import collect_bounded, one_translation

MAX_TERMS = 1_000_000  # of both languages; tasks hold them all


def unspaced_language(text: Column) -> Column:
    """``ja`` for texts with a Hiragana or Katakana letter, else ``zh`` for texts with a Han character, else NULL."""
    return (F.when(text.rlike(r"[\p{IsHiragana}\p{IsKatakana}&&\p{L}]"), F.lit("ja"))
            .when(text.rlike(r"\p{IsHan}"), F.lit("zh")))


class Terms:
    """A language's glossary, with the lengths of the terms that begin with each character, longest first."""

    def __init__(self, english: dict[str, str]):
        self.english = english
        lengths: dict[str, set[int]] = {}
        for term in english:
            lengths.setdefault(term[0], set()).add(len(term))
        self.lengths = {c: sorted(n, reverse=True) for c, n in lengths.items()}

    def translate(self, text: str) -> str:
        """Replace the longest term at each place, reading on behind it; words in English stand apart."""
        out, at, kept_from, after_term = [], 0, 0, False
        while at < len(text):
            length = next((n for n in self.lengths.get(text[at], ()) if text[at:at + n] in self.english), 0)
            if not length:
                at += 1
                continue
            kept = text[kept_from:at]
            if after_term and not kept[:1].isspace():
                out.append(" ")
            out.append(kept)
            if kept and not kept[-1].isspace():
                out.append(" ")
            out.append(self.english[text[at:at + length]])
            at += length
            kept_from, after_term = at, True
        rest = text[kept_from:]
        return "".join([*out, " " if after_term and rest and not rest[0].isspace() else "", rest])


def translate_unspaced(df: DataFrame, glossary: DataFrame, out: str = "text_en") -> DataFrame:
    """Add ``out`` to rows with ``text`` and a ``language`` of ``unspaced_language``."""
    rows = collect_bounded(one_translation(glossary.filter("language in ('zh', 'ja') and term <> ''")), MAX_TERMS)
    if rows is None:
        raise ValueError(f"a glossary of more than {MAX_TERMS} terms")
    by_language = {name: {r["term"]: r["term_en"] for r in rows if r["language"] == name} for name in ("zh", "ja")}

    @F.pandas_udf("string")
    def translated(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        terms = {name: Terms(english) for name, english in by_language.items()}
        for texts, languages in batches:
            yield pd.Series([terms[name].translate(t) for t, name in zip(texts, languages)], dtype=object)

    return df.withColumn(out, translated("text", "language"))
