"""Small reference tables (lexicon, label terms, glossary, stop words) as in-row lookups.

A reference table that fits the bound is collected once and becomes a literal
map, so every review is scored inside its own row with no shuffle and no join
back.  The bound is checked before anything is collected; a larger table
returns None and the caller takes its join-based path instead.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest reference table turned into a literal map.  Map lookups scan the
# keys, so a few thousand entries is the useful limit.
MAX_INLINE_ENTRIES = 2000


def collect_bounded(df: DataFrame, limit: int = MAX_INLINE_ENTRIES) -> list | None:
    """The rows of ``df`` if there are at most ``limit`` of them, else None."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        return None
    return rows


def literal_map(entries: dict, value_type: str) -> Column:
    """A literal ``MAP<STRING, value_type>`` column from a Python dict."""
    if not entries:
        return F.create_map().cast(f"map<string,{value_type}>")
    pairs = chain.from_iterable((F.lit(k), F.lit(v).cast(value_type)) for k, v in sorted(entries.items()))
    return F.create_map(*pairs)


def literal_array(values) -> Column:
    """A literal ``ARRAY<STRING>`` column."""
    values = sorted(set(values))
    if not values:
        return F.array().cast("array<string>")
    return F.array(*[F.lit(v) for v in values])


def one_entry_per_term(lexicon: DataFrame) -> DataFrame:
    """The lexicon with one row for each term and kind: of repeated ones, that with the smallest scores."""
    scores = F.struct("polarity", "subjectivity", "intensity")
    return (lexicon.filter(F.col("term").isNotNull()).groupBy("term", "kind").agg(F.min(scores).alias("scores"))
            .select("term", "kind", "scores.*"))


@dataclass(frozen=True)
class Lexicon:
    """Sentiment lexicon: word scores, intensifier factors and negation words."""

    polarity: dict
    subjectivity: dict
    intensity: dict
    negations: tuple

    @classmethod
    def from_table(cls, lexicon: DataFrame, limit: int = MAX_INLINE_ENTRIES) -> "Lexicon | None":
        rows = collect_bounded(one_entry_per_term(lexicon), limit)
        if rows is None:
            return None
        polarity, subjectivity, intensity, negations = {}, {}, {}, set()
        for r in rows:
            if r.kind == "word":
                polarity[r.term] = float(r.polarity) if r.polarity is not None else 0.0
                subjectivity[r.term] = float(r.subjectivity) if r.subjectivity is not None else 0.0
            elif r.kind == "intensifier" and r.intensity is not None:
                intensity[r.term] = float(r.intensity)
            elif r.kind == "negation":
                negations.add(r.term)
        return cls(polarity, subjectivity, intensity, tuple(sorted(negations)))


def one_translation(glossary: DataFrame) -> DataFrame:
    """The glossary with one translation for each term of a language: the first in code-point order."""
    return glossary.groupBy("language", "term").agg(F.min("term_en").alias("term_en"))


@dataclass(frozen=True)
class Glossary:
    """Word-for-word translations per language: ``terms[language][term] = term_en``."""

    terms: dict

    @classmethod
    def from_table(cls, glossary: DataFrame, limit: int = MAX_INLINE_ENTRIES) -> "Glossary | None":
        rows = collect_bounded(one_translation(glossary), limit)
        if rows is None:
            return None
        terms: dict = {}
        for r in rows:
            if r.language is None or r.term is None or r.term_en is None:
                continue
            terms.setdefault(r.language, {})[r.term] = r.term_en
        return cls(terms)

    def keyed(self) -> Column:
        """One literal map keyed by ``language`` + U+0001 + ``term``."""
        flat = {f"{lang}\u0001{term}": en for lang, table in self.terms.items() for term, en in table.items()}
        return literal_map(flat, "string")
