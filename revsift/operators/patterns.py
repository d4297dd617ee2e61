"""User-typed search patterns: validity, and matching many patterns against many names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def valid_pattern(pattern: Column) -> Column:
    """True when a pattern compiles as a regular expression; NULL and broken patterns are false.

    Spark compiles a pattern column only when it evaluates it and fails the
    query on a broken one, so requests are screened first, by the same compiler.
    """
    compiled = F.try_reflect(F.lit("java.util.regex.Pattern"), F.lit("compile"), F.concat(F.lit("(?i)"), pattern))
    return pattern.isNotNull() & compiled.isNotNull()


# A pattern made only of these characters is a plain text: printable ASCII
# with none of the regular-expression metacharacters.
LITERAL_PATTERN = r"^[ -~]{3,}$"
METACHARACTERS = r"[\\^$.|?*+()\[\]{}]"

# Characters outside ASCII that case-insensitive matching equates with an
# ASCII letter (KELVIN SIGN, LATIN SMALL LETTER LONG S, LATIN SMALL LETTER
# DOTLESS I, LATIN CAPITAL LETTER I WITH DOT ABOVE), and those letters.
CASE_TWINS = "\u212a\u017f\u0131\u0130"
CASE_TWIN_LETTERS = "ksii"


def fold(c: Column) -> Column:
    """Lower-cased text in which every character that matches an ASCII letter case-insensitively is that letter."""
    return F.lower(F.translate(c, CASE_TWINS, CASE_TWIN_LETTERS))


def trigrams(c: Column) -> Column:
    """The distinct three-character substrings of a text (the text itself when shorter)."""
    n = F.length(c)
    starts = F.sequence(F.lit(1), F.greatest(n - 2, F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda i: F.substring(c, i, 3)))


def is_literal(pattern: Column) -> Column:
    return F.coalesce(pattern.rlike(LITERAL_PATTERN) & ~pattern.rlike(METACHARACTERS), F.lit(False))


def pattern_matches(requests: DataFrame, key: str, pattern_col: str, names: DataFrame, name_col: str,
                    matches) -> DataFrame:
    """Pairs of a request and a name that its pattern matches, as ``(key, name_col)``.

    ``names`` must hold each name once and ``matches(name, pattern)`` is the exact
    test.  A name that holds a plain text holds all its three-character pieces, so
    plain patterns are joined on the rarest of theirs and only those candidates are
    tested.  All other patterns, each distinct one once, are tested against every name.
    """
    patterns = requests.select(F.col(pattern_col).alias("__pattern")).filter(F.col("__pattern").isNotNull()).distinct()
    name_list = names.select(F.col(name_col).alias("__name")).filter(F.col("__name").isNotNull())
    grams = name_list.select("__name", F.explode(trigrams(fold(F.col("__name")))).alias("__gram"))
    frequency = grams.groupBy("__gram").agg(F.count(F.lit(1)).alias("__df"))

    plain = is_literal(F.col("__pattern"))
    pieces = patterns.filter(plain).select("__pattern", F.explode(trigrams(fold(F.col("__pattern")))).alias("__gram"))
    rarest = (pieces.join(frequency, "__gram", "left").groupBy("__pattern")
              .agg(F.min_by("__gram", F.struct(F.coalesce("__df", F.lit(0)), "__gram")).alias("__gram")))
    test = matches(F.col("__name"), F.col("__pattern"))
    found = rarest.join(grams, "__gram").filter(test).select("__pattern", "__name").unionByName(
        patterns.filter(~plain).join(name_list, test))
    return (requests.select(key, F.col(pattern_col).alias("__pattern")).join(found, "__pattern")
            .select(key, F.col("__name").alias(name_col)))
