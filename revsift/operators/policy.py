"""Moderation policies: eight violation flags, the combined flag and the type list.

Every flag but the duplicate flag is computed inside its row from the text,
its tokens and its rating.  Duplicates need the whole table: a key of author
and an SHA-256 digest of the text is counted with a partial aggregate (a hot
spam key collapses to one row per task before the shuffle) and the repeated
keys are joined back with a null-safe key, a join adaptive execution may
broadcast or split when one key is hot.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revsift.functions.text import contains_any, repeats_more_than
from revsift.operators.judges import OFF_TOPIC, SCORE_DIGITS, SPECULATIVE, Judge

# Default keyword lists of the rule-based checks.
PROFANITY_WORDS = ("shit", "fuck", "damn", "bitch", "idiot", "stupid")
ADVERTISING_WORDS = ("visit", "promo", "discount", "buy now", "sale")
# Phrases of people who never went; they use the right single quotation mark U+2019.
NO_VISIT_PHRASES = ("never been", "didn’t visit", "not visited", "not gone", "haven’t gone")
# A link: a scheme, "www." or a dot followed by two word characters.
LINK_PATTERN = r"https?://|www\.|\.[\p{L}\p{N}_]{2}"

# Flag names in report order; each flag column is "violation_" + name.
POLICY_NAMES = ("profanity", "advertisement", "repetition", "low_quality", "rating_mismatch",
                "duplicate", "irrelevant", "rant_without_visit")
FLAG_COLUMNS = tuple(f"violation_{n}" for n in POLICY_NAMES)


@dataclass(frozen=True)
class PolicySettings:
    """Parameters of the checks."""

    min_length: int = 5
    max_repeats: int = 5
    mismatch_margin: float = 0.2
    profanity_words: Sequence[str] = PROFANITY_WORDS
    advertising_words: Sequence[str] = ADVERTISING_WORDS
    no_visit_phrases: Sequence[str] = NO_VISIT_PHRASES


def profanity(text: Column, s: PolicySettings = PolicySettings()) -> Column:
    return contains_any(text, s.profanity_words)


def advertisement(text: Column, s: PolicySettings = PolicySettings()) -> Column:
    return text.rlike(LINK_PATTERN) | contains_any(text, s.advertising_words)


def repetition(tokens: Column, s: PolicySettings = PolicySettings()) -> Column:
    return repeats_more_than(tokens, s.max_repeats)


def low_quality(tokens: Column, s: PolicySettings = PolicySettings()) -> Column:
    return F.size(tokens) < s.min_length


def rating_mismatch(rating: Column, polarity: Column, s: PolicySettings = PolicySettings()) -> Column:
    p = F.round(polarity, SCORE_DIGITS)
    m = s.mismatch_margin
    return F.coalesce(((rating >= 4) & (p < -m)) | ((rating <= 2) & (p > m)), F.lit(False))


def irrelevant() -> Column:
    """Off topic, as a judge has said before."""
    return F.col(OFF_TOPIC)


def rant_without_visit(text: Column, s: PolicySettings = PolicySettings()) -> Column:
    """A phrase of people who never went, or speculation, as a judge has said before."""
    return contains_any(text, s.no_visit_phrases) | F.col(SPECULATIVE)


def add_duplicate_flag(df: DataFrame, author_col: str, text_col: str, out: str = "violation_duplicate",
                       counted: DataFrame | None = None) -> DataFrame:
    """Flag every row whose (author, text) occurs in more than one row; NULL authors are equal.

    ``counted`` may give the same rows as they were before costly columns were
    added, so that counting the copies doesn't compute those again.
    """
    digest = F.sha2(F.col(text_col), 256)
    keyed = df.withColumn("__digest", digest)
    repeated = ((df if counted is None else counted).withColumn("__digest", digest).groupBy(F.col(author_col).alias("__author"), "__digest")
                .agg(F.count(F.lit(1)).alias("__n"))
                .filter(F.col("__n") > 1)
                .select("__author", F.col("__digest").alias("__rdigest"), F.lit(True).alias("__dup")))
    joined = keyed.join(repeated, F.col(author_col).eqNullSafe(F.col("__author"))
                        & (F.col("__digest") == F.col("__rdigest")), "left")
    return (joined.withColumn(out, F.coalesce(F.col("__dup"), F.lit(False)))
            .drop("__author", "__digest", "__rdigest", "__dup"))


def add_row_flags(df: DataFrame, text_col: str, tokens_col: str, rating_col: str, polarity_col: str,
                  judge: Judge, s: PolicySettings = PolicySettings()) -> DataFrame:
    """The seven flags that need only the row itself."""
    text, tokens = F.col(text_col), F.col(tokens_col)
    return judge.add_verdicts(df, tokens_col).withColumns({
        "violation_profanity": profanity(text, s),
        "violation_advertisement": advertisement(text, s),
        "violation_repetition": repetition(tokens, s),
        "violation_low_quality": low_quality(tokens, s),
        "violation_rating_mismatch": rating_mismatch(F.col(rating_col), F.col(polarity_col), s),
        "violation_irrelevant": irrelevant(),
        "violation_rant_without_visit": rant_without_visit(text, s),
    }).drop(OFF_TOPIC, SPECULATIVE)


def add_has_violation(df: DataFrame) -> DataFrame:
    """``has_violation``: OR of every ``violation_*`` column present, caller-supplied ones included."""
    cols = [c for c in df.columns if c.startswith("violation_")]
    flag = F.lit(False)
    for c in cols:
        flag = flag | F.coalesce(F.col(c), F.lit(False))
    return df.withColumn("has_violation", flag)


def enforce(df: DataFrame, text_col: str, tokens_col: str, rating_col: str, polarity_col: str,
            author_col: str, judge: Judge, s: PolicySettings = PolicySettings(),
            copied_col: str | None = None, counted: DataFrame | None = None) -> DataFrame:
    """All eight flags, in report order, and ``has_violation``.

    Duplicates compare ``copied_col``, which is ``text_col`` unless given, and are
    counted in ``counted``, if given: the same rows before they were scored.
    """
    flagged = add_row_flags(df, text_col, tokens_col, rating_col, polarity_col, judge, s)
    flagged = add_duplicate_flag(flagged, author_col, copied_col or text_col, counted=counted)
    ordered = [c for c in flagged.columns if c not in FLAG_COLUMNS] + list(FLAG_COLUMNS)
    extra = [c for c in ordered if c.startswith("violation_") and c not in FLAG_COLUMNS]
    ordered = [c for c in ordered if c not in extra] + extra
    return add_has_violation(flagged.select(*ordered))


def violation_type(flags: Sequence[str] = FLAG_COLUMNS) -> Column:
    """Names of the true flags, prefix removed, joined by ", "; NULL when none is true."""
    names = [F.when(F.col(c), F.lit(c[len("violation_"):])) for c in flags]
    return F.nullif(F.concat_ws(", ", *names), F.lit(""))
