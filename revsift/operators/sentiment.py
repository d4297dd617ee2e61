"""Lexicon sentiment: polarity and subjectivity of a token list.

A hit is a token that is a lexicon word.  An intensifier just before a hit
scales the hit (clamped to range); a negation before the hit, or before that
intensifier, multiplies the polarity by -0.5.  Scores are means over hits and
0 without hits.  The lexicon is a parameter; the rules follow the pattern
analyser of De Smedt and Daelemans (2012) without its emoticon handling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revsift.operators.reference import Lexicon, literal_array, literal_map, one_entry_per_term


def _clamp(c: Column, lo: float, hi: float) -> Column:
    return F.least(F.greatest(c, F.lit(lo)), F.lit(hi))


def sentiment_struct(tokens: Column, lexicon: Lexicon) -> Column:
    """``polarity`` and ``subjectivity`` of a token array, in one pass over its hits."""
    pol = literal_map(lexicon.polarity, "double")
    subj = literal_map(lexicon.subjectivity, "double")
    boost = literal_map(lexicon.intensity, "double")
    negs = literal_array(lexicon.negations)

    n = F.size(tokens)
    positions = F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))

    def hit(i: Column) -> Column:
        token = F.get(tokens, i)
        prev = F.get(tokens, i - 1)
        prev2 = F.get(tokens, i - 2)
        factor = F.try_element_at(boost, prev)
        p = F.try_element_at(pol, token)
        s = F.try_element_at(subj, token)
        p = F.when(factor.isNotNull(), _clamp(p * factor, -1.0, 1.0)).otherwise(p)
        s = F.when(factor.isNotNull(), _clamp(s * factor, 0.0, 1.0)).otherwise(s)
        negated = F.coalesce(F.array_contains(negs, prev), F.lit(False)) | (
            factor.isNotNull() & F.coalesce(F.array_contains(negs, prev2), F.lit(False)))
        p = F.when(negated, p * F.lit(-0.5)).otherwise(p)
        return F.struct(p.alias("p"), s.alias("s"))

    # Few tokens are in the lexicon, so these are picked out before anything else is looked up.
    hits = F.transform(F.filter(positions, lambda i: F.get(tokens, i).isin(sorted(lexicon.polarity))), hit)
    none = F.struct(F.lit(0).alias("n"), F.lit(0.0).alias("p"), F.lit(0.0).alias("s"))
    return F.aggregate(
        hits, none,
        lambda acc, h: F.struct((acc["n"] + 1).alias("n"), (acc["p"] + h["p"]).alias("p"),
                                (acc["s"] + h["s"]).alias("s")),
        lambda acc: F.struct(F.when(acc["n"] > 0, acc["p"] / acc["n"]).otherwise(F.lit(0.0)).alias("polarity"),
                             F.when(acc["n"] > 0, acc["s"] / acc["n"]).otherwise(F.lit(0.0)).alias("subjectivity")))


def sentiment_label(polarity: Column) -> Column:
    """``positive`` above 0, ``negative`` below 0, else ``neutral`` (missing included)."""
    return (F.when(polarity > 0, F.lit("positive"))
            .when(polarity < 0, F.lit("negative"))
            .otherwise(F.lit("neutral")))


def add_sentiment(df: DataFrame, tokens_col: str, lexicon_table: DataFrame,
                  prefix: str = "sentiment_") -> DataFrame:
    """Add ``<prefix>polarity`` and ``<prefix>subjectivity`` from a token column.

    The scores leave the row through a generator of one element.  A filter on
    them stays above it, so they are computed once a row and never copied into
    the filter's condition.
    """
    lexicon = Lexicon.from_table(lexicon_table)
    if lexicon is None:
        return _add_sentiment_by_join(df, tokens_col, lexicon_table, prefix)
    scores = F.array(sentiment_struct(F.col(tokens_col), lexicon))
    return df.select("*", F.inline_outer(scores).alias(f"{prefix}polarity", f"{prefix}subjectivity"))


def _add_sentiment_by_join(df: DataFrame, tokens_col: str, lexicon_table: DataFrame,
                           prefix: str) -> DataFrame:
    """Sentiment for a lexicon too large to inline: explode hits, join, average, join back.

    Each distinct text is scored once, and a digest of its tokens leads the
    scores back to every row that holds it.
    """
    keyed = df.withColumn("__row", F.sha2(F.array_join(tokens_col, " "), 256))
    lex = one_entry_per_term(lexicon_table)
    words = lex.filter(F.col("kind") == "word").select(
        F.col("term").alias("__tok"), F.coalesce("polarity", F.lit(0.0)).alias("__p"),
        F.coalesce("subjectivity", F.lit(0.0)).alias("__s"))
    boosts = lex.filter((F.col("kind") == "intensifier") & F.col("intensity").isNotNull()).select(
        F.col("term").alias("__prev"), F.col("intensity").alias("__k"))
    negs1 = lex.filter(F.col("kind") == "negation").select(F.col("term").alias("__prev"), F.lit(True).alias("__n1"))
    negs2 = lex.filter(F.col("kind") == "negation").select(F.col("term").alias("__prev2"), F.lit(True).alias("__n2"))
    texts = keyed.select("__row", tokens_col).dropDuplicates(["__row"])
    toks = texts.select("__row", F.posexplode(tokens_col).alias("__i", "__tok"), F.col(tokens_col).alias("__arr"))
    toks = toks.select("__row", "__tok", F.get("__arr", F.col("__i") - 1).alias("__prev"),
                       F.get("__arr", F.col("__i") - 2).alias("__prev2"))
    hits = (toks.join(words, "__tok").join(boosts, "__prev", "left").join(negs1, "__prev", "left")
            .join(negs2, "__prev2", "left"))
    p = F.when(F.col("__k").isNotNull(), _clamp(F.col("__p") * F.col("__k"), -1.0, 1.0)).otherwise(F.col("__p"))
    s = F.when(F.col("__k").isNotNull(), _clamp(F.col("__s") * F.col("__k"), 0.0, 1.0)).otherwise(F.col("__s"))
    negated = F.coalesce(F.col("__n1"), F.lit(False)) | (F.col("__k").isNotNull() & F.coalesce(F.col("__n2"), F.lit(False)))
    p = F.when(negated, p * -0.5).otherwise(p)
    scores = hits.groupBy("__row").agg(F.avg(p).alias(f"{prefix}polarity"), F.avg(s).alias(f"{prefix}subjectivity"))
    out = keyed.join(scores, "__row", "left").drop("__row")
    return out.fillna(0.0, subset=[f"{prefix}polarity", f"{prefix}subjectivity"])
