"""Who decides whether a review is off topic, and whether it speaks from hearsay.

A judge adds two columns to a review table: ``OFF_TOPIC`` and ``SPECULATIVE``.
``LabelTerms`` weighs the review's words; ``TrainedJudge`` asks two fitted text
classifiers.  The moderation policies take either.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revsift.operators.classifier import TextClassifier
from revsift.operators.reference import MAX_INLINE_ENTRIES, collect_bounded, literal_map

OFF_TOPIC, SPECULATIVE = "__off_topic", "__speculative"
RELEVANCE, RANT = "relevance_prediction", "rant_prediction"

# Scores are rounded before they are compared, so that sums taken in another
# order cannot flip a tie or a threshold.
SCORE_DIGITS = 9


class Judge(Protocol):
    """Anything that can add the two verdict columns."""

    def add_verdicts(self, df: DataFrame, tokens_col: str) -> DataFrame: ...


@dataclass(frozen=True)
class LabelTerms:
    """Term weights per label.

    A small table is held as ``weights[label][term]`` and scores each review in its
    own row.  A larger one stays a table, is joined to the words, and gives the same scores.
    """

    table: DataFrame
    weights: dict | None

    @classmethod
    def from_table(cls, label_terms: DataFrame, limit: int = MAX_INLINE_ENTRIES) -> "LabelTerms":
        """The weights of a ``(label, term, weight)`` table; of repeated terms of a label, the largest counts."""
        table = label_terms.dropna(subset=["label", "term", "weight"]).groupBy("label", "term").agg(
            F.max("weight").cast("double").alias("weight"))
        rows = collect_bounded(table, limit)
        if rows is None:
            return cls(table, None)
        weights: dict = {}
        for r in rows:
            weights.setdefault(r.label, {})[r.term] = r.weight
        return cls(table, weights)

    def add_scores(self, df: DataFrame, tokens_col: str, labels: Sequence[str], out: str) -> DataFrame:
        """Add ``out``: for each label, the sum of its weights over the tokens, each occurrence counted."""
        if self.weights is not None:
            terms = sorted({term for label in labels for term in self.weights.get(label, {})})
            df = df.withColumn("__weighed", F.filter(tokens_col, lambda t: t.isin(terms)))
            return df.withColumn(out, F.array(*[self._score(F.col("__weighed"), label) for label in labels])).drop("__weighed")
        # Each distinct text is scored once, and a digest of its tokens leads the scores back to its rows.
        keyed = df.withColumn("__text", F.sha2(F.array_join(tokens_col, " "), 256))
        words = keyed.select("__text", tokens_col).dropDuplicates(["__text"]).select(
            "__text", F.explode(tokens_col).alias("term"))
        sums = [F.coalesce(F.sum(F.when(F.col("label") == label, F.col("weight"))), F.lit(0.0)) for label in labels]
        scores = words.join(self.table, "term").groupBy("__text").agg(F.array(*sums).alias(out))
        none = F.array(*[F.lit(0.0) for _ in labels])
        return keyed.join(scores, "__text", "left").withColumn(out, F.coalesce(out, none)).drop("__text")

    def _score(self, tokens: Column, label: str) -> Column:
        table = literal_map(self.weights.get(label, {}), "double")
        return F.aggregate(tokens, F.lit(0.0), lambda acc, t: acc + F.coalesce(F.try_element_at(table, t), F.lit(0.0)))

    def add_verdicts(self, df: DataFrame, tokens_col: str) -> DataFrame:
        """Off topic if ``irrelevant`` outweighs ``relevant``, speculative if ``speculative`` outweighs ``factual``."""
        df = self.add_scores(df, tokens_col, ("irrelevant", "relevant", "speculative", "factual"), "__scores")
        score = [F.round(F.get("__scores", i), SCORE_DIGITS) for i in range(4)]
        return df.withColumns({OFF_TOPIC: score[0] > score[1], SPECULATIVE: score[2] > score[3]}).drop("__scores")


@dataclass(frozen=True)
class TrainedJudge:
    """Two classifiers: 0 from the first means off topic, 1 from the second a rant without a visit.

    Their answers stay in the result.  A missing classifier answers NULL and decides nothing.
    """

    relevance: TextClassifier | None
    rants: TextClassifier | None

    def add_verdicts(self, df: DataFrame, tokens_col: str) -> DataFrame:
        held = {"tokens": "__tokens"} if "tokens" in df.columns and tokens_col != "tokens" else {}
        df = df.withColumnsRenamed(held | {tokens_col: "tokens"})
        for model, out in ((self.relevance, RELEVANCE), (self.rants, RANT)):
            df = model.predict(df, out) if model else df.withColumn(out, F.lit(None).cast("int"))
        df = df.withColumnsRenamed({"tokens": tokens_col} | {v: k for k, v in held.items()})
        return df.withColumns({OFF_TOPIC: F.coalesce(F.col(RELEVANCE) == 0, F.lit(False)),
                               SPECULATIVE: F.coalesce(F.col(RANT) == 1, F.lit(False))})
