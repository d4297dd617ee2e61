"""Scores of a boolean prediction against labels, and their text summary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revsift.functions.numbers import round2


def flag_scores(pairs: DataFrame, prediction: str = "prediction", label: str = "label") -> DataFrame:
    """One row of precision, recall and F1 of the true class, rounded to two places.

    Each is 0 when its divisor is 0; all are 0 without pairs.  The unrounded
    values are kept as ``precision_exact``, ``recall_exact`` and ``f1_exact`` for the summary.
    """
    p, y = F.col(prediction), F.col(label)
    counts = pairs.agg(
        F.count_if(p & y).alias("tp"), F.count_if(p & ~y).alias("fp"), F.count_if(~p & y).alias("fn"),
        F.count(F.lit(1)).alias("pairs"))
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    pp = F.when(tp + fp == 0, F.lit(0.0)).otherwise(tp / (tp + fp))
    rr = F.when(tp + fn == 0, F.lit(0.0)).otherwise(tp / (tp + fn))
    scored = counts.withColumns({"precision_exact": pp, "recall_exact": rr})
    f1 = F.when(F.col("precision_exact") + F.col("recall_exact") == 0, F.lit(0.0)).otherwise(
        2 * F.col("precision_exact") * F.col("recall_exact") / (F.col("precision_exact") + F.col("recall_exact")))
    scored = scored.withColumn("f1_exact", f1)
    return scored.withColumns({
        "precision": round2("precision_exact"),
        "recall": round2("recall_exact"),
        "f1_score": round2("f1_exact"),
    })


def score_summary(scores: DataFrame) -> DataFrame:
    """Add a one-sentence summary; percentages are truncated, not rounded."""
    def pct(c: str):
        return F.floor(F.col(c) * 100).cast("bigint").cast("string")

    sentence = F.concat(
        F.lit("Precision "), F.format_number("precision", 2), F.lit(": "), pct("precision_exact"),
        F.lit("% of flagged reviews were violations. Recall "), F.format_number("recall", 2), F.lit(": "),
        pct("recall_exact"), F.lit("% of violations were flagged. F1 score "), F.format_number("f1_score", 2),
        F.lit(": "), pct("f1_exact"), F.lit("%."))
    summary = F.when(F.col("pairs") == 0, F.lit("Nothing to evaluate: no annotated reviews matched.")).otherwise(sentence)
    return scores.select("precision", "recall", "f1_score", summary.alias("summary"))
