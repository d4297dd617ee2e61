"""Classifier jobs: relevance and rants without a visit, trained on annotations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revsift.operators.classifier import TextClassifier
from revsift.plans.base import cleaned, raw_reviews, table
from revsift.session import new_run_dir


def trained_on_annotations(spark: SparkSession, data_dir: str, label_col: str) -> TextClassifier | None:
    """A saved model of every annotation row joined to its review's cleaned text; None without annotated reviews."""
    reviews = raw_reviews(spark, data_dir).select("ingest_seq", "text")
    labels = table(spark, data_dir, "review_labels").select("ingest_seq", F.col(label_col).alias("label"))
    train = cleaned(labels.filter(F.col("label").isNotNull()).join(reviews, "ingest_seq"))
    if train.isEmpty():
        return None
    model = TextClassifier.fit(train, "label")
    model.save(new_run_dir(spark, f"models/{label_col}"))
    return model


def _predicted(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    reviews = cleaned(raw_reviews(spark, data_dir).select("ingest_seq", "text"))
    return trained_on_annotations(spark, data_dir, label_col).predict(reviews).select("ingest_seq", "prediction")


def relevance_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each review is about the business (1) or not (0), from a model of annotated relevance."""
    return _predicted(spark, data_dir, "is_relevant")


def rant_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each review is a rant without a visit (1), from a model of annotated rants."""
    return _predicted(spark, data_dir, "is_rant")


def held_out_fold(key: str, folds: int) -> F.Column:
    """The fold a review falls in, from a hash of its key, so all of one review's annotations share a fold."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(folds)).cast("int")


def classifier_holdout(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Held-out quality of the relevance and rant classifiers.

    Annotated reviews are split into ``folds`` folds by a hash of the review
    key; the model is fitted on every fold but the first and scored on the
    first, so no review's text is seen on both sides even when several
    annotators labelled it.  One row per label: the rows on each side, the
    held-out accuracy, the share of the held-out majority class (the accuracy
    a constant guess would reach), and precision, recall and F1 of class 1.
    """
    reviews = raw_reviews(spark, data_dir).select("ingest_seq", "text")
    annotations = table(spark, data_dir, "review_labels")
    held = F.col("fold") == 0

    def held_sum(cond: F.Column) -> F.Column:
        return F.sum((held & cond).cast("long"))

    rows = []
    for label_col in ("is_relevant", "is_rant"):
        labelled = (cleaned(annotations.select("ingest_seq", F.col(label_col).alias("label"))
                            .filter(F.col("label").isNotNull())
                            .join(reviews, "ingest_seq"))
                    .withColumn("fold", held_out_fold("ingest_seq", folds)))
        model = TextClassifier.fit(labelled.filter(F.col("fold") != 0), "label")
        # One pass over the scored rows counts both sides; only fold 0 enters the scores.
        scored = model.predict(labelled)
        tp = held_sum((F.col("prediction") == 1) & (F.col("label") == 1))
        predicted = held_sum(F.col("prediction") == 1)
        actual = held_sum(F.col("label") == 1)
        stats = scored.agg(
            F.sum((~held).cast("long")).alias("train_rows"),
            held_sum(F.lit(True)).alias("held_out_rows"),
            (held_sum(F.col("prediction") == F.col("label")) / held_sum(F.lit(True))).alias("accuracy"),
            (actual / held_sum(F.lit(True))).alias("positive_share"),
            (tp / F.nullif(predicted, F.lit(0))).alias("precision"),
            (tp / F.nullif(actual, F.lit(0))).alias("recall"))
        rows.append(stats.select(
            F.lit(label_col).alias("label"), "train_rows", "held_out_rows",
            F.round("accuracy", 4).alias("accuracy"),
            F.round(F.greatest(F.col("positive_share"), 1 - F.col("positive_share")), 4).alias("majority_share"),
            F.round("precision", 4).alias("precision"), F.round("recall", 4).alias("recall"),
            F.round(F.when(F.col("precision") + F.col("recall") > 0,
                           2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))),
                    4).alias("f1")))
    return rows[0].unionByName(rows[1])
