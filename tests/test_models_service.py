"""Classifier jobs and the per-business service jobs over the sample tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from revsift.plans import models, service
from revsift.plans.base import cleaned, raw_reviews, table

from .conftest import assert_same_rows, data_dir


def test_relevance_classifier_covers_every_review(spark, duck):
    folder = data_dir("sf0.01")
    model = models.trained_on_annotations(spark, folder, "is_relevant")
    scored = model.predict(cleaned(raw_reviews(spark, folder).select("ingest_seq", "text"))).cache()
    assert scored.count() == raw_reviews(spark, folder).count()
    assert scored.filter(F.col("prediction").isNull() | ~F.col("prediction").isin(0, 1)).count() == 0
    per_text = scored.groupBy("text_clean").agg(F.countDistinct("prediction").alias("n"))
    assert per_text.filter("n > 1").count() == 0

    labels = table(spark, folder, "review_labels").select("ingest_seq", F.col("is_relevant").alias("label"))
    train = model.predict(labels.join(cleaned(raw_reviews(spark, folder).select("ingest_seq", "text")),
                                      "ingest_seq"))
    stats = train.agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
                      F.avg(F.col("label").cast("double")).alias("share")).first()
    assert stats.accuracy >= max(stats.share, 1 - stats.share)


def test_rant_classifier_predicts_zero_or_one(spark):
    out = models.rant_classifier(spark, data_dir("sf0.01"))
    assert out.columns == ["ingest_seq", "prediction"]
    assert out.filter(F.col("prediction").isNull() | ~F.col("prediction").isin(0, 1)).count() == 0


def test_preprocess_business_rows(spark, duck):
    for sf in ("sf0.01", "odd"):
        out = service.preprocess_business(spark, data_dir(sf))
        assert [f.simpleString() for f in out.schema.fields] == [
            "ingest_seq:bigint", "user_name:string", "text:string", "rating:double", "language:string",
            "text_en:string", "review_length:bigint"]
        want = duck(sf).execute(service.BUSINESS_ROWS_SQL).df()[["ingest_seq", "user_name", "text", "rating"]]
        assert_same_rows(out.select("ingest_seq", "user_name", "text", "rating"), want)
        lengths = out.filter(F.size(F.split(F.trim(F.coalesce("text_en", F.lit(""))), r"\s+")) != F.col(
            "review_length"))
        assert lengths.filter(F.trim(F.coalesce("text_en", F.lit(""))) != "").count() == 0


def test_classifier_holdout_splits_by_review_and_beats_a_constant_guess(spark):
    folder = data_dir("sf0.01")
    out = models.classifier_holdout(spark, folder).collect()
    assert [r.label for r in out] == ["is_relevant", "is_rant"]
    reviews = raw_reviews(spark, folder).select("ingest_seq")
    labels = table(spark, folder, "review_labels").join(reviews, "ingest_seq")
    for row in out:
        labelled = labels.filter(F.col(row.label).isNotNull())
        held = labelled.filter(models.held_out_fold("ingest_seq", 5) == 0)
        assert row.train_rows + row.held_out_rows == labelled.count()
        assert row.held_out_rows == held.count() > 0
        # No review is on both sides of the split.
        sides = labelled.groupBy("ingest_seq").agg(
            F.countDistinct(models.held_out_fold("ingest_seq", 5) == 0).alias("n"))
        assert sides.filter("n > 1").count() == 0
        assert row.accuracy >= row.majority_share
