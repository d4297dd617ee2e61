"""Relevance and hearsay by term weights of any number, or by a caller's own classifiers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import functions as F

from revsift.operators.judges import LabelTerms, TrainedJudge
from revsift.operators.sentiment import _add_sentiment_by_join, add_sentiment
from revsift.plans import policy
from revsift.plans.base import cleaned, enforce_reviews, raw_reviews, table
from tests.conftest import data_dir

SF = "sf0.001"
FLAGS = ["ingest_seq", "violation_irrelevant", "violation_rant_without_visit"]


def test_two_hundred_thousand_label_terms_change_no_flag(spark):
    reviews, lexicon = raw_reviews(spark, data_dir(SF)), table(spark, data_dir(SF), "sentiment_lexicon")
    terms = table(spark, data_dir(SF), "label_terms").select("label", "term", "weight")
    repeated = terms.unionByName(terms.withColumn("weight", F.col("weight") / 2))
    unused = spark.range(200_000).select(F.lit("relevant").alias("label"), F.concat(F.lit("unused"), "id").alias("term"),
                                         F.lit(1.0).alias("weight"))
    few, many = LabelTerms.from_table(repeated), LabelTerms.from_table(repeated.unionByName(unused))
    assert few.weights is not None and many.weights is None
    flags = [sorted(map(tuple, enforce_reviews(reviews, lexicon, t).select(*FLAGS).collect())) for t in (few, many)]
    assert flags[0] == flags[1] and any(f[1] for f in flags[0])


def test_repeated_lexicon_terms_count_once_on_either_path(spark):
    words = cleaned(spark.createDataFrame([(1, "good bad food"), (2, "not very good"), (3, "")], "id int, text string"))
    lexicon = spark.createDataFrame(
        [("good", "word", 1.0, 0.5, None), ("good", "word", 0.5, 0.5, None), ("bad", "word", -0.5, 1.0, None),
         ("very", "intensifier", None, None, 1.5), ("very", "intensifier", None, None, 2.0), ("not", "negation", None, None, None),
         ("not", "negation", None, None, None)], "term string, kind string, polarity double, subjectivity double, intensity double")
    scores = ["id", F.round("sentiment_polarity", 9), F.round("sentiment_subjectivity", 9)]
    small = add_sentiment(words, "tokens", lexicon).select(*scores).orderBy("id").collect()
    large = _add_sentiment_by_join(words, "tokens", lexicon, "sentiment_").select(*scores).orderBy("id").collect()
    assert small == large and small[0][1] == 0.0 and small[1][1] < 0


@dataclass
class Mentions:
    """Stands in for a fitted classifier: 1 for texts that hold a word."""

    word: str

    def predict(self, df, out="prediction"):
        return df.withColumn(out, F.array_contains("tokens", self.word).cast("int"))


def test_enforcement_takes_a_callers_classifiers(spark):
    flagged = policy.enforce_trained_policies(spark, data_dir(SF), Mentions("food"), Mentions("never"))
    text = cleaned(raw_reviews(spark, data_dir(SF)).select("ingest_seq", "text"))
    rows = flagged.join(text, "ingest_seq").select(
        "*", F.array_contains("tokens", "food").alias("food"), F.array_contains("tokens", "never").alias("never"))
    assert rows.filter("violation_irrelevant = food or (never and not violation_rant_without_visit)").isEmpty()
    assert rows.filter("violation_rant_without_visit and not never and not contains(text_clean, 'not ')"
                       " and not contains(text_clean, 'never been')").isEmpty()
    assert 0 < rows.filter("violation_irrelevant").count() < rows.count() == raw_reviews(spark, data_dir(SF)).count()


def test_without_classifiers_only_phrases_count(spark):
    reviews, lexicon = raw_reviews(spark, data_dir(SF)), table(spark, data_dir(SF), "sentiment_lexicon")
    flagged = enforce_reviews(reviews, lexicon, TrainedJudge(None, None))
    assert flagged.filter("violation_irrelevant or relevance_prediction is not null or rant_prediction is not null").isEmpty()
    assert flagged.filter("violation_rant_without_visit <> (contains(text_clean, 'never been')"
                          " or contains(text_clean, 'not visited') or contains(text_clean, 'not gone'))").isEmpty()
