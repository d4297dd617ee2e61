"""Counting copies or authors doesn't score the reviews again, and topics read stored words.

The reviews here are made up for the test.
"""

from __future__ import annotations

from revsift.operators.judges import LabelTerms
from revsift.plans.base import cleaned, enforce_reviews, scored
from revsift.plans.text import add_author_counts

REVIEWS = [(1, "Ann", "Good food", "5"), (2, "Ann", "good food!", "4"), (3, None, "Bad food", "1"), (4, None, "bad food", "2"),
           (5, "Bo", "Good food", "5")]
LEXICON = [("good", "word", 0.7, 0.6, None), ("bad", "word", -0.7, 0.6, None)]


def _tables(spark):
    reviews = spark.createDataFrame(REVIEWS, "ingest_seq BIGINT, author_name STRING, text STRING, rating STRING")
    lexicon = spark.createDataFrame(LEXICON, "term STRING, kind STRING, polarity DOUBLE, subjectivity DOUBLE, intensity DOUBLE")
    return reviews, lexicon


def _plan(df, capsys):
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_copies_are_counted_without_scoring_the_reviews(spark, capsys):
    reviews, lexicon = _tables(spark)
    terms = LabelTerms.from_table(spark.createDataFrame([("relevant", "food", 1.0)], "label STRING, term STRING, weight DOUBLE"))
    flagged = enforce_reviews(reviews, lexicon, terms)
    assert _plan(flagged, capsys).count("Generate inline") == 1
    assert {r.ingest_seq for r in flagged.filter("violation_duplicate").collect()} == {1, 2, 3, 4}


def test_authors_are_counted_without_scoring_the_reviews(spark, capsys):
    reviews, lexicon = _tables(spark)
    counted = add_author_counts(scored(cleaned(reviews), lexicon), counted=reviews)
    assert _plan(counted, capsys).count("Generate inline") == 1
    assert {r.ingest_seq: r.user_review_count for r in counted.collect()} == {1: 2, 2: 2, 3: None, 4: None, 5: 1}
