"""Service entry points: preprocess or build features for the reviews of one business.

A request names a business by a case-insensitive regular expression.  The
stored tables are shared by all businesses, so a job rebuilds them for the
whole export and then selects the requested rows: no other business loses its
rows, and codes and keyword weights are the same in every answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revsift.functions.numbers import parse_decimal
from revsift.operators.reviews import filter_business
from revsift.plans import duck
from revsift.plans.base import raw_reviews
from revsift.plans.features import feature_table
from revsift.plans.language import store_preprocessed

DEFAULT_PATTERN = "golden wok"


def preprocess_business(spark: SparkSession, data_dir: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """One business's preprocessed reviews in the returned-review shape; overwrites the preprocessed table."""
    stored = filter_business(store_preprocessed(spark, data_dir), pattern)
    return stored.select(
        "ingest_seq", F.col("author_name").alias("user_name"), "text",
        parse_decimal("rating").alias("rating"), "language", "text_en",
        F.col("review_length").cast("bigint").alias("review_length"))


def feature_business(spark: SparkSession, data_dir: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """The feature table's rows of one business; overwrites the feature table."""
    mine = filter_business(raw_reviews(spark, data_dir), pattern).select("ingest_seq")
    return feature_table(spark, data_dir).join(mine, "ingest_seq", "left_semi").select(
        "ingest_seq", "sentiment_polarity", "sentiment_subjectivity",
        F.col("review_length").cast("bigint").alias("review_length"), "has_photo", "rating")


# The columns of one business's preprocessed reviews that do not depend on the
# detected language, for the default pattern.
BUSINESS_ROWS_SQL = f"""
SELECT ingest_seq, author_name AS user_name, {duck.clean('text')} AS text, {duck.decimal('rating')} AS rating,
       CAST({duck.visible('photo')} AS INTEGER) AS has_photo
FROM raw_reviews WHERE business_name IS NOT NULL AND regexp_matches(business_name, 'golden wok', 'i')"""
