"""Inputs shared by the jobs: the review tables with cleaned text, scores and flags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revsift.functions.numbers import parse_decimal
from revsift.operators import policy, upsert
from revsift.operators.judges import Judge, LabelTerms
from revsift.operators.reviews import with_clean_text
from revsift.operators.sentiment import add_sentiment
from revsift.session import store_root
from revsift.sources.tables import read_table, spread


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def raw_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The review export, spread over the cores when it arrives in too few splits."""
    return spread(table(spark, data_dir, "raw_reviews"))


def scraped_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(table(spark, data_dir, "scraped_reviews"))


def cleaned(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``text_clean`` and its ``tokens``."""
    return with_clean_text(df, text_col, "text_clean", "tokens")


def scored(df: DataFrame, lexicon: DataFrame, tokens_col: str = "tokens") -> DataFrame:
    """Add ``sentiment_polarity`` and ``sentiment_subjectivity``."""
    return add_sentiment(df, tokens_col, lexicon)


def enforce_reviews(reviews: DataFrame, lexicon: DataFrame, judge: Judge,
                    settings: policy.PolicySettings = policy.PolicySettings()) -> DataFrame:
    """Raw review rows with cleaned text, sentiment, the eight flags and ``has_violation``.

    The rules read the cleaned text; the rating is the rating text read as a number;
    duplicates are sought over every row given.
    """
    df = cleaned(reviews).withColumn("rating_value", parse_decimal("rating"))
    return policy.enforce(scored(df, lexicon), "text_clean", "tokens", "rating_value", "sentiment_polarity",
                          "author_name", judge, settings, counted=df)


def enforced(spark: SparkSession, data_dir: str, reviews: DataFrame | None = None) -> DataFrame:
    reviews = raw_reviews(spark, data_dir) if reviews is None else reviews
    return enforce_reviews(reviews, table(spark, data_dir, "sentiment_lexicon"),
                           LabelTerms.from_table(table(spark, data_dir, "label_terms")))


def overwrite_table(df: DataFrame, name: str) -> DataFrame:
    """Replace the stored table ``name`` with ``df`` and return the stored rows.

    The rows become the table's newest snapshot; readers of the table
    (``stored_table``) see them from then on, and earlier snapshots stay on
    disk untouched, so a reader in the middle of a scan is never cut off.
    """
    table_dir = f"{store_root(df.sparkSession)}/{name}"
    return upsert.write_snapshot(df, table_dir, upsert.next_version(df.sparkSession, table_dir))


def stored_table(spark: SparkSession, name: str) -> DataFrame:
    """The newest snapshot of the stored table ``name``."""
    snap = upsert.latest_snapshot(spark, f"{store_root(spark)}/{name}")
    if snap is None:
        raise FileNotFoundError(f"no stored table {name!r} under {store_root(spark)}")
    return spark.read.parquet(snap)


def empty_topic_map():
    return F.create_map().cast("map<string,bigint>")
