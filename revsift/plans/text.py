"""Per-review text and field jobs over the review export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from revsift.functions import text as tx
from revsift.functions.numbers import parse_decimal
from revsift.operators.reference import collect_bounded, literal_array
from revsift.operators.reviews import filter_business as filter_by_business
from revsift.operators.reviews import first_rows, rating_band
from revsift.plans import duck
from revsift.plans.base import cleaned, raw_reviews, scraped_reviews

# Promotional phrases of the quick screen.
PROMO_PHRASES = ("promo", "discount", "free trial", "buy now", "visit our website", "coupon", "deals")


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review text as lower-case letters and digits separated by single spaces, links removed."""
    return raw_reviews(spark, data_dir).select("ingest_seq", tx.clean_text("text").alias("text_clean"))


CLEAN_TEXT_SQL = f"SELECT ingest_seq, {duck.clean('text')} AS text_clean FROM raw_reviews"


def strip_punctuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased, trimmed text with everything but a-z, 0-9 and white space deleted."""
    return raw_reviews(spark, data_dir).select("ingest_seq", tx.strip_punctuation("text").alias("text_stripped"))


STRIP_PUNCTUATION_SQL = (
    "SELECT ingest_seq, regexp_replace(regexp_replace(lower(coalesce(text, '')), "
    f"{duck.q('^[' + tx.WS + ']+|[' + tx.WS + ']+$')}, '', 'g'), {duck.q('[^a-z0-9' + tx.WS + ']')}, '', 'g')"
    " AS text_stripped FROM raw_reviews")


def review_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words per review (runs of non-white-space characters)."""
    return raw_reviews(spark, data_dir).select("ingest_seq", tx.word_count("text").alias("review_length"))


REVIEW_LENGTH_SQL = f"SELECT ingest_seq, {duck.word_count('text')} AS review_length FROM raw_reviews"


def text_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word count, character count and mean word length of each review."""
    words = tx.word_count("text")
    return raw_reviews(spark, data_dir).select(
        "ingest_seq",
        words.alias("word_count"),
        F.length(F.coalesce("text", F.lit(""))).cast("int").alias("char_count"),
        F.when(words > 0, tx.non_space_chars("text") / words).otherwise(F.lit(0.0)).alias("avg_word_length"),
    )


TEXT_STATS_SQL = f"""
SELECT ingest_seq, {duck.word_count('text')} AS word_count,
       CAST(length(coalesce(text, '')) AS INTEGER) AS char_count,
       CASE WHEN {duck.word_count('text')} > 0
            THEN length(regexp_replace(coalesce(text, ''), {duck.q('[' + tx.WS + ']+')}, '', 'g'))
                 / {duck.word_count('text')}
            ELSE 0.0 END AS avg_word_length
FROM raw_reviews"""


def has_photo(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 when the review carries a photo path with a visible character, else 0."""
    return raw_reviews(spark, data_dir).select("ingest_seq", tx.has_visible_text("photo").cast("int").alias("has_photo"))


HAS_PHOTO_SQL = f"SELECT ingest_seq, CAST({duck.visible('photo')} AS INTEGER) AS has_photo FROM raw_reviews"


def rating_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rating text as a number; unparsable text gives NULL."""
    return raw_reviews(spark, data_dir).select("ingest_seq", parse_decimal("rating").alias("rating_value"))


RATING_NUMERIC_SQL = f"SELECT ingest_seq, {duck.decimal('rating')} AS rating_value FROM raw_reviews"


def encode_by_rank(df: DataFrame, col: str, out: str) -> DataFrame:
    """Add ``out``: 0-based rank of ``col`` among its sorted distinct values, -1 for NULL.

    A few distinct values are looked up inside each row, as a join would gather
    all rows of a value in one task.  More of them are ranked on their own and
    joined back.
    """
    values = df.select(F.col(col).alias("__value")).filter(F.col("__value").isNotNull()).distinct()
    few = collect_bounded(values)
    if few is not None:
        place = F.array_position(literal_array([r[0] for r in few]), F.col(col))
        return df.withColumn(out, F.coalesce(place - 1, F.lit(-1)).cast("int"))
    codes = values.withColumn("__code", (F.row_number().over(Window.orderBy("__value")) - 1).cast("int"))
    joined = df.join(codes, df[col] == codes["__value"], "left")
    return joined.withColumn(out, F.coalesce(F.col("__code"), F.lit(-1))).drop("__value", "__code")


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rating category as its 0-based position among sorted distinct values; NULL gives -1."""
    df = raw_reviews(spark, data_dir).select("ingest_seq", "rating_category")
    return encode_by_rank(df, "rating_category", "rating_category_encoded").select(
        "ingest_seq", "rating_category_encoded")


CATEGORY_CODES_SQL = """
WITH v AS (SELECT rating_category AS value, CAST(row_number() OVER (ORDER BY rating_category) - 1 AS INTEGER) AS code
           FROM (SELECT DISTINCT rating_category FROM raw_reviews WHERE rating_category IS NOT NULL))
SELECT r.ingest_seq, coalesce(v.code, -1) AS rating_category_encoded
FROM raw_reviews r LEFT JOIN v ON v.value = r.rating_category"""


def add_author_counts(df: DataFrame, author_col: str = "author_name", out: str = "user_review_count",
                      counted: DataFrame | None = None) -> DataFrame:
    """Add the number of rows sharing the row's author name; NULL for a NULL author.

    Counted with a partial aggregate and joined back on the name, so a prolific
    author is a skewed join key that adaptive execution splits, not one task.
    ``counted`` may give the same rows before costly columns were added, so that
    counting doesn't compute those again.
    """
    counts = ((df if counted is None else counted).filter(F.col(author_col).isNotNull()).groupBy(F.col(author_col).alias("__author"))
              .agg(F.count(F.lit(1)).alias(out)))
    return df.join(counts, df[author_col] == counts["__author"], "left").drop("__author")


def user_review_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each review, how many reviews share its author name exactly."""
    df = raw_reviews(spark, data_dir).select("ingest_seq", "author_name")
    return add_author_counts(df).select("ingest_seq", "user_review_count")


USER_REVIEW_COUNT_SQL = """
SELECT r.ingest_seq, c.n AS user_review_count
FROM raw_reviews r LEFT JOIN (SELECT author_name, count(*) AS n FROM raw_reviews
                              WHERE author_name IS NOT NULL GROUP BY author_name) c
  ON c.author_name = r.author_name"""


def filter_business(spark: SparkSession, data_dir: str, pattern: str = "pizza") -> DataFrame:
    """Reviews whose business name contains a case-insensitive regular-expression match."""
    df = raw_reviews(spark, data_dir).select("ingest_seq", "business_name")
    return filter_by_business(df, pattern)


FILTER_BUSINESS_SQL = """
SELECT ingest_seq, business_name FROM raw_reviews
WHERE business_name IS NOT NULL AND regexp_matches(business_name, 'pizza', 'i')"""


def rating_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collector writes in the high (at least 4) or low (at most 2) rating band."""
    df = scraped_reviews(spark, data_dir).select("write_seq", "rating", rating_band(F.col("rating")).alias("band"))
    return df.filter(F.col("band").isNotNull())


RATING_BANDS_SQL = """
SELECT write_seq, rating, CASE WHEN rating >= 4 THEN 'high' ELSE 'low' END AS band
FROM scraped_reviews WHERE rating >= 4 OR rating <= 2"""


def first_reviews(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The first ``n`` reviews in arrival order, fields as stored."""
    df = raw_reviews(spark, data_dir).select("ingest_seq", "business_name", "author_name", "text", "rating")
    return first_rows(df, n)


FIRST_REVIEWS_SQL = """
SELECT ingest_seq, business_name, author_name, text, rating FROM raw_reviews ORDER BY ingest_seq LIMIT 100"""


def quick_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cheap screen: link remnants, promotional phrases and odd lengths of the cleaned text."""
    df = cleaned(raw_reviews(spark, data_dir).select("ingest_seq", "text", "rating"))
    n = F.size("tokens")
    df = df.select(
        "ingest_seq", F.col("text_clean").alias("text"), "rating",
        (F.col("text_clean").contains("http") | F.col("text_clean").contains("www")).cast("int").alias("has_url"),
        tx.contains_any(F.col("text_clean"), PROMO_PHRASES).cast("int").alias("has_promo_keyword"),
        ((n < 5) | (n > 150)).cast("int").alias("is_outlier_length"),
    )
    df = df.withColumn("potential_violation",
                       F.greatest("has_url", "has_promo_keyword", "is_outlier_length"))
    return df.filter(F.col("potential_violation") == 1)


QUICK_SCREEN_SQL = f"""
WITH c AS (SELECT ingest_seq, {duck.clean('text')} AS t, rating FROM raw_reviews),
f AS (SELECT ingest_seq, t AS text, rating,
             CAST(contains(t, 'http') OR contains(t, 'www') AS INTEGER) AS has_url,
             CAST({duck.contains_any('t', PROMO_PHRASES)} AS INTEGER) AS has_promo_keyword,
             CAST(len({duck.tokens('t')}) < 5 OR len({duck.tokens('t')}) > 150 AS INTEGER) AS is_outlier_length
      FROM c)
SELECT *, greatest(has_url, has_promo_keyword, is_outlier_length) AS potential_violation FROM f
WHERE greatest(has_url, has_promo_keyword, is_outlier_length) = 1"""
