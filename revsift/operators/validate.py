"""Record rules for stored reviews and places, as error lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revsift.functions.numbers import truncated_rating
from revsift.functions.text import is_blank


def review_errors(business: Column, text: Column, rating_text: Column) -> Column:
    """Rules a raw review breaks, in order: missing_place, missing_text, bad_rating."""
    return F.array_compact(F.array(
        F.when(is_blank(business), F.lit("missing_place")),
        F.when(text.isNull(), F.lit("missing_text")),
        F.when(truncated_rating(rating_text).isNull(), F.lit("bad_rating")),
    ))


def with_review_checks(df: DataFrame, business_col: str = "business_name", text_col: str = "text",
                       rating_col: str = "rating") -> DataFrame:
    """Add ``errors`` and ``valid``."""
    df = df.withColumn("errors", review_errors(F.col(business_col), F.col(text_col), F.col(rating_col)))
    return df.withColumn("valid", F.size("errors") == 0)


def non_empty(c: Column) -> Column:
    return F.coalesce(c != "", F.lit(False))


def valid_write(df: DataFrame) -> Column:
    """A collector write is valid with both keys non-empty, text present and a rating of 1 to 5."""
    return (non_empty(F.col("review_id")) & non_empty(F.col("place_id")) & F.col("text").isNotNull()
            & F.coalesce(F.col("rating").between(1, 5), F.lit(False)))


def with_place_checks(df: DataFrame) -> DataFrame:
    """Add ``valid`` (id and name present and non-empty), ``num_reviews`` and ``avg_rating``."""
    return df.withColumns({
        "valid": non_empty(F.col("place_id")) & non_empty(F.col("name")),
        "num_reviews": F.coalesce(F.col("review_count"), F.lit(0)).cast("bigint"),
        "avg_rating": F.col("overall_rating"),
    })
