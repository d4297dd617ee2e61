"""Jobs whose output is fixed only in part: keys, estimates, fitted models and the language detector."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from revsift.plans import duck, ingest

from .conftest import assert_same_rows, data_dir

LENGTHS_SQL = f"""
SELECT business_name, {duck.word_count(duck.clean('text'))} AS len FROM raw_reviews WHERE business_name IS NOT NULL"""


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_surrogate_keys(spark, duck, sf):
    keys = ingest.surrogate_keys(spark, data_dir(sf)).cache()
    n = keys.count()
    assert keys.filter(F.col("review_id").isNull() | F.col("user_id").isNull()).count() == 0
    assert keys.select("review_id").distinct().count() == n
    assert keys.select("user_id").distinct().count() == n
    again = ingest.surrogate_keys(spark, data_dir(sf))
    assert keys.exceptAll(again).count() == 0
    names = keys.join(spark.read.parquet(f"{data_dir(sf)}/raw_reviews.parquet").select("ingest_seq", "business_name"),
                      "ingest_seq")
    assert names.filter(F.col("business_name").isNull() != F.col("place_id").isNull()).count() == 0
    pairs = names.filter(F.col("business_name").isNotNull()).select("business_name", "place_id").distinct()
    assert pairs.count() == pairs.select("business_name").distinct().count() == pairs.select("place_id").distinct().count()


INGESTED_SQL = f"""
SELECT ingest_seq, author_name AS user_name, business_name, CAST(trunc({duck.decimal('rating')}) AS INTEGER) AS rating,
       {duck.clean('text')} AS text, source
FROM raw_reviews
WHERE business_name IS NOT NULL AND {duck.visible('business_name')}
  AND {duck.decimal('rating')} IS NOT NULL AND abs({duck.decimal('rating')}) < 1e9
  AND trunc({duck.decimal('rating')}) BETWEEN 1 AND 5"""


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_ingested_reviews_follow_the_rules(spark, duck, sf):
    stored = ingest.ingest_csv_reviews(spark, data_dir(sf))
    assert_same_rows(stored.select("ingest_seq", "user_name", "business_name", "rating", "text", "source"),
                     duck(sf).execute(INGESTED_SQL).df())
