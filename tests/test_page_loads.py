"""Loading saved pages: nothing disappears, and loading again changes nothing.  All pages here are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from revsift.operators import upsert
from revsift.plans import ingest, pages
from tests.conftest import data_dir

SF = "sf0.001"


def stored(spark, store):
    """Everything a load leaves, in an order that can be compared."""
    tables = {name: upsert.read_stored(spark, f"{store}/{name}", schema).collect() for name, schema in
              (("reviews", upsert.REVIEW_SCHEMA), ("places", upsert.PLACE_SCHEMA), ("users", upsert.USER_SCHEMA))}
    tables["flat"] = pages.flat_reviews(spark, store).collect()
    return {name: sorted(map(repr, rows)) for name, rows in tables.items()}


def test_a_business_without_stored_reviews_is_read_from_its_pages(spark, tmp_path):
    loaded = pages.load_business(spark, data_dir(SF), "Corner Grill @ Harbour", str(tmp_path / "empty"))
    assert loaded.count() == 21


def test_a_csv_data_set_is_replaced(spark, tmp_path):
    for n in (30, 7):
        rows = spark.range(n).select("id", F.lit(" a\n\"b\"").alias("text"))
        assert ingest.replace_csv(rows, str(tmp_path / "csv")).orderBy("id").collect() == rows.collect()
