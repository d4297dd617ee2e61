"""Stored tables: what one request or a repeated load may not change.  All pages and rows here are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from revsift.operators.sentiment import add_sentiment, _add_sentiment_by_join
from revsift.operators.places import sighted_place_view
from revsift.plans import ingest
from revsift.plans.base import cleaned, raw_reviews, table
from tests.conftest import data_dir

SF = "sf0.001"

SEARCH = """<html><body><div role="feed">
<div class="Nv2PK"><div class="qBF1Pd">Wok &amp; Roll</div><span aria-label="4.3 stars"></span>
 <span aria-label="87 reviews"></span><div class="category">Korean restaurant</div>
 <span>5 Harbour Road #01-02</span><span>6123 4567</span></div>
<div class="Nv2PK"><div class="qBF1Pd">Hi</div><span>Level 2, 098765</span></div>
</div></body></html>"""
BLOCK = """<div class="jftiEf"><div class="d4r55">{author}</div><span aria-label="{stars} stars"></span>
<span class="wiI7pd">{text}</span><span class="rsqaWe">a week ago</span></div>"""
WHEN = dt.datetime(2024, 5, 1, 12)
PAGE_SCHEMA = ("page_id BIGINT, kind STRING, business_name STRING, location STRING, place_id STRING, "
               "captured_at TIMESTAMP_NTZ, html STRING")


def test_place_sightings_merge_by_the_place(spark, tmp_path):
    schema = ("record_seq BIGINT, place_id STRING, name STRING, address STRING, category STRING, "
              "overall_rating DOUBLE, review_count BIGINT")
    rows = [(1, "a", "Old", "Here", "Cafe", 4.0, 3), (2, "a", "Mid", "There", "Bar", 5.0, 9),
            (3, "a", "New", "There", "Bar", 3.5, 9), (4, "b", "One", "X", "Y", 4.26, -2), (5, "", "No", "X", "Y", 1.0, 1)]
    want = [("a", "New", "Here", "Cafe", 5, 4.1), ("b", "One", "X", "Y", 0, 4.26)]
    for name, loads in {"at once": [rows], "one by one": [[r] for r in rows], "again": [rows, rows]}.items():
        for load in loads:
            merged = ingest.merge_records(spark, spark.createDataFrame(load, schema), "record_seq", f"{tmp_path}/{name}")
        assert sorted(map(tuple, sighted_place_view(merged).collect())) == want, name


def test_sentiment_by_join_equals_sentiment_in_the_row(spark):
    reviews = cleaned(raw_reviews(spark, data_dir(SF)).select("ingest_seq", "text"))
    lexicon = table(spark, data_dir(SF), "sentiment_lexicon")
    inline, joined = (df.select("ingest_seq", F.round("sentiment_polarity", 9), F.round("sentiment_subjectivity", 9))
                      for df in (add_sentiment(reviews, "tokens", lexicon),
                                 _add_sentiment_by_join(reviews, "tokens", lexicon, "sentiment_")))
    assert sorted(map(tuple, inline.collect())) == sorted(map(tuple, joined.collect()))
