"""Running profiles against exact figures, and translation of unspaced scripts against a plain reading."""

from __future__ import annotations

import re

import pytest

from revsift.operators.unspaced import translate_unspaced, unspaced_language
from pyspark.sql import functions as F

# Counted anew for every delivery from all reviews up to it.
EXACT_SQL = """
SELECT b.batch_id, count(*) AS reviews, count(DISTINCT r.author_name) AS authors
FROM (SELECT DISTINCT batch_id FROM raw_reviews) b JOIN raw_reviews r ON r.batch_id <= b.batch_id GROUP BY b.batch_id"""


def test_the_longest_term_is_translated_at_each_place(spark):
    """The sentences are made up."""
    glossary = [("zh", "很好吃", "very tasty"), ("zh", "好", "good"), ("zh", "很", "very"), ("zh", "", "nothing"),
                ("ja", "おいしい", "tasty"), ("fr", "汤", "wrong"), ("ja", "好", "like")]
    want = {"汤很好吃很好吃！": ("zh", "汤 very tasty very tasty ！"), "很好": ("zh", "very good"), "ok 好 ok\n好": ("zh", "ok good ok\ngood"),
            "スープ好おいしいx": ("ja", "スープ like tasty x"), "汤": ("zh", "汤"), "plain": (None, None), "": (None, None), None: (None, None)}
    rows = spark.createDataFrame([(t,) for t in want], "text string").withColumn("language", unspaced_language(F.col("text")))
    done = translate_unspaced(rows.filter("language is not null"), spark.createDataFrame(
        glossary, "language string, term string, term_en string"))
    assert {r["text"]: (r["language"], r["text_en"]) for r in done.collect()} == {k: v for k, v in want.items() if v[0]}
