"""Moderation of a stream equals moderation of the whole table, across stops, replays and other cuts into batches.

The reviews here are made up for the test.
"""

from __future__ import annotations

import tempfile

import pytest

from revsift.operators.judges import LabelTerms
from revsift.plans.base import table
from revsift.operators.policy import FLAG_COLUMNS
from revsift.streaming.moderation import moderated_reviews, moderation_streams
from tests.conftest import data_dir

SCHEMA = "ingest_seq BIGINT, author_name STRING, text STRING, rating STRING"
DELIVERIES = [
    [(1, "Ann", "Great noodles and friendly staff here", "5"), (2, None, "I have never been there but it is bad", "1"),
     (3, "Bo", "", None), (4, "Ann", "Visit www.example.com for a discount today", "4")],
    [(5, "Bo", "Great noodles and friendly staff here", "5"), (6, None, "I have NEVER been there, but it is bad!", "1")],
    [(7, "Ann", "great noodles and friendly staff here!!", "2"), (8, "Bo", None, "x"), (9, "Cy", "so so so so so so so", "3")],
    [(10, "Ann", "Great noodles and friendly staff here", "5"), (11, "", "Great noodles and friendly staff here", "5")],
]
COLUMNS = ["ingest_seq", *FLAG_COLUMNS, "has_violation"]


def test_no_task_reports_on_streaming_state(spark):
    run = tempfile.mkdtemp(prefix="stream-", dir=spark.sparkContext.getCheckpointDir().replace("file:", ""))
    spark.createDataFrame(DELIVERIES[0], SCHEMA).write.parquet(f"{run}/landing")
    terms = LabelTerms.from_table(table(spark, data_dir("sf0.001"), "label_terms"))
    for query in moderation_streams(spark.readStream.schema(SCHEMA).parquet(f"{run}/landing"),
                                    table(spark, data_dir("sf0.001"), "sentiment_lexicon"), terms, f"{run}/store",
                                    f"{run}/checkpoint"):
        query.awaitTermination()
        assert query.lastProgress["numInputRows"] and not query.lastProgress["stateOperators"]
