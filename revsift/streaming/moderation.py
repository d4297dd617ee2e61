"""Moderation of reviews as they arrive.

Two queries read the same stream.  One flags every review by its own text and
rating and appends it to the stored reviews.  The other counts how often each
author has posted each text in a micro-batch and appends the counts.
``moderated_reviews`` sums them and brings both together, so a review becomes a
duplicate as soon as a copy of it arrives, however much later, and no stored row
has to be written again.  Counts are summed before the shuffle: a text that one
author posts a million times is one row of a task.

The counts are stored rows, not streaming state: with state, every task reports
on every state partition, so what reaches the driver grows with their square.

Both queries append each micro-batch at most once and go on from their own
checkpoint, so stopping, restarting and another cut into batches change nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from revsift.functions.numbers import parse_decimal
from revsift.functions.text import clean_text
from revsift.operators import policy, upsert
from revsift.operators.judges import Judge
from revsift.plans.base import cleaned, scored

DUPLICATE = "violation_duplicate"
ROW_FLAGS = [c for c in policy.FLAG_COLUMNS if c != DUPLICATE]
FLAGGED_SCHEMA = "ingest_seq BIGINT, posting STRING, " + ", ".join(f"{c} BOOLEAN" for c in ROW_FLAGS)


def posting(text_clean: Column, author: Column) -> Column:
    """A digest of who posted what; NULL authors are equal.  Cleaned texts hold no line break."""
    return F.sha2(F.concat(text_clean, F.coalesce(F.concat(F.lit("\n"), author), F.lit(""))), 256)


def flagged_reviews(reviews: DataFrame, lexicon: DataFrame, judge: Judge) -> DataFrame:
    """The seven flags that need only the review itself."""
    df = scored(cleaned(reviews).withColumn("rating_value", parse_decimal("rating")), lexicon)
    df = policy.add_row_flags(df, "text_clean", "tokens", "rating_value", "sentiment_polarity", judge)
    return df.select("ingest_seq", posting(F.col("text_clean"), F.col("author_name")).alias("posting"), *ROW_FLAGS)


def moderation_streams(stream: DataFrame, lexicon: DataFrame, judge: Judge, store_dir: str, checkpoint: str,
                       trigger: dict | None = None) -> list[StreamingQuery]:
    """Start both queries; by default they read what has arrived and stop."""
    def store_reviews(batch: DataFrame, batch_id: int) -> None:
        upsert.append_once(flagged_reviews(batch, lexicon, judge), f"{store_dir}/flagged", batch_id + 1)

    def store_counts(batch: DataFrame, batch_id: int) -> None:
        counts = batch.select(posting(clean_text("text"), F.col("author_name")).alias("posting")).groupBy("posting").agg(
            F.count(F.lit(1)).alias("n"))
        upsert.append_once(counts, f"{store_dir}/postings", batch_id + 1)

    writers = {"flagged": stream.writeStream.foreachBatch(store_reviews),
               "repeated": stream.writeStream.foreachBatch(store_counts)}
    return [writer.option("checkpointLocation", f"{checkpoint}/{name}").trigger(**(trigger or {"availableNow": True})).start()
            for name, writer in writers.items()]


def moderated_reviews(spark: SparkSession, store_dir: str) -> DataFrame:
    """Every review that has arrived, with its eight flags, the names of broken policies and ``has_violation``."""
    rows = upsert.read_appended(spark, f"{store_dir}/flagged", FLAGGED_SCHEMA)
    counts = upsert.read_appended(spark, f"{store_dir}/postings", "posting STRING, n BIGINT")
    repeated = counts.groupBy("posting").agg(F.sum("n").alias("n")).filter("n > 1").select("posting")
    flagged = rows.join(repeated.withColumn(DUPLICATE, F.lit(True)), "posting", "left").withColumn(
        DUPLICATE, F.coalesce(DUPLICATE, F.lit(False)))
    return policy.add_has_violation(flagged).select(
        "ingest_seq", *policy.FLAG_COLUMNS, policy.violation_type().alias("policy_violation_type"), "has_violation")
