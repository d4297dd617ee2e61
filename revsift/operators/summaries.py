"""Profiles of review deliveries that add up.

Each delivery is reduced once to counts, sums and two sketches: a HyperLogLog
sketch of its authors and a KLL sketch of its review lengths.  The profile of any
range of deliveries comes from their summaries, without reading a review again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

AUTHOR_BITS = 14  # a sketch of 2**14 registers: estimates are off by less than 1% in most cases
LENGTH_ITEMS = 1000  # a sketch this wide keeps ranks within about 0.3% of all reviews


def summarize_deliveries(reviews: DataFrame) -> DataFrame:
    """One summary for each ``batch_id`` of reviews with ``rating_value``, ``author_name`` and ``length``."""
    return reviews.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.count("rating_value").alias("rated"), F.sum("rating_value").alias("rating_sum"),
        F.hll_sketch_agg("author_name", AUTHOR_BITS).alias("authors"),
        F.kll_sketch_agg_bigint(F.col("length").cast("bigint"), LENGTH_ITEMS).alias("lengths"))


def running_totals(summaries: DataFrame, first_batch: int | None = None) -> DataFrame:
    """For each delivery, the profile of all from ``first_batch`` up to it.

    There is one row for each delivery, so one task holds them in order.
    """
    if first_batch is not None:
        summaries = summaries.filter(F.col("batch_id") >= first_batch)
    so_far = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = summaries.select(
        "batch_id", *[F.sum(c).over(so_far).alias(c) for c in ("reviews", "rated", "rating_sum")],
        F.hll_union_agg("authors").over(so_far).alias("authors"),
        F.kll_merge_agg_bigint("lengths").over(so_far).alias("lengths"))
    quartiles = [F.kll_sketch_get_quantile_bigint("lengths", F.lit(q / 100)).cast("int").alias(f"length_q{q}")
                 for q in (25, 50, 75)]
    return total.select("batch_id", "reviews", (F.col("rating_sum") / F.nullif("rated", F.lit(0))).alias("mean_rating"),
                        F.hll_sketch_estimate("authors").alias("authors"), *quartiles)
