"""A place's mean rating, rounded to two decimals after every review.

The result depends on the order of the reviews, but only of the first ones: once
a place has ``SETTLED`` reviews, one more moves the mean by less than half a
hundredth and rounding takes it back.  So each task passes on that many reviews
of a place at most, whatever the place's share of all reviews.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revsift.functions.numbers import round2

SETTLED = 800  # ratings lie within 4 of any mean, and 4 / 801 is below 0.005


def stepwise_places(writes: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """``(place_id, name, num_reviews, avg_rating)`` after all valid ``writes`` in the order of ``write_seq``.

    ``stored``, a table of that shape, holds the places as they were before; those without new writes stay.
    """
    totals = writes.groupBy("place_id").agg(F.max_by("business_name", "write_seq").alias("name"),
                                            F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy("place_id").orderBy("write_seq")
    first = writes.select("place_id", "write_seq", F.col("rating").cast("double").alias("rating"),
                          F.row_number().over(order).alias("i")).filter(F.col("i") <= SETTLED)
    ratings = first.groupBy("place_id").agg(F.sort_array(F.collect_list(F.struct("i", "rating"))).alias("ratings"))
    places = totals.join(ratings, "place_id")
    if stored is None:
        places = places.withColumns({"old_name": F.lit(None).cast("string"), "old_n": F.lit(0), "old_mean": F.lit(0.0)})
    else:
        old = stored.select("place_id", F.col("name").alias("old_name"), F.col("num_reviews").alias("old_n"),
                            F.col("avg_rating").alias("old_mean"))
        places = places.join(old, "place_id", "full_outer").fillna({"old_n": 0, "old_mean": 0.0, "n": 0})
    before = F.struct(F.col("old_n").cast("double").alias("n"), F.col("old_mean").alias("mean"))
    mean = F.aggregate(
        F.coalesce("ratings", F.array().cast("array<struct<i:int,rating:double>>")), before,
        lambda acc, r: F.struct((acc["n"] + 1).alias("n"),
                                round2((acc["mean"] * acc["n"] + r["rating"]) / (acc["n"] + 1)).alias("mean")),
        lambda acc: acc["mean"])
    return places.select("place_id", F.coalesce("name", "old_name").alias("name"),
                         (F.col("old_n") + F.col("n")).cast("bigint").alias("num_reviews"), mean.alias("avg_rating"))
