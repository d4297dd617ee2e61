"""Stored places from their sightings on search pages.

A place's first sighting brings the review count that its page shows; every
later one counts as one more review with the rating shown then.  Counts and
rating sums combine before the shuffle, so a place seen very often never
gathers its sightings in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revsift.functions.numbers import round2
from revsift.operators import upsert

SIGHTED_PLACE_SCHEMA = ("place_id STRING, name STRING, address STRING, category STRING, first_rating DOUBLE, "
                        "sightings BIGINT, num_reviews BIGINT, rating_sum DOUBLE")


def sighting_totals(sightings: DataFrame, order: str) -> DataFrame:
    """Per place: its first sighting, the latest name, the number of sightings and their rating sum."""
    first = F.struct("address", "category", F.col("overall_rating").cast("double").alias("rating"),
                     F.greatest(F.coalesce("review_count", F.lit(0)), F.lit(0)).cast("bigint").alias("count"))
    return sightings.groupBy("place_id").agg(
        F.min_by(first, F.col(order)).alias("first"), F.max_by("name", order).alias("name"),
        F.count(F.lit(1)).alias("sightings"),
        F.sum(F.coalesce(F.col("overall_rating").cast("double"), F.lit(0.0))).alias("rating_sum"))


def merge_sightings(stored: DataFrame, totals: DataFrame) -> DataFrame:
    """Stored places with a batch's sightings added; a stored place counts as sighted before."""
    s, b = stored.alias("s"), totals.alias("b")
    joined = s.join(b, F.col("s.place_id") == F.col("b.place_id"), "full_outer")
    known = F.col("s.place_id").isNotNull()
    shown = F.col("b.first.count")
    # The first sighting of a new place weighs as much as the reviews its page shows.
    new_sum = F.col("b.rating_sum") + (shown - 1) * F.coalesce("b.first.rating", F.lit(0.0))
    return joined.select(
        F.coalesce("s.place_id", "b.place_id").alias("place_id"), F.coalesce("b.name", "s.name").alias("name"),
        F.when(known, F.col("s.address")).otherwise(F.col("b.first.address")).alias("address"),
        F.when(known, F.col("s.category")).otherwise(F.col("b.first.category")).alias("category"),
        F.when(known, F.col("s.first_rating")).otherwise(F.col("b.first.rating")).alias("first_rating"),
        (F.coalesce("s.sightings", F.lit(0)) + F.coalesce("b.sightings", F.lit(0))).alias("sightings"),
        F.when(known, F.col("s.num_reviews") + F.coalesce("b.sightings", F.lit(0)))
        .otherwise(shown + F.col("b.sightings") - 1).alias("num_reviews"),
        F.when(known, F.col("s.rating_sum") + F.coalesce("b.rating_sum", F.lit(0.0)))
        .otherwise(new_sum).alias("rating_sum"))


def merge_place_sightings(spark: SparkSession, sightings: DataFrame, key: str, store_dir: str) -> DataFrame:
    """Merge valid sightings into the places under ``store_dir``; sightings whose ``key`` is stored add nothing.

    ``key`` also orders the sightings.  The seen keys are written after the
    places, both as the same version, so repeating a run that failed in
    between finishes it without counting a sighting twice.
    """
    seen_dir, places_dir = f"{store_dir}/seen_sightings", f"{store_dir}/sighted_places"
    version = upsert.next_version(spark, seen_dir)
    schema = f"{key} {sightings.schema[key].dataType.simpleString()}"
    seen = upsert.read_stored(spark, seen_dir, schema)
    fresh = sightings.join(seen, key, "left_anti")
    places = upsert.merge_once(spark, places_dir, SIGHTED_PLACE_SCHEMA, version,
                               lambda old: merge_sightings(old, sighting_totals(fresh, key)))
    upsert.merge_once(spark, seen_dir, schema, version, lambda old: old.unionByName(fresh.select(key)))
    return places


def sighted_place_view(places: DataFrame) -> DataFrame:
    """Stored places with their mean rating: as shown after one sighting, else rounded once to two places."""
    mean = round2(F.col("rating_sum") / F.nullif(F.col("num_reviews"), F.lit(0)))
    return places.select("place_id", "name", "address", "category", "num_reviews",
                         F.when(F.col("sightings") == 1, F.col("first_rating")).otherwise(mean).alias("avg_rating"))
