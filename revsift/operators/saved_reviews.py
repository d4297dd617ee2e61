"""One record for each review on pages that were saved again and again.

The site marks each review with an id of its own, so reviews of two saves are the
same if their ids are.  A page says only how long ago a review was written, in
whole days, weeks, months or years.  Each save thus bounds the time of writing,
and several saves together bound it more closely.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revsift.functions.text import trim_space
from revsift.operators.extract import members

MIN_TEXT = 10  # characters; a review has more
DAYS = {"day": 1, "week": 7, "month": 30, "year": 365}


def _attribute(name: str) -> Column:
    return F.try_element_at("attrs", F.lit(name))


def age_in_days(relative: Column) -> tuple[Column, Column]:
    """The least and greatest age that a text like ``3 weeks ago`` allows; NULL for other texts."""
    parts = r"^(a|an|\d+) (day|week|month|year)s? ago$"
    number, unit = (F.regexp_extract(F.lower(relative), parts, i) for i in (1, 2))
    count = F.when(number.startswith("a"), F.lit(1)).otherwise(number.try_cast("int"))
    days = F.coalesce(*[F.when(unit == name, F.lit(n)) for name, n in DAYS.items()])
    yesterday = F.lower(relative) == "yesterday"
    return (F.when(yesterday, F.lit(0)).otherwise(count * days), F.when(yesterday, F.lit(2)).otherwise((count + 1) * days))


def marked_reviews(elements: DataFrame, pages: DataFrame) -> DataFrame:
    """One row for each marked review of each review page, with name, rating, text and possible time of writing."""
    review_pages = pages.filter(F.col("kind") == "reviews").select("page_id", "place_id", "captured_at")
    own = elements.join(review_pages.select("page_id"), "page_id", "left_semi")
    marked = _attribute("data-review-id").alias("site_review_id")
    blocks = own.select("page_id", "idx", "last", marked).filter("site_review_id <> ''")

    def first(value: Column, where: Column) -> Column:
        return trim_space(F.min_by(value, F.when(where, F.col("idx"))))

    def of_class(name: str) -> Column:
        return first(F.col("text"), F.array_contains("classes", name))

    label = _attribute("aria-label")
    fields = members(own, blocks, "block").groupBy("page_id", "site_review_id", "block").agg(
        of_class("reviewer-name").alias("user_name"), of_class("review-text").alias("text"),
        of_class("review-time").alias("relative_time"),
        F.regexp_extract(first(label, label.contains("star")), r"^\d+", 0).try_cast("int").alias("rating"))
    usable = fields.filter((F.col("user_name") != "") & (F.col("rating") > 0) & (F.length("text") > MIN_TEXT))
    once = usable.groupBy("page_id", "site_review_id").agg(
        F.min_by(F.struct("user_name", "rating", "text", "relative_time"), "block").alias("r")).select(
        "page_id", "site_review_id", "r.*")
    least, greatest = age_in_days(F.col("relative_time"))
    return once.join(review_pages, "page_id").withColumns({
        "written_after": F.col("captured_at") - F.make_dt_interval(greatest),
        "written_before": F.col("captured_at") - F.make_dt_interval(least)})


def merge_saves(reviews: DataFrame) -> DataFrame:
    """One record for each site review id: fields of its latest save, and the times that all saves allow."""
    save = F.struct("captured_at", "page_id")
    latest = F.max_by(F.struct("user_name", "rating", "text"), save)
    return reviews.groupBy("site_review_id").agg(
        F.count(F.lit(1)).alias("saves"), F.max_by("place_id", F.when(F.col("place_id").isNotNull(), save)).alias("place_id"),
        latest.alias("latest"), F.max("written_after").alias("written_after"),
        F.min("written_before").alias("written_before")).select(
        "site_review_id", "saves", "place_id", "latest.*", "written_after", "written_before")
