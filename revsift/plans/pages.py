"""Jobs over saved search and review pages: elements, place records and review records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revsift.functions import text as tx
from revsift.functions.keys import row_key
from revsift.operators import extract, saved_reviews, upsert
from revsift.operators.reviews import filter_business
from revsift.operators.validate import valid_write
from revsift.plans.base import scraped_reviews, table
from revsift.plans.ingest import merge_records, merge_review_writes
from revsift.sources.tables import spread, written_once
from revsift.session import new_run_dir
from revsift.sources.csv import read_csv, write_csv
from revsift.sources.html import elements


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "captured_pages")


def stored_elements(page_table: DataFrame) -> DataFrame:
    """The element table of saved pages, parsed once and written to a fresh run folder.

    Extraction reads the element table more than once; reading it back
    from Parquet keeps the Python parse to one pass over the pages and cuts
    the lineage, so a lost executor re-reads elements instead of re-parsing.
    """
    spark = page_table.sparkSession
    path = new_run_dir(spark, "page_elements")
    elements(spread(page_table.select("page_id", "html"))).write.parquet(path)
    return spark.read.parquet(path)


def page_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_elements(pages(spark, data_dir))


def match_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per saved page, the elements of the first selector rule with enough matches.

    Search pages use the card rules (then the link rules); review pages the
    block rules (then the fallbacks, which need two matches).
    """
    p = pages(spark, data_dir)
    els = stored_elements(p)
    kinds = p.select("page_id", "kind")
    search = els.join(kinds.filter(F.col("kind") == "search"), "page_id", "left_semi")
    reviews = els.join(kinds.filter(F.col("kind") == "reviews"), "page_id", "left_semi")
    found = extract.cascade(search, extract.CARD_RULES, extract.LINK_RULES).unionByName(
        extract.cascade(reviews, extract.BLOCK_RULES, extract.ALT_BLOCK_RULES, 2))
    return found.select("page_id", "idx", "rule").join(els.select("page_id", "idx", "tag", "text"), ["page_id", "idx"])


def place_cards(spark: SparkSession, data_dir: str, max_locations: int = 20) -> DataFrame:
    """The place cards of each search page, at most the first ``max_locations``."""
    p = pages(spark, data_dir)
    els = stored_elements(p).join(p.filter(F.col("kind") == "search").select("page_id"), "page_id", "left_semi")
    return extract.place_cards(els, max_locations).select("page_id", "position", F.col("idx").alias("card"))


def place_records_from_pages(spark: SparkSession, data_dir: str, max_locations: int | None = None) -> DataFrame:
    """One place record per card of each search page."""
    p = pages(spark, data_dir)
    return extract.place_records(stored_elements(p), p, max_locations)


def place_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each card's place name: the first plausible heading, else a numbered fallback."""
    return place_records_from_pages(spark, data_dir).select("page_id", "position", "name")


def place_contact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each card's address, phone number and description."""
    return place_records_from_pages(spark, data_dir).select("page_id", "position", "address", "phone_number",
                                                            "description")


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    label = F.try_element_at(F.col("attrs"), F.lit("aria-label"))
    return page_elements(spark, data_dir).select(label.alias("label")).filter(F.col("label").isNotNull()).distinct()


def rating_from_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Star rating read from each distinct accessibility label; 0.0 when none fits."""
    return _labels(spark, data_dir).select(
        "label", F.coalesce(extract.rating_from_label(F.col("label")), F.lit(0.0)).alias("rating"))


def review_count_from_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review count read from each distinct accessibility label; 0 when none fits."""
    return _labels(spark, data_dir).select(
        "label", F.coalesce(extract.count_from_label(F.col("label")), F.lit(0)).cast("bigint").alias("review_count"))


def category_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place category chosen from the text of each distinct ``category`` div."""
    els = page_elements(spark, data_dir)
    texts = els.filter((F.col("tag") == "div") & F.array_contains("classes", "category")).select(
        tx.trim_space("text").alias("text")).distinct()
    return texts.select("text", F.coalesce(extract.category_from_text(F.col("text")), F.lit("Restaurant"))
                        .alias("category"))


def review_blocks(spark: SparkSession, data_dir: str, max_reviews: int = 10) -> DataFrame:
    """The review blocks of each review page, at most the first ``max_reviews``."""
    p = pages(spark, data_dir)
    els = stored_elements(p).join(p.filter(F.col("kind") == "reviews").select("page_id"), "page_id", "left_semi")
    return extract.review_blocks(els, max_reviews).select("page_id", "position", F.col("idx").alias("block"))


def review_fields(spark: SparkSession, data_dir: str, max_reviews: int | None = None) -> DataFrame:
    """Author, star rating, text and relative time of each review block."""
    p = pages(spark, data_dir)
    els = stored_elements(p).join(p.filter(F.col("kind") == "reviews").select("page_id"), "page_id", "left_semi")
    return extract.review_fields(els, extract.review_blocks(els, max_reviews))


def review_records_from_pages(spark: SparkSession, data_dir: str, max_reviews: int = 10) -> DataFrame:
    """Review records with text, a known author and a positive rating; capped per page before filtering."""
    p = pages(spark, data_dir)
    return extract.review_records(stored_elements(p), p, max_reviews).select(
        "page_id", "position", "location", "business_name", "author_name", "rating", "text", "relative_time")


def merge_saved_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record for each review that the site has marked, however often its pages were saved."""
    p = pages(spark, data_dir)
    return saved_reviews.merge_saves(saved_reviews.marked_reviews(stored_elements(p), p))


# Reviews read from pages are numbered from here on, far above any collector's own sequence.
PAGE_SEQ_START = 1 << 62
PAGE_SEQ_STEP = 1 << 24  # room for the blocks of one page
# Page ids in this range are numbers of their own; other pages are numbered below them as they are loaded.
OWN_NUMBERS = (-(1 << 36), (1 << 38) - 1)
FIRST_NUMBER = -(1 << 37)

FLAT_REVIEW_SCHEMA = (
    "review_id STRING, place_id STRING, business_name STRING, user_id STRING, user_name STRING, rating BIGINT, "
    "text STRING, language STRING, timestamp TIMESTAMP_NTZ, review_url STRING")


def page_numbers(spark: SparkSession, page_table: DataFrame, store_dir: str) -> DataFrame:
    """``(page_id, number)`` of the pages whose ids are too large to count records by.

    The numbers are kept with the stored tables, so a page loaded again has the same one.
    """
    path, schema = f"{store_dir}/page_numbers", "page_id BIGINT, number BIGINT"
    known = upsert.read_appended(spark, path, schema)
    new = page_table.filter(~F.col("page_id").between(*OWN_NUMBERS)).select("page_id").distinct().join(
        known, "page_id", "left_anti")
    if not new.isEmpty():
        start = FIRST_NUMBER + known.count()
        numbered = new.orderBy("page_id").rdd.zipWithIndex().map(lambda row: (row[0].page_id, start + row[1]))
        upsert.append_new(spark.createDataFrame(numbered, schema), path, "page_id")
    return upsert.read_appended(spark, path, schema)


def in_page_order(records: DataFrame, numbers: DataFrame, place: str, out: str) -> DataFrame:
    """Add ``out``: a number of its own for each record, by page and then by its ``place`` on the page."""
    number = F.coalesce("number", "page_id")
    return records.join(numbers, "page_id", "left").withColumn(
        out, number * F.lit(PAGE_SEQ_STEP) + F.col(place)).drop("number")


def captured_writes(records: DataFrame, places: DataFrame) -> DataFrame:
    """Review records, numbered as ``seq``, as collector writes named after their place.

    A place that no search page lists takes the business name of the review page.
    A record without a place id stays, to be set apart as an invalid write.
    """
    keyed = records.withColumns({
        "review_id": row_key("captured-review", F.col("page_id"), F.col("block")),
        "user_id": row_key("captured-user", F.col("page_id"), F.col("block")),
        "write_seq": F.lit(PAGE_SEQ_START) + F.col("seq"),
    })
    named = places.select("place_id", F.col("name").alias("place_name"))
    joined = keyed.join(named, "place_id", "left")
    return joined.select(
        "write_seq", "review_id", "place_id", F.coalesce("place_name", "business_name").alias("business_name"), "user_id",
        F.col("author_name").alias("user_name"), F.col("rating").cast("bigint").alias("rating"),
        tx.clean_text("text").alias("text"), F.col("captured_at").alias("scraped_at"))


def ingest_pages(spark: SparkSession, page_table: DataFrame, data_dir: str, store_dir: str) -> dict:
    """Load places and reviews of saved pages into the stored tables and append new reviews to the flat file.

    Loading a page again changes nothing: places count each card once, reviews
    are merged by key, and the flat file takes only reviews new to the store.  It
    takes them as a numbered batch, so a load that failed half way can run again.
    """
    from revsift.plans.language import language_model
    els = stored_elements(page_table)
    numbers = page_numbers(spark, page_table, store_dir)
    sightings = in_page_order(extract.place_records(els, page_table), numbers, "position", "sighting")
    known = merge_records(spark, sightings, "sighting", store_dir)
    records = in_page_order(extract.review_records(els, page_table), numbers, "block", "seq")
    writes = captured_writes(records, known)
    writes = language_model(spark, data_dir).detect(writes, F.col("text")).withColumns({
        "relative_time": F.lit(None).cast("string"), "review_url": F.lit(None).cast("string")})
    writes = written_once(writes, "page_writes")
    before = upsert.read_stored(spark, f"{store_dir}/reviews", upsert.REVIEW_SCHEMA).select("review_id")
    new = writes.filter(valid_write(writes)).join(before, "review_id", "left_anti")
    flat = new.select("review_id", "place_id", "business_name", "user_id", "user_name", "rating", "text", "language",
                      F.col("scraped_at").alias("timestamp"), "review_url")
    upsert.append_once(flat, f"{store_dir}/reviews_csv", upsert.next_version(spark, f"{store_dir}/reviews"), write_csv)
    return merge_review_writes(spark, writes, store_dir)


def flat_reviews(spark: SparkSession, store_dir: str) -> DataFrame:
    """The flat review file that page loads have built so far."""
    return read_csv(spark, upsert.appended_paths(spark, f"{store_dir}/reviews_csv"), FLAT_REVIEW_SCHEMA)


def ingest_captured_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every saved page into fresh stored tables; return the stored reviews."""
    store = new_run_dir(spark, "page_store")
    return ingest_pages(spark, pages(spark, data_dir), data_dir, store)["reviews"]


def business_of_store(spark: SparkSession, store_dir: str, pattern: str) -> DataFrame:
    """Stored reviews of the places whose name matches ``pattern``."""
    places = upsert.read_stored(spark, f"{store_dir}/places", upsert.PLACE_SCHEMA)
    reviews = upsert.read_stored(spark, f"{store_dir}/reviews", upsert.REVIEW_SCHEMA)
    return reviews.join(filter_business(places, pattern, "name").select("place_id"), "place_id", "left_semi")


def load_business(spark: SparkSession, data_dir: str, pattern: str = "golden wok",
                  store_dir: str | None = None) -> DataFrame:
    """The stored reviews of one business, read from its saved pages first when none is stored.

    ``store_dir`` names the stored tables to answer from; without it they are
    built from the collector's writes.
    """
    if store_dir is None:
        store_dir = new_run_dir(spark, "service_store")
        merge_review_writes(spark, scraped_reviews(spark, data_dir), store_dir)
    if business_of_store(spark, store_dir, pattern).isEmpty():
        # Any search page may list the business, but only its own pages hold its reviews.
        saved = pages(spark, data_dir)
        own = filter_business(saved.filter(F.col("kind") == "reviews"), pattern)
        ingest_pages(spark, saved.filter(F.col("kind") == "search").unionByName(own), data_dir, store_dir)
    return business_of_store(spark, store_dir, pattern).select(
        "review_id", "place_id", "user_id", "user_name", "text", F.col("rating").cast("double").alias("rating"),
        "language", F.date_format("scraped_at", "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("timestamp"))
