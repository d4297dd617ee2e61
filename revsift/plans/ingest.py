"""Ingestion jobs: keys, validation, CSV data sets and keyed merges into the stored tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revsift.functions import text as tx
from revsift.functions.keys import name_key, row_key
from revsift.functions.numbers import truncated_rating
from revsift.operators import places, stepwise, upsert
from revsift.operators.language import LanguageModel
from revsift.operators.reviews import business_match
from revsift.operators.validate import valid_write, with_place_checks, with_review_checks
from revsift.plans import duck
from revsift.plans.base import raw_reviews, scraped_reviews, table
from revsift.session import new_run_dir, store_root
from revsift.sources.csv import append_csv, read_csv, write_csv


def with_keys(df: DataFrame) -> DataFrame:
    """Add stable ``review_id``, ``user_id`` (from source, batch and sequence) and ``place_id``."""
    ids = (F.col("source"), F.col("batch_id"), F.col("ingest_seq"))
    return df.withColumns({
        "review_id": row_key("review", *ids),
        "user_id": row_key("user", *ids),
        "place_id": name_key(F.col("business_name")),
    })


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review, user and place keys of every raw review."""
    return with_keys(raw_reviews(spark, data_dir)).select("ingest_seq", "review_id", "user_id", "place_id")


def validate_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw review's broken rules; valid and rejected rows are written to separate tables."""
    checked = with_review_checks(raw_reviews(spark, data_dir))
    run = new_run_dir(spark, "validate_reviews")
    checked.filter("valid").drop("valid", "errors").write.parquet(f"{run}/valid")
    checked.filter(~F.col("valid")).drop("valid").write.parquet(f"{run}/rejected")
    valid = spark.read.parquet(f"{run}/valid").select("ingest_seq", F.lit(True).alias("valid"),
                                                     F.array().cast("array<string>").alias("errors"))
    rejected = spark.read.parquet(f"{run}/rejected").select("ingest_seq", F.lit(False).alias("valid"), "errors")
    return valid.unionByName(rejected)


VALIDATE_REVIEWS_SQL = f"""
WITH r AS (SELECT ingest_seq, {duck.decimal('rating')} AS v,
                  business_name IS NULL OR NOT {duck.visible('business_name')} AS no_place, text IS NULL AS no_text
           FROM raw_reviews),
e AS (SELECT ingest_seq, list_filter([CASE WHEN no_place THEN 'missing_place' END,
                                      CASE WHEN no_text THEN 'missing_text' END,
                                      CASE WHEN v IS NULL OR abs(v) >= 1e9 OR trunc(v) NOT BETWEEN 1 AND 5
                                           THEN 'bad_rating' END], lambda x: x IS NOT NULL) AS errors FROM r)
SELECT ingest_seq, len(errors) = 0 AS valid, errors FROM e"""


def validate_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each extracted place record's validity and defaulted review count; rejects are set apart."""
    checked = with_place_checks(table(spark, data_dir, "place_records"))
    run = new_run_dir(spark, "validate_places")
    checked.filter(~F.col("valid")).write.parquet(f"{run}/rejected")
    return checked.select("record_seq", "place_id", "valid", "num_reviews", "avg_rating")


VALIDATE_PLACES_SQL = """
SELECT record_seq, place_id, coalesce(place_id <> '' AND name <> '', false) AS valid,
       coalesce(review_count, 0) AS num_reviews, overall_rating AS avg_rating FROM place_records"""


def merge_records(spark: SparkSession, records: DataFrame, key: str, store_dir: str) -> DataFrame:
    """Merge place records into the places under ``store_dir``, invalid ones set apart; return the stored places."""
    checked = with_place_checks(records)
    upsert.append_new(checked.filter(~F.col("valid")), f"{store_dir}/rejected_places", key)
    return places.merge_place_sightings(spark, checked.filter("valid"), key, store_dir)


def merge_place_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One stored record per place from all its sightings on search pages."""
    merged = merge_records(spark, table(spark, data_dir, "place_records"), "record_seq",
                           new_run_dir(spark, "place_store"))
    return places.sighted_place_view(merged)


MERGE_PLACE_RECORDS_SQL = f"""
WITH v AS (SELECT *, row_number() OVER (PARTITION BY place_id ORDER BY record_seq) AS i,
                  count(*) OVER (PARTITION BY place_id) AS n
           FROM place_records WHERE coalesce(place_id <> '' AND name <> '', false)),
t AS (SELECT place_id, arg_max(name, record_seq) AS name, max(address) FILTER (i = 1) AS address,
             max(category) FILTER (i = 1) AS category, max(overall_rating) FILTER (i = 1) AS first_rating,
             greatest(coalesce(max(review_count) FILTER (i = 1), 0), 0) AS shown, max(n) - 1 AS later,
             coalesce(sum(overall_rating) FILTER (i > 1), 0) AS later_sum FROM v GROUP BY place_id)
SELECT place_id, name, address, category, CAST(shown + later AS BIGINT) AS num_reviews,
       CASE WHEN later = 0 THEN first_rating
            ELSE {duck.round2('((shown * first_rating + later_sum) / (shown + later))')} END AS avg_rating FROM t"""


# --- collector writes ------------------------------------------------------------------


def merge_review_writes(spark: SparkSession, writes: DataFrame, store_dir: str, version: int | None = None,
                        tables: Sequence[str] = ("places", "users", "reviews")) -> dict:
    """Merge collector writes into the reviews, users and places tables under ``store_dir``.

    A store that keeps only some of the ``tables`` gets only those.

    Invalid writes go to ``invalid_writes``.  Places count only writes whose
    ``write_seq`` is new to the store, so replaying a batch adds nothing.
    With ``version`` each table is written as that version at most once (see
    ``ingest_export_batch``).  Returns the new snapshots by table name.
    """
    from pyspark import StorageLevel
    checked = writes.withColumn("__valid", valid_write(writes)).persist(StorageLevel.MEMORY_AND_DISK)
    invalid = checked.filter(~F.col("__valid")).drop("__valid")
    valid = checked.filter("__valid").drop("__valid")

    reviews_dir = f"{store_dir}/reviews"
    target = upsert.next_version(spark, reviews_dir) if version is None else version
    upsert.append_new(invalid, f"{store_dir}/invalid_writes", "write_seq", version)
    seen = f"{store_dir}/place_writes"
    seen_seqs = upsert.read_stored(spark, seen, "write_seq BIGINT", before=target)
    fresh = valid.join(seen_seqs, "write_seq", "left_anti")

    def merged(name: str) -> DataFrame:
        if name == "places":
            return upsert.merge_once(spark, f"{store_dir}/places", upsert.PLACE_SCHEMA, target,
                                     lambda old: upsert.merge_places(old, upsert.place_totals(fresh)))
        if name == "users":
            columns = ("user_id", "name", "reviews", "write_seq")
            return upsert.merge_once(spark, f"{store_dir}/users", upsert.USER_SCHEMA, target,
                                     lambda old: upsert.merge_latest(old, upsert.user_rows(valid), "user_id",
                                                                     "write_seq", columns))
        return upsert.merge_once(spark, reviews_dir, upsert.REVIEW_SCHEMA, target,
                                 lambda old: upsert.merge_latest(old, upsert.review_rows(valid), "review_id",
                                                                 "write_seq", upsert.REVIEW_COLUMNS))

    out = {name: merged(name) for name in tables}
    if "places" in tables:
        upsert.merge_once(spark, seen, "write_seq BIGINT", target,
                          lambda old: old.unionByName(fresh.select("write_seq")))
    checked.unpersist()
    return out


def merged_collector_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored table after merging every collector write into an empty store."""
    store = new_run_dir(spark, "collector_store")
    return merge_review_writes(spark, scraped_reviews(spark, data_dir), store, tables=(name,))[name]


def upsert_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reviews table after merging every collector write: the last valid write per review."""
    return merged_collector_table(spark, data_dir, "reviews")


def upsert_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The users table after merging every collector write: the last valid write per user."""
    return merged_collector_table(spark, data_dir, "users")


def upsert_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """The places table after merging every collector write: sightings and mean rating."""
    return upsert.place_view(merged_collector_table(spark, data_dir, "places"))


def stepwise_place_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each place's review count and its mean rating, rounded after every valid write."""
    writes = scraped_reviews(spark, data_dir)
    return stepwise.stepwise_places(writes.filter(valid_write(writes)))


_VALID_WRITES = """
v AS (SELECT * FROM scraped_reviews WHERE coalesce(review_id <> '', false) AND coalesce(place_id <> '', false)
      AND text IS NOT NULL AND rating BETWEEN 1 AND 5)"""
UPSERT_REVIEWS_SQL = f"""
WITH {_VALID_WRITES},
l AS (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY write_seq DESC) AS rn FROM v)
SELECT review_id, write_seq, place_id, user_id, user_name, CAST(rating AS INTEGER) AS rating, text,
       coalesce(language, 'en') AS language, scraped_at FROM l WHERE rn = 1"""
UPSERT_USERS_SQL = f"""
WITH {_VALID_WRITES},
l AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY write_seq DESC) AS rn FROM v WHERE user_id IS NOT NULL)
SELECT user_id, user_name AS name, [review_id] AS reviews, write_seq FROM l WHERE rn = 1"""
UPSERT_PLACES_SQL = f"""
WITH {_VALID_WRITES}
SELECT place_id, arg_max(business_name, write_seq) AS name, count(*) AS num_reviews,
       {duck.round2('avg(rating)')} AS avg_rating FROM v GROUP BY place_id"""


STEPWISE_PLACE_RATING_SQL = f"""
WITH RECURSIVE {_VALID_WRITES},
o AS (SELECT place_id, rating, row_number() OVER (PARTITION BY place_id ORDER BY write_seq) AS i FROM v),
step AS (SELECT place_id, i, CAST(rating AS DOUBLE) AS mean FROM o WHERE i = 1
         UNION ALL
         SELECT o.place_id, o.i, {duck.round2('(mean * (o.i - 1) + o.rating) / o.i')} FROM step JOIN o
         ON o.place_id = step.place_id AND o.i = step.i + 1)
SELECT place_id, arg_max(business_name, write_seq) AS name, count(*) AS num_reviews,
       (SELECT arg_max(mean, i) FROM step WHERE step.place_id = v.place_id) AS avg_rating FROM v GROUP BY place_id"""


def business_reviews(spark: SparkSession, data_dir: str, pattern: str = "golden wok") -> DataFrame:
    """One business's stored reviews in the returned-review shape."""
    stored = merged_collector_table(spark, data_dir, "reviews")
    names = scraped_reviews(spark, data_dir).select("review_id", "write_seq", "business_name")
    df = stored.join(names, ["review_id", "write_seq"])
    df = df.filter(business_match(F.col("business_name"), pattern))
    return df.select(
        F.col("review_id").cast("string"), F.col("place_id").cast("string"), F.col("user_id").cast("string"),
        "user_name", "text", F.col("rating").cast("double").alias("rating"), "language",
        F.date_format("scraped_at", "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("timestamp"),
        F.lit(None).cast("string").alias("text_en"), F.lit(None).cast("bigint").alias("review_length"),
        F.lit(None).cast("double").alias("sentiment_polarity"), F.lit(None).cast("string").alias("dominant_topic"))


BUSINESS_REVIEWS_SQL = f"""
WITH {_VALID_WRITES},
l AS (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY write_seq DESC) AS rn FROM v)
SELECT review_id, place_id, user_id, user_name, text, CAST(rating AS DOUBLE) AS rating,
       coalesce(language, 'en') AS language, strftime(scraped_at, '%Y-%m-%d %H:%M:%S.%f') AS timestamp,
       NULL::VARCHAR AS text_en, NULL::BIGINT AS review_length, NULL::DOUBLE AS sentiment_polarity,
       NULL::VARCHAR AS dominant_topic
FROM l WHERE rn = 1 AND regexp_matches(business_name, 'golden wok', 'i')"""


# --- CSV data sets ------------------------------------------------------------------------


def replace_csv(df: DataFrame, table_dir: str) -> DataFrame:
    """Replace a stored CSV data set with ``df`` and return the stored rows.

    The new rows are written beside the old ones and count from then on, so a
    failed write leaves the earlier data set as it was.
    """
    path = upsert.snapshot_path(table_dir, upsert.next_version(df.sparkSession, table_dir))
    write_csv(df, path)
    return read_csv(df.sparkSession, upsert.latest_snapshot(df.sparkSession, table_dir), df.schema)


def csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The review export written as a headered CSV folder and read back with its own schema."""
    df = table(spark, data_dir, "raw_reviews")
    return replace_csv(df, f"{store_root(spark)}/reviews_csv")


BATCH_FILE_ROWS = 20_000  # a large batch is several files, so its append is several tasks


def csv_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each delivery batch appended in turn to a CSV data set, then the data set read back.

    Deliveries arrive one at a time, so each batch is its own append; the
    batch ids are the only values that reach the driver.  The export is first
    parted by batch, so an append reads its own batch and not the whole export.
    """
    df = table(spark, data_dir, "raw_reviews")
    run = new_run_dir(spark, "csv_append")
    path, parted = f"{run}/reviews_csv", f"{run}/batches"
    batches = [r.batch_id for r in df.select("batch_id").distinct().filter("batch_id IS NOT NULL").orderBy("batch_id").collect()]
    (df.withColumn("batch", F.col("batch_id")).repartitionByRange("batch_id", "ingest_seq")
     .write.partitionBy("batch").option("maxRecordsPerFile", BATCH_FILE_ROWS).parquet(parted))
    for batch in batches:
        append_csv(spark.read.schema(df.schema).parquet(f"{parted}/batch={batch}"), path, df.columns)
    return read_csv(spark, path, df.schema)


CSV_ROUNDTRIP_SQL = "SELECT * FROM raw_reviews"
CSV_APPEND_SQL = "SELECT * FROM raw_reviews"


# --- review export ingestion ---------------------------------------------------------------

STORED_REVIEW_COLUMNS = ("ingest_seq", "review_id", "place_id", "user_id", "user_name", "business_name", "rating",
                         "text", "language", "source", "timestamp")
STORED_REVIEW_SCHEMA = ("ingest_seq BIGINT, review_id STRING, place_id STRING, user_id STRING, user_name STRING, "
                        "business_name STRING, rating INT, text STRING, language STRING, source STRING, "
                        "timestamp TIMESTAMP_NTZ")
EXPORT_USER_SCHEMA = "user_id STRING, name STRING, reviews ARRAY<STRING>, ingest_seq BIGINT"


def prepare_export(raw: DataFrame, model: LanguageModel) -> DataFrame:
    """Keyed, language-tagged export rows with ``text_clean``, ``errors`` and ``valid``; raw columns stay as they are."""
    df = with_keys(raw).withColumn("text_clean", tx.clean_text("text"))
    df = df.withColumn("rating_whole", truncated_rating("rating"))
    df = df.withColumn("errors", F.array_compact(F.array(
        F.when(tx.is_blank("business_name"), F.lit("missing_place")),
        F.when(F.col("rating_whole").isNull(), F.lit("bad_rating")))))
    df = df.withColumn("valid", F.size("errors") == 0)
    return model.detect(df, F.col("text_clean"))


def ingest_export_batch(spark: SparkSession, batch: DataFrame, model: LanguageModel, store_dir: str,
                        version: int | None = None) -> None:
    """Ingest one batch of the review export into the stored tables under ``store_dir``.

    Valid rows become stored reviews (merged by review id, so a rerun changes
    nothing), one user each, and sightings of their place; rejects go to a
    rejects table as they arrived, once each, with their key and reasons.
    Places only count reviews new to the store.
    With ``version`` (a stream's batch number plus one) every table is written
    as that version at most once, so a batch replayed after a failure is
    neither lost nor applied twice.
    """
    from pyspark import StorageLevel
    prepared = prepare_export(batch, model).persist(StorageLevel.MEMORY_AND_DISK)
    rejects = prepared.filter(~F.col("valid")).select("review_id", *batch.columns, "errors")
    upsert.append_new(rejects, f"{store_dir}/rejects", "review_id", version)
    valid = prepared.filter("valid").select(
        "ingest_seq", "review_id", "place_id", "user_id", F.col("author_name").alias("user_name"), "business_name",
        F.col("rating_whole").alias("rating"), F.col("text_clean").alias("text"), "language", "source", F.col("received_at").alias("timestamp"))

    reviews_dir = f"{store_dir}/reviews"
    target = upsert.next_version(spark, reviews_dir) if version is None else version
    stored = upsert.read_stored(spark, reviews_dir, STORED_REVIEW_SCHEMA, before=target)
    fresh = valid.join(stored.select("review_id"), "review_id", "left_anti")

    user_batch = valid.select("user_id", F.col("user_name").alias("name"), F.array("review_id").alias("reviews"),
                              "ingest_seq")
    totals = upsert.place_totals(fresh.withColumnRenamed("ingest_seq", "write_seq"))
    upsert.merge_once(spark, f"{store_dir}/places", upsert.PLACE_SCHEMA, target,
                      lambda old: upsert.merge_places(old, totals))
    upsert.merge_once(spark, f"{store_dir}/users", EXPORT_USER_SCHEMA, target,
                      lambda old: upsert.merge_latest(old, user_batch, "user_id", "ingest_seq",
                                                      ("user_id", "name", "reviews", "ingest_seq")))
    upsert.merge_once(spark, reviews_dir, STORED_REVIEW_SCHEMA, target,
                      lambda old: upsert.merge_latest(old, valid, "review_id", "ingest_seq", STORED_REVIEW_COLUMNS))
    prepared.unpersist()


def stored_reviews(spark: SparkSession, store_dir: str) -> DataFrame:
    return upsert.read_stored(spark, f"{store_dir}/reviews", STORED_REVIEW_SCHEMA)


def ingest_csv_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the review export into fresh stored tables and return the stored reviews."""
    from revsift.plans.language import language_model
    store = new_run_dir(spark, "review_store")
    ingest_export_batch(spark, raw_reviews(spark, data_dir), language_model(spark, data_dir), store)
    return stored_reviews(spark, store).select(*STORED_REVIEW_COLUMNS)


def missing_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each moderation request, how many stored reviews match its pattern and whether none does.

    Reviews are first counted per distinct business name (a partial
    aggregate), so the pattern test runs once per (request, name) pair and
    never per review; plain-text patterns reach only the names that share
    their rarest three-character piece.  Patterns that are NULL or not valid
    expressions match nothing.
    """
    from revsift.operators.patterns import pattern_matches, valid_pattern
    names = (raw_reviews(spark, data_dir).filter(F.col("business_name").isNotNull())
             .groupBy("business_name").agg(F.count(F.lit(1)).alias("n")))
    requests = table(spark, data_dir, "review_requests").select("request_id", "business_name")
    usable = requests.filter(valid_pattern(F.col("business_name")))
    pairs = pattern_matches(usable, "request_id", "business_name", names, "business_name",
                            lambda name, pattern: business_match(name, pattern))
    counted = pairs.join(names, "business_name").groupBy("request_id").agg(F.sum("n").alias("__n"))
    out = requests.join(counted, "request_id", "left")
    matched = F.coalesce(F.col("__n"), F.lit(0)).cast("bigint")
    return out.select("request_id", "business_name", matched.alias("matched_reviews"),
                      (matched == 0).alias("missing"))
