"""Keyed merges of review writes into the stored review, user and place tables.

Tables are Parquet snapshots: a merge reads the current snapshot and writes a
new one beside it, never the path being read, so a failed merge leaves the
last snapshot intact and a rerun starts from it.  Per-key latest values use
``max_by`` aggregates, which combine partially before the shuffle, so a key
written very often never gathers its rows in one task.  The stored rows that
a batch does not touch are found with a join against the batch's keys, which
adaptive execution broadcasts when the batch is small.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revsift.functions.numbers import round2
from revsift.session import path_exists

SNAPSHOT_PREFIX = "snapshot-"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def snapshot_version(path: str) -> int:
    """The version number in a snapshot folder's name."""
    return int(path.rstrip("/").rsplit("/", 1)[-1][len(SNAPSHOT_PREFIX):].split("-")[0])


def latest_snapshot(spark: SparkSession, table_dir: str, before: int | None = None) -> str | None:
    """The newest complete snapshot folder of a stored table, or None.

    With ``before``, only snapshots of a smaller version count, which is the
    state a merge of version ``before`` starts from.
    """
    if not path_exists(spark, table_dir):
        return None
    fs, hpath = _fs(spark, table_dir)
    names = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if name.startswith(SNAPSHOT_PREFIX) and fs.exists(status.getPath().suffix("/_SUCCESS")):
            if before is None or snapshot_version(name) < before:
                names.append(name)
    return f"{table_dir}/{max(names)}" if names else None


def has_version(spark: SparkSession, table_dir: str, version: int) -> bool:
    """Whether a complete snapshot of exactly ``version`` exists (a merge already applied)."""
    snap = latest_snapshot(spark, table_dir, before=version + 1)
    return snap is not None and snapshot_version(snap) == version


def read_stored(spark: SparkSession, table_dir: str, schema: str, before: int | None = None) -> DataFrame:
    """The current rows of a stored table; an empty table of ``schema`` before the first merge."""
    snap = latest_snapshot(spark, table_dir, before)
    if snap is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(snap)


def snapshot_path(table_dir: str, version: int) -> str:
    """A fresh folder for snapshot ``version``; newer versions sort later."""
    return f"{table_dir}/{SNAPSHOT_PREFIX}{version:020d}-{uuid.uuid4().hex[:8]}"


def write_snapshot(df: DataFrame, table_dir: str, version: int) -> DataFrame:
    """Write ``df`` as snapshot ``version`` and return it read back."""
    path = snapshot_path(table_dir, version)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def next_version(spark: SparkSession, table_dir: str) -> int:
    snap = latest_snapshot(spark, table_dir)
    if snap is None:
        return 1
    return snapshot_version(snap) + 1


def merge_once(spark: SparkSession, table_dir: str, schema: str, version: int | None, merge) -> DataFrame:
    """Apply ``merge`` (stored rows to new rows) as snapshot ``version`` unless that version exists.

    ``version=None`` takes the next free version.  A given version starts
    from the newest snapshot below it, so a batch applied again after a
    failure sees the same stored rows and leaves the same result.
    """
    if version is None:
        version = next_version(spark, table_dir)
    elif has_version(spark, table_dir, version):
        return read_stored(spark, table_dir, schema, before=version + 1)
    return write_snapshot(merge(read_stored(spark, table_dir, schema, before=version)), table_dir, version)


REVIEW_COLUMNS = ("review_id", "write_seq", "place_id", "user_id", "user_name", "rating", "text", "language",
                  "scraped_at")
REVIEW_SCHEMA = ("review_id STRING, write_seq BIGINT, place_id STRING, user_id STRING, user_name STRING, "
                 "rating INT, text STRING, language STRING, scraped_at TIMESTAMP_NTZ")
USER_SCHEMA = "user_id STRING, name STRING, reviews ARRAY<STRING>, write_seq BIGINT"
PLACE_SCHEMA = "place_id STRING, name STRING, num_reviews BIGINT, rating_sum DOUBLE, last_seq BIGINT"


BATCH_PREFIX = "batch-"


def _complete_batches(spark: SparkSession, table_dir: str) -> dict[int, str]:
    """Complete batch folders of an append-only table, one per batch version."""
    if not path_exists(spark, table_dir):
        return {}
    fs, hpath = _fs(spark, table_dir)
    found: dict[int, str] = {}
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if name.startswith(BATCH_PREFIX) and fs.exists(status.getPath().suffix("/_SUCCESS")):
            version = int(name[len(BATCH_PREFIX):].split("-")[0])
            found[version] = max(found.get(version, name), name)
    return {v: f"{table_dir}/{n}" for v, n in found.items()}


def _write_parquet(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").parquet(path)


def append_once(df: DataFrame, table_dir: str, version: int,
                write: Callable[[DataFrame, str], None] = _write_parquet) -> bool:
    """Append ``df`` to an append-only table as batch ``version``, unless that batch is already there.

    Says whether ``df`` was read and written.
    """
    spark = df.sparkSession
    if version in _complete_batches(spark, table_dir):
        return False
    write(df, f"{table_dir}/{BATCH_PREFIX}{version:020d}-{uuid.uuid4().hex[:8]}")
    return True


def appended_paths(spark: SparkSession, table_dir: str) -> list[str]:
    """The folders of an append-only table's complete batches, oldest first."""
    return sorted(_complete_batches(spark, table_dir).values())


def append_new(df: DataFrame, table_dir: str, key: str, version: int | None = None) -> None:
    """Append the rows of ``df`` whose ``key`` no earlier batch holds, so the same input is stored once.

    ``version=None`` takes the next free batch number.
    """
    spark = df.sparkSession
    batches = _complete_batches(spark, table_dir)
    if version is None:
        version = max(batches, default=0) + 1
    earlier = [path for v, path in batches.items() if v < version]
    if earlier:
        df = df.join(spark.read.parquet(*earlier).select(key).distinct(), key, "left_anti").select(*df.columns)
    append_once(df, table_dir, version)


def read_appended(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    """Every complete batch of an append-only table, each batch once."""
    paths = appended_paths(spark, table_dir)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def latest_per_key(df: DataFrame, key: str, order: str, columns) -> DataFrame:
    """For each ``key``, the row with the greatest ``order`` (its columns, NULLs included)."""
    record = F.struct(*[F.col(c) for c in columns if c != key])
    return (df.groupBy(key).agg(F.max_by(record, F.col(order)).alias("__r"))
            .select(key, "__r.*").select(*columns))


def merge_latest(stored: DataFrame, batch: DataFrame, key: str, order: str, columns) -> DataFrame:
    """Stored rows that the batch does not replace, plus the batch's latest rows that no stored one outdates.

    ``stored`` holds a key once, so each side needs only the other's keys and their order.
    """
    newest = latest_per_key(batch, key, order, columns)
    s, b = stored.select(*columns).alias("s"), newest.alias("b")
    same = F.col(f"s.{key}") == F.col(f"b.{key}")
    kept = s.join(newest.select(key, order).alias("b"), same & (F.col(f"b.{order}") >= F.col(f"s.{order}")), "left_anti")
    added = b.join(stored.select(key, order).alias("s"), same & (F.col(f"s.{order}") > F.col(f"b.{order}")), "left_anti")
    return kept.unionByName(added)


def review_rows(writes: DataFrame) -> DataFrame:
    """Stored-review fields of collector writes; a missing language is ``en``."""
    return writes.select(
        "review_id", "write_seq", "place_id", "user_id", "user_name", F.col("rating").cast("int").alias("rating"),
        "text", F.coalesce(F.col("language"), F.lit("en")).alias("language"), "scraped_at")


def user_rows(writes: DataFrame) -> DataFrame:
    """One user per write: its name and a one-element review list."""
    return writes.filter(F.col("user_id").isNotNull()).select(
        "user_id", F.col("user_name").alias("name"), F.array("review_id").alias("reviews"), "write_seq")


def place_totals(writes: DataFrame, name_col: str = "business_name") -> DataFrame:
    """Per place: sightings, rating sum and the name of the latest sighting."""
    return writes.groupBy("place_id").agg(
        F.max_by(F.col(name_col), F.col("write_seq")).alias("name"),
        F.count(F.lit(1)).alias("num_reviews"),
        F.sum(F.col("rating").cast("double")).alias("rating_sum"),
        F.max("write_seq").alias("last_seq"))


def merge_places(stored: DataFrame, totals: DataFrame) -> DataFrame:
    """Add a batch's sightings to stored places; the name follows the latest sighting."""
    s, b = stored.alias("s"), totals.alias("b")
    joined = s.join(b, F.col("s.place_id") == F.col("b.place_id"), "full_outer")
    later = F.coalesce(F.col("b.last_seq"), F.lit(-1)) >= F.coalesce(F.col("s.last_seq"), F.lit(-1))
    return joined.select(
        F.coalesce("s.place_id", "b.place_id").alias("place_id"),
        F.when(F.col("b.place_id").isNotNull() & later, F.col("b.name")).otherwise(F.col("s.name")).alias("name"),
        (F.coalesce("s.num_reviews", F.lit(0)) + F.coalesce("b.num_reviews", F.lit(0))).alias("num_reviews"),
        (F.coalesce("s.rating_sum", F.lit(0.0)) + F.coalesce("b.rating_sum", F.lit(0.0))).alias("rating_sum"),
        F.greatest("s.last_seq", "b.last_seq").alias("last_seq"))


def place_view(places: DataFrame) -> DataFrame:
    """Stored places with the mean rating rounded once to two places."""
    return places.select("place_id", "name", "num_reviews",
                         round2(F.col("rating_sum") / F.col("num_reviews")).alias("avg_rating"))
