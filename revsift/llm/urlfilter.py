"""Pages judged by the rules and listed addresses that their URLs fall under.

A listed address is a host with the start of a path.  It covers the host, all its
subdomains and every path that starts so.  For each URL, the few addresses that
could cover it are looked up in a blocked Bloom filter.  The possible hits go to
an exact hash join with the list, which removes the false ones.  The filter has a
fixed largest size: a longer list lets more false hits through to the join, but
never changes a result.

URLs that are NULL or have no ``://`` have an empty host and path, which nothing
covers, and as list entries cover nothing.  Repeated pages each get their verdict,
repeated entries count once, and an empty list leaves all to the rules.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Rules by hand: verdict, host and start of the path.  They go before the list.
RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


@dataclass(frozen=True)
class FilterSize:
    """Size of the Bloom filter: blocks of 256 bits, so a look-up touches one cache line."""

    bits_per_key: int = 16
    max_blocks: int = 1 << 18  # 8 MB

    def blocks(self, n_keys: int) -> int:
        return min(self.max_blocks, n_keys * self.bits_per_key // 256 + 1)


def address(url: Column) -> tuple[Column, Column]:
    """Lower-case host, and path, of a URL."""
    def part(group: int) -> Column:
        return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))

    return F.translate(part(1), UPPER, LOWER), part(2)


def canonical_address(url: Column) -> tuple[Column, Column]:
    """One spelling for all of the same host and path.

    The host loses its user name, port and final dot, the path its percent
    escapes, where they are valid, and repeated slashes.
    """
    host, path = address(url)
    decoded = F.try_url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    return F.regexp_replace(host, r"^.*@|\.?(:\d*)?$", ""), F.regexp_replace(F.coalesce(decoded, path), "/{2,}", "/")


def _bits(key_hash: Column) -> Column:
    """The eight bits of a key inside its block, one in each of eight words of 32 bits."""
    return F.array(*[F.shiftright(key_hash, 5 * i).bitwiseAND(31) for i in range(8)])


def bloom_filter(keys: DataFrame, size: FilterSize = FilterSize()) -> np.ndarray:
    """Blocked Bloom filter of the column ``key``: blocks by eight words of 32 bits."""
    n_blocks = size.blocks(keys.count())
    key_hash = F.xxhash64("key")
    words = keys.select(F.pmod(F.xxhash64("key", F.lit(1)), F.lit(n_blocks)).alias("block"),
                        F.posexplode(_bits(key_hash)).alias("word", "bit"))
    filled = words.groupBy("block", "word").agg(F.bit_or(F.expr("shiftleft(1L, cast(bit AS int))")).alias("bits"))
    packed = np.zeros((n_blocks, 8), np.uint32)
    found = filled.toPandas()  # at most eight rows a block
    packed[found["block"], found["word"]] = found["bits"]
    return packed


def may_be_listed(key: Column, bloom: np.ndarray) -> Column:
    """Whether the filter holds the key: always true for a listed key, seldom for another."""
    @F.pandas_udf("boolean")
    def test(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        shifts = np.arange(8, dtype=np.int64)
        for key_hash, block in batches:
            bits = (key_hash.to_numpy()[:, None] >> 5 * shifts & 31).astype(np.uint32)
            yield pd.Series((bloom[block.to_numpy()] >> bits & 1).all(axis=1))

    return test(F.xxhash64(key), F.pmod(F.xxhash64(key, F.lit(1)), F.lit(len(bloom))))


def covering_addresses(urls: DataFrame, listed: DataFrame, size: FilterSize = FilterSize()) -> DataFrame:
    """``(host, path, key, ...)``: every row of ``listed`` that covers a row of ``urls``.

    ``urls`` has distinct ``(host, path)``; ``listed`` has ``host``, ``path`` and columns of its own.
    """
    listed = listed.withColumn("key", F.concat("host", "path")).drop("host", "path")
    shape = F.struct(F.size(F.split(F.substring_index("key", "/", 1), r"\.")).alias("labels"),
                     (F.length("key") - F.length(F.substring_index("key", "/", 1))).alias("start"))
    shapes = [r["shape"] for r in listed.select(shape.alias("shape")).distinct().collect()]
    labels = F.split("host", r"\.")
    keys = [F.when((F.size(labels) >= s["labels"]) & (F.length("path") >= s["start"]),
                   F.concat(F.substring_index("host", ".", -s["labels"]), F.substring("path", 1, s["start"])))
            for s in shapes]
    possible = urls.select("host", "path", F.explode(F.array_compact(F.array(F.lit(None).cast("string"), *keys))).alias("key"))
    possible = possible.where(may_be_listed(F.col("key"), bloom_filter(listed.select("key"), size)))
    return possible.join(listed.hint("shuffle_hash"), "key")


def judge_urls(pages: DataFrame, listed: DataFrame, rules: list[tuple[str, str, str]] = RULES) -> DataFrame:
    """``pages`` as ``(page_id, host, path, rule, verdict)``.

    The longest rule decides.  Pages that no rule covers are blocked if an entry of
    ``listed (url)`` covers them, however both are spelt.
    """
    host, path = address(pages["url"])
    site, place = canonical_address(pages["url"])
    placed = pages.select("page_id", host.alias("host"), path.alias("path"), site.alias("site"), place.alias("place"))

    ruled = pages.sparkSession.createDataFrame(rules, "verdict string, host string, path string")
    by_rule = covering_addresses(placed.where("host <> ''").select("host", "path").distinct(), ruled).groupBy("host", "path").agg(
        F.max_by(F.struct("key", "verdict"), F.length("key")).alias("best"))

    site, place = canonical_address(listed["url"])
    entries = listed.select(site.alias("host"), F.when(place == "/", "").otherwise(place).alias("path")).where(
        "host <> ''").distinct()
    asked = placed.where("site <> ''").select(F.col("site").alias("host"), F.col("place").alias("path")).distinct()
    by_list = covering_addresses(asked, entries).select(
        F.col("host").alias("site"), F.col("path").alias("place"), F.lit("block").alias("listed")).distinct()

    return placed.join(by_rule, ["host", "path"], "left").join(by_list, ["site", "place"], "left").select(
        "page_id", "host", "path", F.col("best.key").alias("rule"),
        F.coalesce("best.verdict", "listed", F.lit("allow")).alias("verdict"))
