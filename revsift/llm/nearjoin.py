"""Similarity join of documents on their word n-grams.

MinHash signatures are cut into bands.  Documents that agree on a band meet in
a bucket, where their full n-gram sets are compared.  The numbers of bands and
rows follow from the similarity sought and the share of pairs to be found.

Copies (equal words in equal order) are one text with a count, so they never
meet each other.  Large buckets are dealt out in blocks, and a pair is counted
only in the first band that both share.  Tasks give each text's number of links
and one link to its group, never the pairs.  Comparing different texts that are
all alike still takes time with the square of their number.

Words are runs of letters and digits, ASCII letters in either case.  Texts of
fewer words than an n-gram have one n-gram, all their words.  NULL texts and
texts without words are like nothing, not even each other.  Repeated rows count
as copies.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revsift.llm import textarrays as ta
from revsift.llm.components import connected_components
from revsift.llm.staging import staged
from revsift.sources.tables import read_table


@dataclass(frozen=True)
class NearRules:
    """What counts as alike, and how much of it has to be found."""

    similarity: float = 0.8
    recall: float = 0.999
    words: int = 5
    block_texts: int = 512
    block_bytes: int = 4 << 20

    def bands(self) -> tuple[int, int]:
        """Bands and rows: the fewest hashes that find ``recall`` of the pairs at ``similarity``.

        Pairs half as similar may meet by chance in at most a fifth of cases.
        """
        rows = 0
        while True:
            rows += 1
            bands = math.ceil(math.log(1 - self.recall) / math.log(1 - self.similarity ** rows))
            if 1 - (1 - (self.similarity / 2) ** rows) ** bands <= 0.2:
                return bands, rows


def shingles(data: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of each text's word n-grams, the bounds of each text among them, and a hash of all its words."""
    starts, ends = ta.runs(ta.LETTER_OR_DIGIT[data], bounds)
    words = ta.SpanHasher(data, lower=True)(starts, ends)
    first = np.searchsorted(starts, bounds)
    counts = np.diff(first)
    left = np.repeat(first[1:], counts) - np.arange(len(words))  # words from here to the end of the text
    padded = np.concatenate((words, np.zeros(size, np.uint64)))
    grams = np.zeros(len(words), np.uint64)
    for k in range(size):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + np.where(left > k, padded[k:k + len(words)], np.uint64(0))
    whole = (left >= size) | (left == np.repeat(np.minimum(counts, size), counts))
    found = np.zeros(len(words) + 1, np.int64)
    np.cumsum(whole, out=found[1:])
    return ta.mix(grams[whole]), found[first], ta.sequence_hashes(words, first)


def signatures(docs: DataFrame, rules: NearRules = NearRules()) -> DataFrame:
    """``(doc_id, version, node, n_bytes, bands)``: a hash of the words and the band hashes of every row."""
    n_bands, n_rows = rules.bands()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = ta.mix(np.arange(1, n_bands * n_rows + 1, dtype=np.uint64)) | np.uint64(1)
        for batch in batches:
            for at, data, bounds in ta.slices(batch.column("text")):
                grams, first, node = shingles(data, bounds, rules.words)
                filled = np.diff(first) > 0
                bands = np.zeros((filled.sum(), n_bands), np.uint64)
                for i, factor in enumerate(factors if len(grams) else ()):
                    smallest = np.minimum.reduceat(grams * factor, first[:-1][filled])
                    bands[:, i // n_rows] = ta.mix(bands[:, i // n_rows] ^ smallest)
                offsets = np.concatenate(([0], np.cumsum(filled * n_bands))).astype(np.int32)
                rows = batch.slice(at, len(filled))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), rows.column("version"), pa.array(node.view(np.int64)),
                     pa.array(np.diff(bounds)), pa.ListArray.from_arrays(offsets, pa.array(bands.ravel().view(np.int64)))],
                    names=["doc_id", "version", "node", "n_bytes", "bands"])

    return docs.select(F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("version"), "text").mapInArrow(
        sign, "doc_id bigint, version bigint, node bigint, n_bytes bigint, bands array<bigint>")


def _bucket_blocks(texts: DataFrame, rules: NearRules) -> DataFrame:
    """``(meeting, band, block, other, node)``: which texts are compared in which task.

    A text of ``block`` comes to a meeting with block ``other``, which may have no texts.
    Buckets with the same texts in several bands are kept for the first only.
    """
    members = texts.select("node", "n_bytes", F.posexplode("bands").alias("band", "key"))
    buckets = (members.groupBy("band", "key")
               .agg(F.count("*").alias("n"), F.sum("n_bytes").alias("n_bytes"),
                    F.bit_xor(F.xxhash64("node")).alias("who")).where("n > 1")
               .groupBy("n", "who").agg(F.min(F.struct("band", "key", "n_bytes")).alias("bucket"))
               .select("bucket.band", "bucket.key",
                       F.greatest(F.ceil(F.col("n") / rules.block_texts),
                                  F.ceil(F.col("bucket.n_bytes") / rules.block_bytes)).cast("int").alias("blocks")))
    met = members.join(buckets, ["band", "key"]).withColumn(
        "block", F.pmod(F.xxhash64("node", F.lit(1)), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return met.withColumn("other", other).select(
        F.xxhash64("band", "key", F.least("block", "other"), F.greatest("block", "other")).alias("meeting"),
        "band", "block", "other", "node")


def _grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each meeting, from batches sorted by meeting."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        meeting = batch.column("meeting").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(meeting)) + 1).tolist(), len(meeting)]
        for a, b in zip(cuts, cuts[1:]):
            if held and held[-1].column("meeting")[0].as_py() != meeting[a]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def _shared(sets: list[np.ndarray]) -> np.ndarray:
    """How many values every two sets share."""
    values, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    often = times[column] > 1
    row, column = row[often], (np.cumsum(times > 1) - 1)[column[often]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, (start, start + width))
        has = np.zeros((len(sets), width), np.float32)
        has[row[a:b], column[a:b] - start] = 1
        shared += has @ has.T
    return shared


def _compare(meeting: pa.Table, rules: NearRules) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """Linked texts of a meeting, their numbers of linked documents, and the smallest text of their group."""
    node = meeting.column("node").to_numpy()
    _, one = np.unique(node, return_index=True)  # a repeated row would meet itself
    meeting, node = meeting.take(one), node[one]
    band, block = int(meeting.column("band")[0].as_py()), meeting.column("block").to_numpy()
    bands = np.array(meeting.column("bands").to_pylist())
    wanted = bands[:, None, band] == bands[None, :, band]
    for k in range(band):
        wanted &= bands[:, None, k] != bands[None, :, k]
    if block[0] != meeting.column("other")[0].as_py():
        wanted &= block[:, None] != block[None, :]
    np.fill_diagonal(wanted, False)
    if not wanted.any():
        return None
    sets = [np.empty(0, np.uint64)] * len(node)
    for at, data, bounds in ta.slices(meeting.column("text").combine_chunks()):
        grams, first, _ = shingles(data, bounds, rules.words)
        for i, (a, b) in enumerate(zip(first, first[1:])):
            sets[at + i] = np.unique(grams[a:b])
    size, shared = np.array([len(s) for s in sets]), _shared(sets)
    linked = wanted & (shared >= rules.similarity * (size[:, None] + size[None, :] - shared) - 1e-6)
    some = linked.any(1)
    if not some.any():
        return None
    linked, node, copies = linked[some][:, some], node[some], meeting.column("copies").to_numpy()[some]
    group, before = np.arange(len(node)), None
    while before is None or (group != before).any():
        before = group
        group = np.minimum(group, np.where(linked, group[None, :], len(node)).min(1))
    return node, linked @ copies, node[group]


def linked_texts(docs: DataFrame, texts: DataFrame, rules: NearRules) -> DataFrame:
    """``(node, links, other)``: per text and meeting the documents it is linked to, and one text of its group."""
    meetings = staged(_bucket_blocks(texts, rules), "meetings")
    candidates = texts.join(meetings.select("node").distinct(), "node", "left_semi").select(
        "node", "copies", "bands", "first.doc_id", "first.version")
    contents = docs.select(F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("version"), "text")
    same_row = contents["doc_id"].eqNullSafe(candidates["doc_id"]) & (contents["version"] == candidates["version"])
    candidates = staged(contents.join(candidates, same_row).select("node", "copies", "bands", "text"), "candidates")
    dealt = (meetings.join(candidates, "node")
             .repartition("meeting").sortWithinPartitions("meeting"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for meeting in _grouped(batches):
            if found := _compare(meeting, rules):
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in found],
                                                 names=["node", "links", "other"])

    return dealt.mapInArrow(compare, "node bigint, links bigint, other bigint")


def near_groups(docs: DataFrame, rules: NearRules = NearRules()) -> DataFrame:
    """``(doc_id, version, class_id, n_links, first)`` for every row of ``docs``.

    ``class_id`` is the smallest ``doc_id`` of all documents that links join to
    this one, and ``n_links`` the number of other documents at least as similar
    as the rules ask.  ``first`` marks the one document that stands for its class.
    """
    signed = staged(signatures(docs, rules), "signatures")
    texts = staged(signed.where(F.size("bands") > 0).groupBy("node").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc_id", "version")).alias("first"),
        F.first("n_bytes").alias("n_bytes"), F.first("bands").alias("bands")), "texts")
    links = staged(linked_texts(docs, texts, rules), "text-links")
    components = connected_components(links.select(F.col("node").alias("a"), F.col("other").alias("b")))
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    members = (texts.select("node", "copies", "first").join(components, "node", "left").join(counts, "node", "left")
               .withColumn("component", F.coalesce("component", "node")))
    firsts = members.groupBy("component").agg(F.min("first").alias("class"))
    classes = members.join(firsts, "component").select(
        "node", "class", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    own = F.struct("doc_id", "version")
    return (signed.withColumn("node", F.when(F.size("bands") > 0, F.col("node"))).join(classes, "node", "left")
            .select("doc_id", "version", F.when(F.col("node").isNull(), F.col("doc_id"))
                    .otherwise(F.col("class.doc_id")).alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                    (F.col("node").isNull() | F.col("class").eqNullSafe(own)).alias("first")))


def one_of_each_group(docs: DataFrame, rules: NearRules = NearRules()) -> DataFrame:
    """``docs`` with one document left of each group of near copies, the one of the smallest id."""
    first = near_groups(docs, rules).where("first").select(
        F.col("doc_id").alias("__id"), F.col("version").alias("__version")).distinct()
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("document"),
                       F.col("doc_id").cast("bigint").alias("__own_id"), F.xxhash64("text").alias("__own_version"))
    same_row = F.col("__own_id").eqNullSafe(F.col("__id")) & (F.col("__own_version") == F.col("__version"))
    return (rows.join(first, same_row).dropDuplicates(["__own_id", "__own_version"]).select("document.*"))


def near_document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its class of near copies and its number of links."""
    return near_groups(read_table(spark, data_dir, "documents")).select("doc_id", "class_id", "n_links")
