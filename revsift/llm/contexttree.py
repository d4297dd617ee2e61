"""Score texts with context trees: how well the training documents predict each byte.

A byte is eight binary choices.  Every choice is predicted from the bytes before
it, by Krichevsky-Trofimov estimates for contexts of every length up to
``depth``.  Context-tree weighting mixes them: each context weighs its own
estimate against what its longer contexts made of the same data.

Those weights depend on counts alone, so the model is a table.  One grouping for
each context length leads from the longest contexts to the empty one, and one
join for each leads back.  The table grows with the corpus and is never gathered
in one place: documents are dealt out in chunks of some megabytes, each chunk
reports the distinct strings of ``depth + 1`` bytes in it, and gets back the
probabilities of just those.

Texts are taken with A to Z in lower case, and their end is predicted too.  NULL
is the empty text, a NULL ``doc_id`` counts as an empty id.  Repeated rows count,
and are scored, each by itself.  An empty table gives no rows; without training
documents every choice is even.  Other columns of the input don't matter.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revsift.llm import textarrays as ta
from revsift.llm.keyindex import KeyCounter, KeyIndex
from revsift.llm.staging import staged
from revsift.sources.tables import read_table

EDGE = 0xFF  # stands before and after each text; no UTF-8 text holds it
SLICE_BYTES = 1 << 18
END_TOKEN = -1  # keys of words are never negative
CONTEXTS, WORDS, DOCUMENTS = 0, 1, 2  # kinds of rows that a chunk gets, in this order
LN_2 = math.log(2)


@dataclass(frozen=True)
class TreeRules:
    """Length of the longest context, and which documents are held out from training."""

    depth: int = 4  # at most 6, for keys of 64 bits
    folds: int = 7
    held_out_fold: int = 2
    chunk_bytes: int = 32 << 20


def byte_strings(data: np.ndarray, bounds: np.ndarray, depth: int) -> np.ndarray:
    """For each byte of each text and for its end: the ``depth`` bytes before it and itself, as one number."""
    ends = bounds[1:] + np.arange(len(bounds) - 1)
    of_text = np.ones(len(data) + len(ends), bool)
    of_text[ends] = False
    joined = np.full(7 + len(of_text), EDGE, np.uint8)
    joined[7:][of_text] = data
    last_eight = np.ndarray(len(of_text), ">u8", joined, strides=(1,))  # overlapping: a number for every byte
    strings = last_eight.astype(np.int64) & ((1 << 8 * (depth + 1)) - 1)
    starts = np.concatenate(([0], ends[:-1] + 1))
    for k in range(depth):  # nothing but edges before the start of a text
        at = starts[starts + k <= ends] + k
        strings[at] |= ((1 << 8 * (depth - k)) - 1) << 8 * (k + 1)
    return strings


def word_keys(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of 63 bits for each word, and the index of each text's first word."""
    starts, ends = ta.runs(~ta.SPACE[data], bounds)
    return (ta.SpanHasher(data)(starts, ends) >> np.uint64(1)).view(np.int64), np.searchsorted(starts, bounds)


def count_strings(chunks: DataFrame, rules: TreeRules) -> DataFrame:
    """``(chunk, kind, key, n)``: all byte strings and words of each chunk, with their number in training documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {CONTEXTS: KeyCounter(), WORDS: KeyCounter()}
        chunk, n_training = None, 0
        for batch in batches:
            chunk = batch.column("chunk")[0].as_py() if chunk is None and batch.num_rows else chunk
            trains = ~batch.column("held_out").to_numpy(zero_copy_only=False)
            n_training += int(trains.sum())
            for at, data, bounds in ta.slices(batch.column("text"), SLICE_BYTES):
                data, own = ta.LOWER[data], trains[at:at + len(bounds) - 1]
                words, first = word_keys(data, bounds)
                found[CONTEXTS].add(byte_strings(data, bounds, rules.depth), np.repeat(own, np.diff(bounds) + 1))
                found[WORDS].add(words, np.repeat(own, np.diff(first)))
        if chunk is None:
            return
        for kind, counter in found.items():
            keys, counts = counter.totals()
            if kind == WORDS:
                keys, counts = np.append(keys, END_TOKEN), np.append(counts, n_training)
            yield pa.RecordBatch.from_pydict({"chunk": pa.array([chunk] * len(keys), pa.int32()),
                                              "kind": pa.array([kind] * len(keys), pa.int32()), "key": keys, "n": counts})

    return chunks.mapInArrow(count, "chunk int, kind int, key bigint, n bigint")


def _log_gamma(x: Column) -> Column:
    """Stirling's series seven steps further on, where it is exact to about 1e-11."""
    y, product = x + 7, x
    for k in range(1, 7):
        product = product * (x + k)
    series = 1 / (12 * y) - 1 / (360 * y * y * y) + 1 / (1260 * y * y * y * y * y)
    return (y - 0.5) * F.log(y) - y + 0.5 * math.log(2 * math.pi) + series - F.log(product)


def _log_estimate(zeros: Column, ones: Column) -> Column:
    """Log of the Krichevsky-Trofimov probability of so many zeros and ones, in any order."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - math.log(math.pi) - _log_gamma(zeros + ones + 1.0)


def _choices(strings: DataFrame) -> DataFrame:
    """Eight rows for each byte string: its context, the higher bits of its last byte, and the next bit."""
    last = F.col("key").bitwiseAND(F.lit(0xFF))
    steps = [F.struct(F.lit(1 << k).bitwiseOR(F.shiftright(last, 8 - k).cast("int")).alias("node"),
                      F.shiftright(last, 7 - k).bitwiseAND(F.lit(1)).alias("bit")) for k in range(8)]
    return strings.select("*", F.shiftright("key", 8).alias("context"), F.explode(F.array(*steps)).alias("choice")).select(
        *strings.columns, "context", "choice.*")


def _shortened(context: str, length: int) -> Column:
    """The last ``length`` bytes of a context."""
    return F.col(context).bitwiseAND(F.lit((1 << 8 * length) - 1))


def log_probabilities(strings: DataFrame, depth: int) -> DataFrame:
    """``(key, log10)``: the model's probability of each byte string's last byte after the others.

    ``strings (key, n)`` says how often each stands in the training documents;
    those that are to be predicted only have ``n = 0`` and change nothing.
    """
    level = _choices(strings).groupBy("context", "node").agg(
        F.sum(F.col("n") * (1 - F.col("bit"))).cast("double").alias("zeros"),
        F.sum(F.col("n") * F.col("bit")).cast("double").alias("ones"))
    levels = []
    for length in range(depth, -1, -1):
        own = _log_estimate(F.col("zeros"), F.col("ones"))
        level = level.withColumn("own", own)
        if length == depth:
            level = level.withColumn("weighted", F.col("own"))
        else:
            larger, gap = F.greatest("own", "longer"), F.abs(F.col("own") - F.col("longer"))
            level = level.withColumn("weighted", larger + F.log1p(F.exp(-gap)) - LN_2)
        level = staged(level, f"contexts-{length}")
        levels.append(level)
        if length:
            level = level.groupBy(_shortened("context", length - 1).alias("context"), "node").agg(
                F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"), F.sum("weighted").alias("longer"))

    # Down again: what the contexts so far say, and how much weight is left for longer ones.
    mixed = None
    for length, level in zip(range(depth + 1), reversed(levels)):
        stops = F.lit(1.0) if length == depth else F.exp(F.col("own") - LN_2 - F.col("weighted"))
        level = level.select("context", "node", stops.alias("stops"),
                             ((F.col("ones") + 0.5) / (F.col("zeros") + F.col("ones") + 1)).alias("one"))
        if mixed is None:
            mixed = level.select("context", "node", (F.col("stops") * F.col("one")).alias("so_far"),
                                 (1 - F.col("stops")).alias("left"))
            continue
        shorter = mixed.select(F.col("context").alias("shorter"), "node", "so_far", "left")
        level = level.withColumn("shorter", _shortened("context", length - 1))
        mixed = level.join(shorter, ["shorter", "node"]).select(
            "context", "node", (F.col("so_far") + F.col("left") * F.col("stops") * F.col("one")).alias("so_far"),
            (F.col("left") * (1 - F.col("stops"))).alias("left"))
    chance = F.when(F.col("bit") == 1, F.col("so_far")).otherwise(1 - F.col("so_far"))
    return _choices(strings.select("key")).join(mixed, ["context", "node"]).groupBy("key").agg(
        F.sum(F.log10(chance)).alias("log10"))


SCORES = ("doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, base_score double, score double, "
          "bits_per_byte double")


def _score_chunks(dealt: DataFrame, rules: TreeRules, smoothing: float) -> DataFrame:
    """Scores of the documents of each chunk, whose rows follow those of its byte strings and words."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[int, list[np.ndarray]] = {CONTEXTS: [], WORDS: []}
        tables: dict[int, tuple[KeyIndex, np.ndarray]] = {}
        for batch in batches:
            kinds = batch.column("kind").to_numpy()
            for kind, part in parts.items():
                a, b = np.searchsorted(kinds, [kind, kind + 1])
                if a < b:
                    part.append(np.array([batch.column("key").slice(a, b - a).to_numpy(),
                                          batch.column("value").slice(a, b - a).to_numpy().view(np.int64)]))
            batch = batch.slice(int(np.searchsorted(kinds, DOCUMENTS)))
            if not batch.num_rows:
                continue
            if not tables:
                for kind, part in parts.items():
                    keys, values = np.concatenate(part, axis=1)
                    tables[kind] = KeyIndex(keys), values.view(float)
            (strings, chances), (words, counts) = tables[CONTEXTS], tables[WORDS]
            for at, data, bounds in ta.slices(batch.column("text"), SLICE_BYTES):
                data, rows = ta.LOWER[data], len(bounds) - 1
                keys, first = word_keys(data, bounds)
                # The end of each text is its last token, and the smallest key.
                seen = np.insert(counts[words.find(keys)[0]], first[1:], counts[0])
                token = first[:-1] + np.arange(rows)
                found = chances[strings.find(byte_strings(data, bounds, rules.depth))[0]]
                score = np.add.reduceat(found, bounds[:-1] + np.arange(rows))
                n_bytes = np.diff(bounds) + 1
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, rows), batch.column("held_out").slice(at, rows),
                     pa.array(np.diff(first) + 1), pa.array(np.add.reduceat((seen > 0).astype(np.int64), token)),
                     pa.array(np.add.reduceat(np.log10((seen + 1) / smoothing), token)), pa.array(score),
                     pa.array(-score * math.log2(10) / n_bytes)],
                    names=[x.split()[0] for x in SCORES.split(", ")])

    return dealt.mapInArrow(score, SCORES)


def score_documents(docs: DataFrame, rules: TreeRules = TreeRules()) -> DataFrame:
    """Every document's log10 probability by context trees and by single words, and its code length per byte.

    Documents whose id hashes to ``held_out_fold`` are scored but not learnt from.
    """
    fold = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % rules.folds
    size = docs.agg(F.sum(F.octet_length("text").cast("bigint"))).first()[0] or 0
    n_chunks = 1 + size // rules.chunk_bytes
    chunk = F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_chunks)).cast("int")
    chunks = docs.select(chunk.alias("chunk"), F.col("doc_id").cast("bigint"),
                         (fold == rules.held_out_fold).alias("held_out"), "text")
    seen = staged(count_strings(chunks.repartitionById(n_chunks, F.col("chunk")), rules), "strings")

    totals = staged(seen.groupBy("kind", "key").agg(F.sum("n").alias("n")), "string-totals")
    words = totals.where(F.col("kind") == WORDS)
    n_tokens, n_distinct = words.where("n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    chances = log_probabilities(totals.where(F.col("kind") == CONTEXTS).select("key", "n"), rules.depth)
    values = words.select("kind", "key", F.col("n").cast("double").alias("value")).unionByName(
        chances.select(F.lit(CONTEXTS).alias("kind"), "key", F.col("log10").alias("value")))
    needed = seen.select("chunk", "kind", "key").join(values, ["kind", "key"])
    dealt = needed.unionByName(chunks.withColumn("kind", F.lit(DOCUMENTS)), allowMissingColumns=True)
    sorted_chunks = dealt.repartitionById(n_chunks, F.col("chunk")).sortWithinPartitions("kind", "key")
    return _score_chunks(sorted_chunks, rules, float(n_tokens + n_distinct + 1)).withColumn(
        "train_tokens", F.lit(n_tokens).cast("bigint"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is, given the documents that are not held out."""
    return score_documents(read_table(spark, data_dir, "documents")).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")
