"""Draw the documents of a corpus that are most like a target set.

Every text is a bag of features: its words, or runs of up to ``longest`` words,
each hashed by CRC-32 into one of ``buckets``.  A bucket that the target uses
more often than the corpus has a positive gain.  A document's weight is the mean
gain of its features, and documents are drawn without replacement with chances
that grow with their weight, by adding Gumbel noise from a hash of their id and
keeping the highest sums.

Hashing is cheapest for what is frequent.  Tasks hold the checksums of all
frequent words and the buckets of all frequent pairs (the head); other words are
hashed from their bytes, and longer runs by joining checksums (the tail).  Both
give the same buckets, so the totals are exact whatever the head holds.

NULL and empty texts have no features, weight 0, and are never drawn as they are
too short.  A NULL ``doc_id`` counts as an empty id and comes last among ties.
Repeated rows are drawn each by itself.  With an empty target or corpus, gains
follow from the counts that are left.  Other columns of the input don't matter.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revsift.llm import crc
from revsift.llm import textarrays as ta
from revsift.llm.staging import staged
from revsift.sources.tables import read_table

SPACE_CRC = np.uint32(0xE96CCF45)  # of one space


@dataclass(frozen=True)
class DrawRules:
    """Which features count, and how many documents are drawn."""

    longest: int = 2
    buckets: int = 10_000
    min_words: int = 20
    drawn_percent: int = 10
    seed: int = 2024
    head_share: float = 2e-5  # of all words or pairs: what is as frequent belongs to the head
    head_size: int = 50_000


@dataclass
class Head:
    """Frequent words with their checksums, and frequent pairs with their buckets, sorted by hash."""

    words: np.ndarray = field(default_factory=lambda: np.empty(0, np.uint64))
    states: np.ndarray = field(default_factory=lambda: np.empty(0, np.uint32))
    pairs: np.ndarray = field(default_factory=lambda: np.empty(0, np.uint64))
    pair_buckets: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))


def _known(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The value of each wanted key, and whether it is known at all."""
    if not len(keys):
        return np.zeros(len(wanted), values.dtype), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return values[at], keys[at] == wanted


class Features:
    """The features of a slice of texts: their buckets, and how many each text has."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, rules: DrawRules, head: Head):
        self.starts, self.ends = ta.runs(ta.LETTER_OR_DIGIT[data], bounds)
        self.first = np.searchsorted(self.starts, bounds)
        self.words = ta.SpanHasher(data, lower=True)(self.starts, self.ends)
        self._data, self._rules, self._head = ta.LOWER[data], rules, head
        self._lengths = self.ends - self.starts

    def checksums(self, words: np.ndarray) -> np.ndarray:
        """CRC-32 of the given words of the slice: looked up for the head, computed for the tail."""
        states, known = _known(self._head.words, self._head.states, self.words[words])
        tail = words[~known]
        states[~known] = crc.crc32(self._data, self.starts[tail], self.ends[tail])
        return states

    def joined(self, run: np.ndarray, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """CRC-32 of runs that go on with a space and a word; ``at`` is the index of that word."""
        return crc.join(run, crc.join(SPACE_CRC, word, self._lengths[at]), self._lengths[at] + 1)

    def runs(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """``(size, index of first words, buckets)`` for runs of every size."""
        words = self.checksums(np.arange(len(self.words)))
        yield 1, np.arange(len(words)), words % self._rules.buckets
        run = words.copy()  # the run that begins at each word
        for size in range(2, self._rules.longest + 1):
            at = np.flatnonzero(ta.within_rows(self.first, size, len(words)))
            buckets, known = np.zeros(len(at), np.int64), np.zeros(len(at), bool)
            if size == self._rules.longest == 2:  # longer runs need the checksums of all pairs
                buckets, known = _known(self._head.pairs, self._head.pair_buckets, ta.window_hashes(self.words, 2)[at])
            tail = at[~known]
            last = tail + size - 1
            run[tail] = self.joined(run[tail], words[last], last)
            yield size, at, np.where(known, buckets, run[at] % self._rules.buckets)

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def _frequent(slices: list[tuple[np.ndarray, ...]], kind: str, share: float) -> pa.RecordBatch:
    """Of the ``(key, value, count)`` arrays of a batch's slices, what makes up ``share`` of the batch."""
    keys, values, counts = (np.concatenate(x) for x in zip(*slices))
    keys, first, slot = np.unique(keys, return_index=True, return_inverse=True)
    counts = np.bincount(slot, counts).astype(np.int64)
    often = counts >= share * counts.sum()
    return pa.RecordBatch.from_pydict({"kind": [kind] * int(often.sum()), "key": keys[often].view(np.int64),
                                       "value": values[first[often]].astype(np.int64), "n": counts[often]})


def find_head(docs: DataFrame, rules: DrawRules) -> Head:
    """The frequent words and pairs of all documents.

    What makes up ``head_share`` of all words makes up as much of some batch.  So
    each batch reports only what is frequent in itself, and nothing frequent is missed.
    """
    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[str, list] = {"word": [], "pair": []}
            for _, data, bounds in ta.slices(batch.column("text")):
                features = Features(data, bounds, rules, Head())
                words, first, counts = np.unique(features.words, return_index=True, return_counts=True)
                found["word"].append((words, features.checksums(first), counts))
                if rules.longest > 1:
                    at = np.flatnonzero(ta.within_rows(features.first, 2, len(features.words)))
                    pairs, first, counts = np.unique(ta.window_hashes(features.words, 2)[at],
                                                     return_index=True, return_counts=True)
                    at = at[first]
                    buckets = features.joined(features.checksums(at), features.checksums(at + 1), at + 1) % rules.buckets
                    found["pair"].append((pairs, buckets, counts))
            yield from (_frequent(slices, kind, rules.head_share) for kind, slices in found.items() if slices)

    reports = docs.select("text").mapInArrow(report, "kind string, key bigint, value bigint, n bigint")
    totals = staged(reports.groupBy("kind", "key", "value").agg(F.sum("n").alias("n")), "frequent-features")

    def largest(kind: str) -> tuple[np.ndarray, np.ndarray]:
        rows = totals.where(F.col("kind") == kind).orderBy(F.desc("n"), "key").limit(rules.head_size).collect()
        table = np.array([(r["key"], r["value"]) for r in rows], np.int64).reshape(-1, 2)
        keys = table[:, 0].copy().view(np.uint64)
        order = np.argsort(keys)
        return keys[order], table[order, 1]

    words, states = largest("word")
    return Head(words, states.astype(np.uint32), *largest("pair"))


def bucket_totals(texts: DataFrame, rules: DrawRules, head: Head) -> np.ndarray:
    """How many features of all ``texts`` fall into each bucket; every task sums its own before the shuffle."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(rules.buckets, np.int64)
        for batch in batches:
            for _, data, bounds in ta.slices(batch.column("text")):
                for _, _, buckets in Features(data, bounds, rules, head).runs():
                    totals += np.bincount(buckets, minlength=rules.buckets)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_pydict({"bucket": used, "n": totals[used]})

    totals = np.zeros(rules.buckets, np.int64)
    for row in texts.select("text").mapInArrow(add_up, "bucket bigint, n bigint").groupBy("bucket").sum("n").collect():
        totals[row[0]] = row[1]
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of each bucket's share in the target to that in the corpus, rounded down."""
    n, s_all, t_all = len(corpus), float(corpus.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1.0) * (s_all + n) / ((s + 1.0) * (t_all + n))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, rules: DrawRules, head: Head) -> DataFrame:
    """``(doc_id, n_words, n_features, weight)`` of every document."""
    def weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, bounds in ta.slices(batch.column("text")):
                features = Features(data, bounds, rules, head)
                rows, row_of_word = len(bounds) - 1, features.row_of_word()
                n, total = np.zeros(rows, np.int64), np.zeros(rows, np.int64)
                for _, first, buckets in features.runs():
                    n += np.bincount(row_of_word[first], minlength=rows)
                    sums = np.concatenate(([0], np.cumsum(gains[buckets])))
                    ends = np.searchsorted(row_of_word[first], np.arange(rows + 1))
                    total += sums[ends[1:]] - sums[ends[:-1]]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, rows), pa.array(np.diff(features.first)), pa.array(n),
                     pa.array(total // np.maximum(n, 1))], names=["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        weights, "doc_id bigint, n_words bigint, n_features bigint, weight bigint")


def _rank_highest(scored: DataFrame, rules: DrawRules) -> DataFrame:
    """Add ``rank`` to the highest scores among documents of enough words; it is NULL for all others.

    Scores are whole thousandths of a logarithm, so there are some ten thousand
    different ones at any size of corpus.  Their counts give each score its first
    rank, and only documents of equal score are sorted.
    """
    long_enough = F.col("n_words") >= rules.min_words
    counts = scored.where(long_enough).groupBy("score").count().orderBy(F.desc("score")).collect()
    left = sum(r["count"] for r in counts) * rules.drawn_percent // 100
    before, ranks = 0, []
    for row in counts:
        if before >= left:
            break
        ranks.append((row["score"], before))
        before += row["count"]
    first = scored.sparkSession.createDataFrame(ranks, "score bigint, before bigint")
    joined = scored.join(F.broadcast(first), "score", "left")
    may_rank = long_enough & F.col("before").isNotNull()
    place = F.row_number().over(Window.partitionBy("score").orderBy(F.asc_nulls_last("doc_id")))
    rank = F.col("before") + place
    ranked = joined.where(may_rank).withColumn("rank", F.when(rank <= left, rank))
    return ranked.unionByName(joined.where(~may_rank).withColumn("rank", F.lit(None).cast("bigint"))).drop("before")


def draw(docs: DataFrame, target: DataFrame, rules: DrawRules = DrawRules()) -> DataFrame:
    """``(doc_id, n_words, n_features, weight, score, rank)`` of every document; drawn ones have a rank."""
    head = find_head(docs, rules)
    gains = bucket_gains(bucket_totals(docs, rules, head), bucket_totals(target, rules, head))
    name = F.concat(F.lit(f"{rules.seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    chance = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(chance)))
    scored = weigh(docs, gains, rules, head).withColumn("score", F.col("weight") + noise)
    return _rank_highest(staged(scored, "weights"), rules)


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark texts by their single words."""
    drawn = draw(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), DrawRules(longest=1))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
