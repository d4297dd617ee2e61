"""Best-fit packing of documents into training sequences of several permitted lengths.

Documents of equal length are interchangeable, so packing needs only how many
there are of each length.  That histogram has at most one entry per token of
the longest sequence, whatever the size of the corpus, and one best-fit pass
over it plans all bins, longest pieces first.  Each piece takes the open bin it
fills best.  If none has room, a new bin opens, of the permitted length that
costs least per token it can really be filled with: by whole pieces of this
length, and by shorter ones that no open bin has room for.  In the end every bin shrinks to
the shortest permitted length that holds its contents.

The plan is a short list of steps like "the next 500 pieces of length 90 go to
bins 1000 to 1499".  A numbering of the pieces within their length then gives
every document its place, in parallel.

Longer documents are cut into pieces of the longest length and a rest.  Every
piece ends in one separator token, so NULL and empty texts take one token.
Repeated rows are packed once each.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from revsift.llm.staging import staged
from revsift.sources.tables import read_table

SEPARATOR_TOKENS = 1
SALTS = 256


@dataclass(frozen=True)
class Lengths:
    """Permitted sequence lengths and what a sequence costs: its tokens, and attention between them."""

    permitted: tuple[int, ...] = (1024, 2048, 4096, 8192)
    attention_cost: float = 1 / 32768

    def cost(self, length: int) -> float:
        return length * (1 + self.attention_cost * length)


def plan_bins(counts: dict[int, int], lengths: Lengths) -> tuple[list[tuple], list[tuple]]:
    """Best fit over a histogram of piece lengths.

    Returns steps ``(length, from_piece, to_piece, first_bin, pieces_per_bin)`` and
    bins ``(first_bin, to_bin, used)``.  Bins of equal contents are planned as
    one group, so the work depends on the number of lengths only.
    """
    steps: list[tuple] = []
    groups: dict[int, list[list[int]]] = {}  # free tokens -> [first bin, end, used] of bins with that much room
    room: list[int] = []
    next_bin = 0
    free_tokens = 0  # in all open bins
    in_order = sorted(counts)
    tokens_up_to = list(accumulate((length * counts[length] for length in in_order), initial=0))

    def cost_per_token(size: int, length: int, pieces: int) -> float:
        whole = min(size // length, pieces)
        rest = size - whole * length
        shorter = tokens_up_to[bisect_right(in_order, min(rest, length - 1))] - free_tokens
        filled = whole * length + min(rest, max(0, shorter) / -(-pieces // whole))
        return lengths.cost(min(s for s in lengths.permitted if s >= filled)) / filled

    def put_back(free: int, group: list[int]) -> None:
        nonlocal free_tokens
        free_tokens += free * (group[1] - group[0])
        if free not in groups:
            groups[free] = []
            insort(room, free)
        groups[free].append(group)

    for length in sorted(counts, reverse=True):
        placed, total = 0, counts[length]
        while placed < total:
            at = bisect_left(room, length)
            if at == len(room):
                size = min((s for s in lengths.permitted if s >= length),
                           key=lambda s: cost_per_token(s, length, total - placed))
                bins = -(-(total - placed) // (size // length))
                put_back(size, [next_bin, next_bin + bins, 0])
                next_bin += bins
                at = bisect_left(room, length)
            free = room[at]
            first, end, used = groups[free].pop()
            free_tokens -= free * (end - first)
            if not groups[free]:
                del groups[free]
                room.pop(at)
            each = min(free // length, total - placed)
            full = min(end - first, (total - placed) // each)
            steps.append((length, placed, placed + full * each, first, each))
            put_back(free - each * length, [first, first + full, used + each * length])
            if first + full < end:
                put_back(free, [first + full, end, used])
            placed += full * each
    return steps, [tuple(group) for same in groups.values() for group in same]


def count_tokens(text: Column) -> Column:
    """Words, and all other characters but white space one by one: what most tokenizers split at first."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]")), F.lit(0))


def pack(docs: DataFrame, n_tokens: Column, lengths: Lengths = Lengths()) -> DataFrame:
    """``(bin_id, length, used, pieces)``: each row a sequence of the permitted ``length``.

    ``pieces`` lists ``(doc_id, start, n_tokens)`` in the order in which they stand.
    """
    longest = max(lengths.permitted) - SEPARATOR_TOKENS
    sized = docs.select("doc_id", n_tokens.cast("bigint").alias("n"))
    starts = F.sequence(F.lit(0), F.greatest(F.col("n") - 1, F.lit(0)), F.lit(longest))
    pieces = sized.select("doc_id", "n", F.explode(starts).alias("start")).select(
        "doc_id", "start", F.least(F.col("n") - F.col("start"), F.lit(longest)).alias("n_tokens"))
    pieces = staged(pieces.withColumns({"taken": F.col("n_tokens") + SEPARATOR_TOKENS,
                                        "salt": F.pmod(F.xxhash64("doc_id", "start"), F.lit(SALTS))}), "pieces")

    # A common length is numbered in many tasks: within its salt, after the pieces of earlier salts.
    groups = staged(pieces.groupBy("taken", "salt").agg(F.count("*").alias("n")), "piece-counts")
    counts = dict(map(tuple, groups.groupBy("taken").agg(F.sum("n")).collect()))
    earlier = Window.partitionBy("taken").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = groups.select("taken", "salt", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    within = F.row_number().over(Window.partitionBy("taken", "salt").orderBy("doc_id", "start"))
    numbered = pieces.withColumn("number", within - 1).join(offsets, ["taken", "salt"]).select(
        "doc_id", "start", "n_tokens", "taken", (F.col("number") + F.col("offset")).alias("number"))
    piece = F.struct(F.col("taken").alias("order"), "doc_id", "start", "n_tokens")
    return (_assign(numbered, *plan_bins(counts, lengths), lengths).groupBy("bin_id")
            .agg(F.first("length").alias("length"), F.first("used").alias("used"),
                 F.sort_array(F.collect_list(piece), asc=False).alias("pieces"))
            .withColumn("pieces", F.transform("pieces", lambda p: p.dropFields("order"))))


def _assign(numbered: DataFrame, steps: list[tuple], bins: list[tuple], lengths: Lengths) -> DataFrame:
    """Look up the planned bin of every numbered piece."""
    placed = StructType.fromDDL("bin_id bigint, length bigint, used bigint")

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        taken, begins, _, first_bin, per_bin = np.array(sorted(steps), np.int64).reshape(-1, 5).T
        bin_begins, _, used = np.array(sorted(bins), np.int64).reshape(-1, 3).T
        permitted = np.array(sorted(lengths.permitted))
        shift = 1 << 48  # more pieces than any corpus has
        for batch in batches:
            own, number = batch.column("taken").to_numpy(), batch.column("number").to_numpy()
            step = np.searchsorted(taken * shift + begins, own * shift + number, "right") - 1
            bin_id = first_bin[step] + (number - begins[step]) // per_bin[step]
            filled = used[np.searchsorted(bin_begins, bin_id, "right") - 1]
            columns = [bin_id, permitted[np.searchsorted(permitted, filled)], filled]
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, columns)],
                                             names=batch.schema.names + placed.names)

    return numbered.mapInArrow(assign, StructType(numbered.schema.fields + placed.fields))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Documents packed by their number of words and marks."""
    return pack(docs, count_tokens(docs["text"]))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training sequences over all documents."""
    return pack_documents(read_table(spark, data_dir, "documents"))
