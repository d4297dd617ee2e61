"""Benchmark items inside documents, found despite small edits.

An item may differ from a document's passage by a budget of edits that grows
with its length.  It is cut into one piece more than that, so at least one piece
of any such passage is untouched.  Pieces are looked up at every position of
every document, and around each hit Myers' bit-parallel algorithm gives the
edit distance of the whole item.

Both sides are compared as lower-case words with single spaces between them.
NULL and empty texts hold no item.  Items of fewer than ``min_characters`` have
to stand there word for word, and are listed apart: everyday phrases are no sign
of a leak, so they condemn no document.  In scripts without spaces, that takes a
whole run of characters for a word.  Repeated items are found each by its own id,
which may be NULL and then comes last, and repeated documents each get their row.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revsift.llm import textarrays as ta
from revsift.sources.tables import read_table


@dataclass(frozen=True)
class EditRules:
    """How much an item may be changed and still be found."""

    max_edits_percent: int = 6
    piece_bytes: int = 16
    min_characters: int = 40
    items_bytes: int = 16 << 20  # text of items that tasks hold at a time


SHARED = 8  # items with a piece in common, from which on they are sifted before they are compared
GRAM = 4  # bytes


def grams(data: np.ndarray) -> np.ndarray:
    """A 16-bit hash of every ``GRAM`` bytes."""
    numbers = np.ndarray(max(0, len(data) - GRAM + 1), "<u4", np.ascontiguousarray(data), strides=(1,)).astype(np.uint32)
    return (numbers * np.uint32(0x9E3779B1) >> np.uint32(16)).astype(np.uint16)


@dataclass
class _Sharers:
    """Items with a piece in common: their grams, how many of them have to be near, and how far they reach."""

    grams: np.ndarray
    first: np.ndarray
    needed: np.ndarray
    before: int
    after: int


def plain(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text as lower-case words, one space after each word that has anything behind it."""
    inside = ta.LETTER_OR_DIGIT[data]
    after_word = np.zeros(len(data), bool)
    after_word[1:] = inside[:-1]
    filled = bounds[:-1] < bounds[1:]
    after_word[bounds[:-1][filled]] = False
    kept = inside | after_word
    places = np.zeros(len(data) + 1, np.int64)
    np.cumsum(kept, out=places[1:])
    return np.where(inside, ta.LOWER[data], np.uint8(0x20))[kept], places[bounds]


def plain_text(text: str) -> str:
    """One text in the form that texts are compared in."""
    data = np.frombuffer(pc.utf8_lower(text).as_py().encode(), np.uint8)
    return plain(data, np.array([0, len(data)]))[0].tobytes().decode().strip()


class ItemPieces:
    """The pieces of a set of items, ready to be looked up by hash."""

    def __init__(self, items: list[tuple[int, str]], rules: EditRules):
        self.items, places = [], []
        short: dict[int, dict[int, list[int]]] = {}  # number of words -> hash -> item ids
        self.width = rules.piece_bytes
        for item_id, text in items:
            text = plain_text(text or "")
            if len(text) < rules.min_characters:
                if text:
                    same_size = short.setdefault(len(text.split()), {})
                    same_size.setdefault(ta.hash_of_bytes(text.encode()), []).append(item_id)
                continue
            edits = min(len(text) * rules.max_edits_percent // 100, len(text) // self.width - 1)
            cuts = [len(text) * k // (edits + 1) for k in range(edits + 1)]
            for cut in cuts:
                places.append((ta.hash_of_bytes(text[cut:].encode()[:self.width]), len(self.items), cut))
            self.items.append((item_id, text, edits))
        self.short = [(n, np.array(sorted(ids), np.uint64), ids) for n, ids in short.items()]
        places.sort()
        self.hashes = np.array([p[0] for p in places], np.uint64)
        self.places = [p[1:] for p in places]
        self.may_start = np.zeros(1 << 16, bool)  # spares most positions the binary search
        self.may_start[(self.hashes >> np.uint64(48)).astype(int)] = True
        self._sharers: dict[int, _Sharers] = {}

    def hits(self, data: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """``(position, item, place of the piece in the item)`` of every piece found in ``data``."""
        n = len(data) - self.width + 1
        if n <= 0 or not len(self.hashes):
            return
        starts = np.arange(n)
        hashes = ta.SpanHasher(data)(starts, starts + self.width)
        at = np.flatnonzero(self.may_start[(hashes >> np.uint64(48)).astype(np.int32)])
        low = np.searchsorted(self.hashes, hashes[at], "left")
        high = np.searchsorted(self.hashes, hashes[at], "right")
        for i in np.flatnonzero(high > low):
            position = int(at[i])
            for place in self._possible(int(low[i]), int(high[i]), data, position):
                yield position, *place

    def _possible(self, low: int, high: int, data: np.ndarray, position: int) -> list[tuple[int, int]]:
        """The places ``low`` to ``high``, without items that can't stand around ``position``.

        An edit spoils few of an item's grams, so the others have to be near.
        """
        places = self.places[low:high]
        if len(places) <= SHARED:
            return places
        if low not in self._sharers:
            self._sharers[low] = self._sift_by(places)
        own = self._sharers[low]
        near = np.zeros(1 << 16, np.int32)
        near[grams(data[max(0, position - own.before):position + own.after])] = 1
        enough = np.add.reduceat(near[own.grams], own.first) >= own.needed
        return [places[k] for k in np.flatnonzero(enough)]

    def _sift_by(self, places: list[tuple[int, int]]) -> _Sharers:
        parts, needed, before, after = [], [], 0, 0
        for item, cut in places:
            _, text, edits = self.items[item]
            data = text.encode()
            start = len(text[:cut].encode())
            before, after = max(before, start + 4 * edits), max(after, len(data) - start + 4 * edits)
            parts.append(grams(np.frombuffer(data, np.uint8)))
            widest = max(len(c.encode()) for c in set(text))
            needed.append(len(parts[-1]) - edits * (GRAM + widest - 1))
        first = np.cumsum([0, *(len(p) for p in parts[:-1])])
        return _Sharers(np.concatenate(parts), first, np.array(needed), before, after)

    def short_items(self, data: np.ndarray, bounds: np.ndarray) -> list[dict[int, int]]:
        """``{item id: 0}`` of the short items that each of some plain texts holds."""
        found: list[dict[int, int]] = [{} for _ in bounds[1:]]
        if not self.short:
            return found
        starts, ends = ta.runs(data != 0x20, bounds)
        first, hasher = np.searchsorted(starts, bounds), ta.SpanHasher(data)
        row = np.repeat(np.arange(len(found)), np.diff(first))
        for n_words, known, ids in self.short:
            at = np.flatnonzero(ta.within_rows(first, n_words, len(starts)))
            hashes = hasher(starts[at], ends[at + n_words - 1])
            held = known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes
            for i, key in set(zip(row[at[held]].tolist(), hashes[held].tolist())):
                found[i].update(dict.fromkeys(ids[key], 0))
        return found


def best_distance(pattern: str, text: str) -> int:
    """The fewest edits that turn ``pattern`` into some part of ``text`` (Myers 1999, one bit per character)."""
    where: dict[str, int] = {}
    for i, c in enumerate(pattern):
        where[c] = where.get(c, 0) | 1 << i
    ones, last = (1 << len(pattern)) - 1, 1 << len(pattern) - 1
    rises, falls, distance = ones, 0, len(pattern)
    best = distance
    for c in text:
        equal = where.get(c, 0)
        diagonal = (((equal & rises) + rises) ^ rises) | equal | falls
        up, down = falls | ~(diagonal | rises) & ones, rises & diagonal
        distance += bool(up & last) - bool(down & last)
        best = min(best, distance)
        up, down = up << 1 & ones, down << 1 & ones
        rises, falls = down | ~(diagonal | up) & ones, up & diagonal
    return best


def items_in(data: np.ndarray, pieces: ItemPieces) -> dict[int, int]:
    """``{item id: edits}`` of the items that one plain text holds."""
    found: dict[int, int] = {}
    tried: dict[int, int] = {}
    for position, item, place in pieces.hits(data):
        item_id, text, edits = pieces.items[item]
        before = len(text[:place].encode())
        start = position - before
        if found.get(item_id) == 0 or tried.get(item) == start:
            continue
        tried[item] = start
        # Up to 4 bytes for each character that was put in.
        window = data[max(0, start - 4 * edits):start + len(text.encode()) + 4 * edits]
        distance = best_distance(text, window.tobytes().decode(errors="ignore"))
        if distance <= edits:
            found[item_id] = min(distance, found.get(item_id, distance))
    return found


def _find(docs: DataFrame, items: list[tuple[int, str]], rules: EditRules) -> DataFrame:
    """Add the ``items`` found in ``__text`` to ``item_ids``, ``fewest_edits`` and ``short_item_ids``."""
    def listed(found: list[dict[int, int]], earlier: pa.Array) -> pa.Array:
        ids = [sorted({*f, *old}, key=lambda i: (i is None, i)) for f, old in zip(found, earlier.to_pylist())]
        return pa.array(ids, pa.list_(pa.int64()))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = ItemPieces(items, rules)
        for batch in batches:
            found, short = [], []
            for _, data, bounds in ta.slices(pc.utf8_lower(batch.column("__text"))):
                data, bounds = plain(data, bounds)
                found += [items_in(data[a:b], pieces) for a, b in zip(bounds, bounds[1:])]
                short += pieces.short_items(data, bounds)
            edits = [min([*f.values(), *([] if old is None else [old])], default=None)
                     for f, old in zip(found, batch.column("fewest_edits").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-3], listed(found, batch.column("item_ids")), pa.array(edits, pa.int32()),
                 listed(short, batch.column("short_item_ids"))],
                names=batch.schema.names)

    return docs.mapInArrow(find, docs.schema)


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, *carried: Column, rules: EditRules = EditRules()) -> DataFrame:
    """The ``carried`` columns of every document with the ids of the items it holds and their fewest edits.

    A benchmark of more than ``rules.items_bytes`` is searched for in parts,
    one after the other, so tasks hold no more than that at a time.
    """
    items = benchmark.select(F.col("item_id").cast("bigint"), "text").where("text is not null")
    parts = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // rules.items_bytes
    found = docs.select(*carried, docs["text"].alias("__text"), F.array().cast("array<bigint>").alias("item_ids"),
                        F.lit(None).cast("int").alias("fewest_edits"), F.array().cast("array<bigint>").alias("short_item_ids"))
    for part in range(parts):
        chosen = items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).collect()
        found = _find(found, [tuple(r) for r in chosen], rules)
    return found.drop("__text")


def clean_documents(docs: DataFrame, benchmark: DataFrame, rules: EditRules = EditRules()) -> DataFrame:
    """The documents that hold no benchmark item of ``min_characters`` or more, with all their columns."""
    found = benchmark_hits(docs, benchmark, F.struct(*[docs[c] for c in docs.columns]).alias("document"), rules=rules)
    return found.where(F.size("item_ids") == 0).select("document.*")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the benchmark items found in it."""
    return benchmark_hits(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"),
                          F.col("doc_id"))
