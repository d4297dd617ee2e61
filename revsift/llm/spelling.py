"""Group the spellings of a word: rare forms point to a near, much commoner one.

All words of all texts are counted.  Two words are near if one letter put in,
taken out or replaced turns one into the other.  Candidates come from k-d trees
over letter counts, one for each word length: a tree fitted to a sample of the
words deals them out into cells, and every word visits the cells of its own and
the next length that one edit can reach.  A task holds the words of one cell, in
a tree of their own, and streams the visitors past them.  The sample shapes the
cells only; every word lies in one and is compared.

NULL and empty texts have no words.  Repeated rows and ids all count.  Ties of
count go to the smaller word in code-point order.  An empty table gives no rows.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revsift.llm import crc
from revsift.llm import textarrays as ta
from revsift.llm.lettertree import LetterTree, NearWords, code_points, letter_counts
from revsift.llm.staging import staged
from revsift.sources.tables import read_table

SLICE_BYTES = 4 << 20  # of text whose words are counted at a time
LETTER = np.array([b < 0x80 and chr(b).isalpha() for b in range(256)])
LATIN_1 = 0xC3  # the first byte of every character from U+00C0 to U+00FF


@dataclass(frozen=True)
class SpellingRules:
    """Which words count, and how much commoner a near word has to be to be taken for the right form."""

    min_length: int = 6
    min_count: int = 5
    min_ratio: int = 5
    typo_rate: int = 0  # one occurrence in so many loses a letter; 0 for none
    cell_words: int = 2_000
    sample_words: int = 100_000  # that shape the cells


def _misspelt(word: str, chance: int) -> str:
    at = chance % len(word)
    return word[:at] + word[at + 1:]


def count_words(docs: DataFrame, rules: SpellingRules) -> DataFrame:
    """``(word, n)`` of all words long and common enough.

    A word is a run of letters up to U+00FF, with A to Z in lower case.  With a
    ``typo_rate``, occurrences chosen by a checksum of ``<doc_id>:<word>`` lose one letter.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id").to_pylist()
            for row, data, bounds in ta.slices(batch.column("text"), SLICE_BYTES):
                data = ta.LOWER[data]
                inside = LETTER[data] | (data == LATIN_1)
                inside[1:] |= data[:-1] == LATIN_1
                starts, ends = ta.runs(inside, bounds)
                changed: list[str] = []
                if rules.typo_rate:
                    prefixes = [f"{i}:".encode() for i in ids[row:row + len(bounds) - 1]]
                    own = np.repeat(np.array([zlib.crc32(p) for p in prefixes], np.uint32),
                                    np.diff(np.searchsorted(starts, bounds)))
                    chance = crc.join(own, crc.crc32(data, starts, ends), ends - starts)
                    hit = chance % rules.typo_rate == 0
                    changed = [_misspelt(data[a:b].tobytes().decode(), int(h))
                               for a, b, h in zip(starts[hit], ends[hit], chance[hit])]
                    starts, ends = starts[~hit], ends[~hit]
                letters = np.concatenate(([0], np.cumsum(ta.FIRST_BYTE[data])))
                long = letters[ends] - letters[starts] >= rules.min_length
                starts, ends = starts[long], ends[long]
                _, first, counts = np.unique(ta.SpanHasher(data)(starts, ends), return_index=True, return_counts=True)
                words = [data[a:b].tobytes().decode() for a, b in zip(starts[first], ends[first])]
                changed = [w for w in changed if len(w) >= rules.min_length]
                yield pa.RecordBatch.from_pydict({"word": pa.array(words + changed, pa.string()),
                                                  "n": np.concatenate((counts, np.ones(len(changed), np.int64)))})

    texts = docs.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id"), "text")
    return texts.mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n")).where(
        F.col("n") >= rules.min_count)


def fit_cells(words: DataFrame, rules: SpellingRules) -> dict[int, LetterTree]:
    """For each word length, a tree whose leaves are cells of about ``cell_words`` words."""
    share = min(1.0, rules.sample_words / max(words.count(), 1))
    by_length: dict[int, list[str]] = {}
    for row in words.select("word").sample(share, seed=1).limit(2 * rules.sample_words).collect():
        by_length.setdefault(len(row["word"]), []).append(row["word"])
    leaf_size = max(1, int(rules.cell_words * share))
    return {n: LetterTree(letter_counts(code_points(own, n)), leaf_size, whole_space=True) for n, own in by_length.items()}


def _deal_out(words: DataFrame, cells: dict[int, LetterTree]) -> DataFrame:
    """Each word once at home in its cell, and as a visitor in every cell that one edit can reach."""
    nowhere = LetterTree(np.empty((0, 1), np.int32), 1, whole_space=True)  # lengths without a sample have one cell

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = np.array(batch.column("word").to_pylist(), object)
            counts = batch.column("n").to_numpy()
            lengths = np.array([len(w) for w in words], np.int64)
            for length in np.unique(lengths).tolist():
                own = np.flatnonzero(lengths == length)
                points = letter_counts(code_points(words[own].tolist(), length))
                for visits, home, less in ((False, length, 0), (True, length, 1), (True, length + 1, 0)):
                    asked, cell = cells.get(home, nowhere).reach(points, int(visits), less)
                    yield pa.RecordBatch.from_pydict({
                        "length": pa.array([home] * len(asked), pa.int32()), "cell": cell.astype(np.int32),
                        "visits": [visits] * len(asked), "word": pa.array(words[own[asked]].tolist(), pa.string()),
                        "n": counts[own[asked]]})

    return words.mapInArrow(deal, "length int, cell int, visits boolean, word string, n bigint")


def near_words(words: DataFrame, rules: SpellingRules = SpellingRules()) -> DataFrame:
    """``(word, near, near_n)`` for every two of ``words (word, n)`` that are one edit apart, both ways round."""
    dealt = _deal_out(words, fit_cells(words, rules)).repartition("length", "cell").sortWithinPartitions(
        "length", "cell", "visits")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, home, counts, near = None, [], [], None
        for batch in batches:
            keys = np.array([batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)], np.int64)
            cuts = [0, *(np.flatnonzero((np.diff(keys) != 0).any(0)) + 1).tolist(), batch.num_rows]
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                words, n = batch.column("word").slice(a, b - a).to_pylist(), batch.column("n").slice(a, b - a).to_numpy()
                if cell != tuple(keys[:2, a]):
                    cell, home, counts, near = tuple(keys[:2, a]), [], [], None
                if not keys[2, a]:
                    home += words
                    counts.append(n)
                    continue
                if not home:
                    continue
                near = near or NearWords(home, int(cell[0]))
                at_home, lengths = np.concatenate(counts), np.array([len(w) for w in words])
                for length in np.unique(lengths).tolist():
                    own = np.flatnonzero(lengths == length)
                    i, j = near.search([words[k] for k in own], length)
                    if length == cell[0]:  # found from both sides: keep one
                        once = np.array([words[own[x]] < home[y] for x, y in zip(i, j)], bool)
                        i, j = i[once], j[once]
                    i = own[i]
                    left, right = [words[k] for k in i], [home[k] for k in j]
                    yield pa.RecordBatch.from_pydict({"word": pa.array(left + right, pa.string()),
                                                      "near": pa.array(right + left, pa.string()),
                                                      "near_n": np.concatenate((at_home[j], n[i]))})

    return dealt.mapInArrow(compare, "word string, near string, near_n bigint")


def _follow(forms: DataFrame, most: int, min_ratio: int) -> DataFrame:
    """``(word, root)``: where the chain of forms from each word ends.

    Every step multiplies the count by ``min_ratio``, so the commonest word's
    count bounds a chain, and each round doubles the steps taken.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(1.0, math.log(max(most, 1), min_ratio))))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = staged(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return roots


def spelling_groups(docs: DataFrame, rules: SpellingRules = SpellingRules()) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` of every word that is common enough.

    ``form`` is the commonest near word if it is at least ``min_ratio`` times as
    common, and ``root`` the end of the chain of forms.
    """
    words = staged(count_words(docs, rules), "words")
    best: Column = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    near = near_words(words, rules).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    right = -F.col("best.n") >= rules.min_ratio * F.col("n")
    found = staged(words.join(near, "word", "left").select(
        "word", F.when(right, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(right, -F.col("best.n")).alias("form_n")), "forms")
    most = words.agg(F.max("n")).first()[0] or 1
    roots = _follow(found.where("form is not null"), most, rules.min_ratio)
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"),
                                                   "n", "n_near", "form_n")


def misspelt_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spelling groups of the documents' words, with one letter in every 199th word dropped to have variants to find."""
    return spelling_groups(read_table(spark, data_dir, "documents"), SpellingRules(typo_rate=199))
