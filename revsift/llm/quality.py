"""Quality rules: a document is held against what its language usually looks like.

Every text gives two histograms: its kinds of characters and its commonest
function words.  The reference of a language is the typical histogram of all its
documents that pass the counting rules: the median share of each kind of
character, which junk documents hardly move, and the mean share of each word.  A document whose Jensen-Shannon
distance from the reference is too large is rejected.  Short texts have noisy
histograms, so each distance counts only from a minimum length on.

NULL text is the empty text, and empty or short texts fail the counting rules.
A document with a NULL or unusual language code is held against the nearest
reference, that of the whole corpus included.  If it shares too few common words
with that one, its language is unknown and its distances don't count.  In no
language do digits and symbols outnumber letters, so such a text is rejected
whatever its code and however rare that is.
Repeated rows each get their own verdict.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from revsift.llm import textarrays as ta
from revsift.sources.tables import read_table

# The commonest function words of each language.
COMMON_WORDS = {
    "en": "the of and to in a is that it for was on are with as be this have from or by one not but what all were "
          "when we there can an your which their if will",
    "fr": "de la le et les des en un du une que est pour qui dans par plus pas au sur ne se ce il sont avec son ou",
    "es": "de la que el en y a los se del las un por con no una su para es al lo como o este sus ha si sobre",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er",
}

_KINDS = [lambda c: c.islower(), lambda c: c.isupper(), lambda c: c.isdigit(), lambda c: ta.SPACE[ord(c)],
          lambda c: c in "#*$%&|<>", lambda c: c in ".,;:!?'\"()-", lambda c: True]
BLANK, SYMBOL, BEYOND_ASCII, CONTINUATION = 3, 4, len(_KINDS), len(_KINDS) + 1
LETTERS = [0, 1, BEYOND_ASCII]
CHARACTER_KIND = np.array([next(i for i, is_kind in enumerate(_KINDS) if is_kind(chr(b))) if b < 0x80
                           else BEYOND_ASCII if ta.FIRST_BYTE[b] else CONTINUATION for b in range(256)])
N_KINDS = len(_KINDS) + 1


@dataclass(frozen=True)
class QualityRules:
    """Limits of the rules.

    Distances run from 0 (same histogram) to 1 (nothing in common).
    """

    min_words: int = 50
    max_repeated_percent: int = 50
    max_character_distance: float = 0.19
    min_characters: int = 400
    max_word_distance: float = 0.4
    min_distance_words: int = 100
    min_letter_share: float = 0.5  # of all characters in words
    max_guess_distance: float = 0.9  # of the distance that a text without any common word has


def _common_hashes() -> tuple[np.ndarray, np.ndarray]:
    words = sorted({w for text in COMMON_WORDS.values() for w in text.split()})
    hashes = np.array([ta.hash_of_bytes(w.encode()) for w in words], np.uint64)
    order = np.argsort(hashes)
    return hashes[order], order


def _measure(data: np.ndarray, bounds: np.ndarray, common: tuple[np.ndarray, np.ndarray]) -> list[np.ndarray]:
    """Five counts and two histograms for each text of a slice."""
    rows = len(bounds) - 1
    hasher = ta.SpanHasher(data)
    solid = ~ta.SPACE[data]
    starts, ends = ta.runs(solid, bounds)
    first = np.searchsorted(starts, bounds)

    lines_from, lines_to, first_line = ta.line_spans(data, bounds)
    has_word = np.searchsorted(starts, lines_to) > np.searchsorted(starts, lines_from)
    row_of_line = np.repeat(np.arange(rows), np.diff(first_line))[has_word]
    line_keys = hasher(lines_from[has_word], lines_to[has_word]) ^ ta.mix(row_of_line.astype(np.uint64))
    _, seen_first = np.unique(line_keys, return_index=True)
    repeats = np.ones(len(line_keys), bool)
    repeats[seen_first] = False

    # A window found again marks all its words, in its first place too.
    row_of_word = np.repeat(np.arange(rows, dtype=np.uint64), np.diff(first))
    windows = ta.window_hashes(hasher(starts, ends), 3)
    windows ^= ta.mix(row_of_word[:len(windows)])
    windows = np.where(ta.within_rows(first, 3, len(starts)), windows, np.arange(len(windows), dtype=np.uint64))
    ordered = np.sort(windows)
    again = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    marked = np.zeros(len(starts), bool)
    if len(again):
        at = np.flatnonzero(again[np.minimum(np.searchsorted(again, windows), len(again) - 1)] == windows)
        for k in range(3):
            marked[at + k] = True

    row_of_byte = np.repeat(np.arange(rows) * (N_KINDS + 1), np.diff(bounds))
    kinds = np.bincount(row_of_byte + CHARACTER_KIND[data], minlength=rows * (N_KINDS + 1))
    kinds = kinds.reshape(rows, N_KINDS + 1)[:, :N_KINDS]

    plain_from, plain_to = ta.runs(ta.LETTER_OR_DIGIT[data], bounds)
    hashes, order = common
    found = ta.SpanHasher(data, lower=True)(plain_from, plain_to)
    near = np.minimum(np.searchsorted(hashes, found), len(hashes) - 1)
    word = np.where(hashes[near] == found, order[near], len(hashes))
    row_of_plain = np.repeat(np.arange(rows), np.diff(np.searchsorted(plain_from, bounds)))
    words = np.bincount(row_of_plain * (len(hashes) + 1) + word, minlength=rows * (len(hashes) + 1))
    words = words.reshape(rows, len(hashes) + 1).astype(float)

    return [np.diff(first), kinds.sum(1) - kinds[:, BLANK], kinds[:, SYMBOL],
            np.bincount(row_of_line[repeats], minlength=rows), ta.per_row(marked, first),
            kinds / np.maximum(kinds.sum(1, keepdims=True), 1), words / np.maximum(words.sum(1, keepdims=True), 1)]


def _fails_counts(n_words: np.ndarray, n_repeat_words: np.ndarray, rules: QualityRules) -> np.ndarray:
    """Whether a document is too short or mostly repeats itself."""
    return (n_words < rules.min_words) | (100 * n_repeat_words > rules.max_repeated_percent * n_words)


# Shares of characters are counted in bins that are finest near zero, to read medians from.
SHARE_BINS = 256


def language_references(docs: DataFrame, rules: QualityRules = QualityRules()) -> dict[str, np.ndarray]:
    """The typical histogram of each two-letter language code, and of the whole corpus under ''.

    Character shares come first, word shares after them.  Every task sums its
    documents; at most 677 languages of about 2,200 sums each reach the driver.
    """
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, sums = _common_hashes(), {}
        for batch in batches:
            languages = np.array(batch.column("language").to_pylist(), object)
            for at, data, bounds in ta.slices(batch.column("text")):
                n_words, _, _, _, n_repeat_words, characters, words = _measure(data, bounds, common)
                passes = ~_fails_counts(n_words, n_repeat_words, rules)
                rows = languages[at:at + len(n_words)]
                bins = (np.sqrt(characters) * (SHARE_BINS - 1)).astype(int) + np.arange(N_KINDS) * SHARE_BINS
                for language in set(rows[passes]):
                    own = passes & (rows == language)
                    counts = np.bincount(bins[own].ravel(), minlength=N_KINDS * SHARE_BINS)
                    total = np.concatenate(([own.sum()], counts, words[own].sum(0)))
                    sums[language] = sums.get(language, 0) + total
        for language, total in sums.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"language": [language] * len(at), "bin": at.astype(np.int32),
                                              "total": total[at].astype(float)})

    texts = docs.select(F.when(docs["lang"].rlike("^[a-z]{2}$"), docs["lang"]).otherwise("").alias("language"), "text")
    totals = texts.mapInArrow(add_up, "language string, bin int, total double").groupBy("language", "bin")
    size = 1 + N_KINDS * SHARE_BINS + len(_common_hashes()[0]) + 1
    found: dict[str, np.ndarray] = {}
    for row in totals.agg(F.sum("total").alias("total")).collect():
        found.setdefault(row["language"], np.zeros(size))[row["bin"]] = row["total"]
    overall = sum(found.values(), np.zeros(size))
    return {k: _histogram(v) for k, v in (found | {"": overall}).items()}


def _histogram(totals: np.ndarray) -> np.ndarray:
    n, counts, words = totals[0], totals[1:1 + N_KINDS * SHARE_BINS], totals[1 + N_KINDS * SHARE_BINS:]
    below = np.cumsum(counts.reshape(N_KINDS, SHARE_BINS), axis=1) < n / 2
    medians = ((below.sum(1) + 0.5) / SHARE_BINS) ** 2 * (n > 0)
    return np.concatenate((medians / max(medians.sum(), 1e-9), words / max(words.sum(), 1e-9)))


def jensen_shannon(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance of the histograms in each row, in bits: 0 to 1."""
    middle = np.maximum((p + q) / 2, 1e-300)
    shares = p * np.log2(np.maximum(p, 1e-300) / middle) + q * np.log2(np.maximum(q, 1e-300) / middle)
    return np.sqrt(np.maximum(shares.sum(1) / 2, 0))


def _distances(characters: np.ndarray, words: np.ndarray, languages: np.ndarray, references: dict[str, np.ndarray],
               rules: QualityRules) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Character and word distance of each text from its reference, and whether that is of the text's language."""
    usual = np.array([references[x] for x in languages])
    character_distance = jensen_shannon(characters, usual[:, :N_KINDS])
    word_distance = jensen_shannon(words, usual[:, N_KINDS:])
    same_language = languages != ""
    guessed = np.flatnonzero(~same_language)
    if len(guessed):
        wordless = np.eye(1, words.shape[1], words.shape[1] - 1)
        nearest = np.full((3, len(guessed)), np.inf)
        for reference in references.values():
            by_character = jensen_shannon(characters[guessed], reference[None, :N_KINDS])
            by_word = jensen_shannon(words[guessed], reference[None, N_KINDS:])
            limit = rules.max_guess_distance * jensen_shannon(wordless, reference[None, N_KINDS:])
            nearer = by_character + by_word < nearest[0] + nearest[1]
            nearest[:, nearer] = np.array([by_character, by_word, by_word < limit])[:, nearer]
        character_distance[guessed], word_distance[guessed], same_language[guessed] = nearest
    return character_distance, word_distance, same_language


VERDICT = ("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
           "base_failed boolean, kept boolean, character_distance double, word_distance double")


def judge(docs: DataFrame, *carried: Column, rules: QualityRules = QualityRules()) -> DataFrame:
    """The ``carried`` columns with counts, distances and verdict of every document of ``docs``."""
    references = language_references(docs, rules)
    language = F.when(docs["lang"].isin([k for k in references if k]), docs["lang"]).otherwise("")
    source = docs.select(*carried, F.col("text").alias("__text"), language.alias("__language"))
    names = source.columns[:-2]
    added = StructType.fromDDL(VERDICT)

    def verdicts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = _common_hashes()
        for batch in batches:
            languages = np.array(batch.column("__language").to_pylist(), object)
            parts = []
            for at, data, bounds in ta.slices(batch.column("__text")):
                *counts, characters, words = _measure(data, bounds, common)
                character_distance, word_distance, same_language = _distances(
                    characters, words, languages[at:at + len(counts[0])], references, rules)
                failed = _fails_counts(counts[0], counts[4], rules)
                odd = (((counts[1] >= rules.min_characters) & (character_distance > rules.max_character_distance))
                       | ((counts[0] >= rules.min_distance_words) & (word_distance > rules.max_word_distance)))
                wordless = characters[:, LETTERS].sum(1) < rules.min_letter_share * (1 - characters[:, BLANK])
                kept = ~failed & ~wordless & ~(odd & same_language)
                parts.append([*counts, failed, kept, character_distance, word_distance])
            if parts:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(i) for i in range(len(names))] + [pa.array(np.concatenate(p)) for p in zip(*parts)],
                    names=names + added.names)

    return source.mapInArrow(verdicts, StructType(source.schema.fields[:-2] + added.fields))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, distances and verdict of every document."""
    return judge(read_table(spark, data_dir, "documents"), F.col("doc_id"))


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass the quality rules, with all their columns."""
    judged = judge(docs, F.struct(*[docs[c] for c in docs.columns]).alias("document"))
    return judged.where("kept").select("document.*")
