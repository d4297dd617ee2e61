"""Secrets in texts: known forms, and strings that look drawn at random.

Three patterns find credentials of known form.  All other long strings are judged by
character Markov models: one of ordinary identifiers, and one of random strings in
each usual encoding.  A string is reported if its log-likelihood ratio, per
character, favours the best of the random models clearly enough.

Offsets count code points, ends are exclusive.  NULL texts are empty and hold no
secret.  Repeated rows are each searched.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revsift.sources.tables import read_table

# Kinds of known form, in the order in which they are listed at equal starts.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "random")
MIN_ASSIGNED = 6

ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz+/_=-"
_CODE = np.zeros(256, np.int64)
_CODE[np.frombuffer(ALPHABET.encode(), np.uint8)] = np.arange(len(ALPHABET))
# The characters of random strings by encoding, beside base64.
ENCODINGS = {
    "hex": "0123456789abcdef",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "lower-case letters and digits": "0123456789abcdefghijklmnopqrstuvwxyz",
    "upper-case letters and digits": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "lower-case letters": "abcdefghijklmnopqrstuvwxyz",
    "upper-case letters": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
}
SPANS = "array<struct<start:bigint, kind:string, end:bigint>>"


@dataclass(frozen=True)
class SecretRules:
    """When a string counts as random, and about how many documents give the models their samples."""

    min_length: int = 20
    min_ratio: float = 1.0  # nats per character
    sample_documents: int = 2_000

    def candidates(self) -> re.Pattern:
        """Long strings of the models' alphabet with nothing word-like on either side."""
        return re.compile(rf"(?<![\w+/=-])[A-Za-z0-9+/_=-]{{{self.min_length},}}(?!\w)")


def known_secrets(text: str) -> list[tuple[int, str, int]]:
    """``(start, kind, end)`` of the credentials of known form."""
    found = [(m.start(), "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
    found += [(m.start(), "access", m.end()) for m in ACCESS.finditer(text)]
    return found + [(m.start(), "hex", m.end()) for m in HEX.finditer(text)]


def _in_characters(digest: Column, characters: str) -> Column:
    """36 characters that stand for a hexadecimal ``digest``."""
    digits = ENCODINGS["upper-case letters and digits"][:len(characters)]
    parts = [F.substring(F.conv(F.substring(digest, at, 15), 16, len(characters)), -9, 9) for at in (1, 17, 33, 49)]
    return F.translate(F.concat(*parts), digits, characters)


def labelled_samples(docs: DataFrame, rules: SecretRules = SecretRules()) -> DataFrame:
    """``(sample, encoding)``: identifiers made of words of a few documents, without encoding, and encoded digests.

    A hash of its text decides whether a document gives words, so the samples
    don't depend on how the table is stored.
    """
    share = min(1.0, rules.sample_documents / max(docs.count(), 1))
    word = F.explode(F.regexp_extract_all("text", F.lit(r"\b([A-Za-z][A-Za-z_-]{7,})\b"), F.lit(1)))
    chosen = docs.filter(F.pmod(F.xxhash64("text", F.lit("sample")), F.lit(1_000_000)) < int(share * 1_000_000))
    words = chosen.select(word.alias("word")).distinct()
    style = F.pmod(F.xxhash64("word", F.lit(1)), F.lit(7))
    identifier = (F.when(style == 0, F.concat(F.initcap("word"), F.initcap("word")))
                  .when(style == 1, F.concat_ws("_", F.upper("word"), F.upper("word")))
                  .when(style == 2, F.concat_ws("_", F.lower("word"), F.lower("word")))
                  .when(style == 3, F.concat_ws("-", F.lower("word"), F.lower("word")))
                  .when(style == 4, F.concat_ws("/", F.lower("word"), F.initcap("word"))).otherwise(F.col("word")))
    digest = F.sha2("word", 256)
    encoded = {"base64": F.substring(F.base64(F.unhex(digest)), 1, 40)}
    encoded |= {name: _in_characters(digest, characters) for name, characters in ENCODINGS.items()}
    samples = [F.struct(identifier.alias("sample"), F.lit(None).cast("string").alias("encoding"))]
    samples += [F.struct(sample.alias("sample"), F.lit(name).alias("encoding")) for name, sample in encoded.items()]
    return words.select(F.explode(F.array(*samples)).alias("s")).select("s.*")


def train(samples: DataFrame) -> np.ndarray:
    """For each encoding, the log-likelihood ratio, random over ordinary, of every character after every other.

    The pairs are counted by Spark, so at most one row for each encoding and
    pair of characters reaches the driver.
    """
    kept = samples.select("encoding", F.regexp_replace("sample", f"[^{ALPHABET}]", "").alias("s"))
    at = F.explode(F.sequence(F.lit(1), F.length("s") - 1))
    pairs = kept.where(F.length("s") > 1).select("encoding", "s", at.alias("at")).select(
        "encoding", F.expr("substring(s, at, 2)").alias("pair"))
    names = [None, "base64", *ENCODINGS]
    seen = np.zeros((len(names), len(ALPHABET), len(ALPHABET)))
    for row in pairs.groupBy("encoding", "pair").count().collect():
        first, second = (ALPHABET.index(c) for c in row["pair"])
        seen[names.index(row["encoding"]), first, second] += row["count"]
    # Pairs that no sample holds share a part of each row by how common their second character is.
    single = (seen.sum(1, keepdims=True) + 1) / (seen.sum((1, 2), keepdims=True) + len(ALPHABET))
    successors = (seen > 0).sum(2, keepdims=True) + 1
    likely = np.log((seen + successors * single) / (seen.sum(2, keepdims=True) + successors))
    return likely[1:] - likely[0]


def ratio(model: np.ndarray, string: str) -> float:
    """How much better the best random model explains ``string``, in nats per character."""
    codes = _CODE[np.frombuffer(string.encode(), np.uint8)]
    return float(model[:, codes[:-1], codes[1:]].mean(1).max())


def all_secrets(text: str, model: np.ndarray, rules: SecretRules, candidates: re.Pattern) -> list[tuple[int, str, int]]:
    """Spans by start: those of known form, and random strings that overlap none of them."""
    found = known_secrets(text)
    rest, at = [], 0
    for start, _, end in sorted(found):
        rest += [text[at:start], " " * (end - max(at, start))]
        at = max(at, end)
    rest = "".join(rest) + text[at:]  # the same text with blanks for what is known
    found += [(m.start(), "random", m.end()) for m in candidates.finditer(rest) if ratio(model, m[0]) >= rules.min_ratio]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[1])))


def secret_spans(text: Column, model: np.ndarray, rules: SecretRules = SecretRules()) -> Column:
    """The secrets of a text column, as an array of ``(start, kind, end)``."""
    @F.pandas_udf(SPANS)
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        candidates = rules.candidates()
        for texts in batches:
            rows = [all_secrets(t or "", model, rules, candidates) for t in texts]
            yield pd.Series([[{"start": a, "kind": k, "end": b} for a, k, b in row] for row in rows], dtype=object)

    return spans(text)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: numbers by kind, a digest of those of known form, and all spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = docs.select("doc_id", secret_spans(F.col("text"), train(labelled_samples(docs))).alias("found"))
    kinds = F.transform("found", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("bigint").alias(f"n_{kind}") for kind in KINDS]
    known = F.filter("found", lambda s: s["kind"] != "random")
    return found.select("doc_id", *counts, F.sha2(_listed(known), 256).alias("base_sha256"),
                        _listed(F.col("found")).alias("spans"))
