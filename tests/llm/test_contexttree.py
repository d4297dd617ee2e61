"""Context-tree scores: against a recursive computation over Python lists, and on held-out text."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from revsift.llm.contexttree import TreeRules, log_probabilities, score_documents

DEPTH = 2


def estimate(zeros, ones):
    return math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.log(math.pi) - math.lgamma(zeros + ones + 1)


def plain_model(texts):
    """The probability of a byte after its context, by the weighting's own recursion."""
    counts = defaultdict(lambda: [0, 0])
    children = defaultdict(set)
    for text in texts:
        data = b"\xff" * DEPTH + text + b"\xff"
        for at in range(DEPTH, len(data)):
            for length in range(DEPTH + 1):
                context = data[at - length:at]
                for k in range(8):
                    node = 1 << k | data[at] >> 8 - k
                    counts[context, node][data[at] >> 7 - k & 1] += 1
                    if length:
                        children[context[1:], node].add(context)

    def weighted(context, node):
        own = estimate(*counts[context, node])
        if len(context) == DEPTH:
            return own
        longer = sum(weighted(c, node) for c in children[context, node])
        return math.log(0.5 * math.exp(own) + 0.5 * math.exp(longer))

    def one(past, node, length=0):
        zeros, ones = counts.get((past[DEPTH - length:], node), (0, 0))
        own = (ones + 0.5) / (zeros + ones + 1)
        if length == DEPTH:
            return own
        stops = 0.5 * math.exp(estimate(zeros, ones) - (weighted(past[DEPTH - length:], node) if zeros + ones else 0))
        return stops * own + (1 - stops) * one(past, node, length + 1)

    def log10(text):
        data, total = b"\xff" * DEPTH + text + b"\xff", 0.0
        for at in range(DEPTH, len(data)):
            for k in range(8):
                chance = one(data[at - DEPTH:at], 1 << k | data[at] >> 8 - k)
                total += math.log10(chance if data[at] >> 7 - k & 1 else 1 - chance)
        return total

    return log10


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_scores_agree_with_a_plain_computation(spark):
    texts = ["Banana bandana", "a banal band", None, "", "Übung\nübt", "banana", "bandana ban", "\ta  b ", "an", "x", "banana"]
    docs = [*enumerate(texts), (None, "banana ban"), (5, "banana")]
    table = spark.createDataFrame([(i, t, "c", "k") for i, t in docs], "doc_id bigint, text string, chunk string, key string")
    held = {i: zlib.crc32(str("" if i is None else i).encode()) % 7 == 2 for i, _ in docs}
    training = [lower(t) for i, t in docs if not held[i]]
    tokens = Counter(w for t in training for w in [*re.findall(r"[^\x20\x09-\x0D]+", t), None])
    log10, n, v = plain_model([t.encode() for t in training]), sum(tokens.values()), len(tokens)
    want = []
    for i, t in docs:
        own = [*re.findall(r"[^\x20\x09-\x0D]+", lower(t)), None]
        want.append((-1 if i is None else i, held[i], len(own), sum(tokens[w] > 0 for w in own), n,
                     sum(math.log10((tokens[w] + 1) / (n + v + 1)) for w in own), log10(lower(t).encode())))
    for chunk_bytes in (20, 1 << 20):
        scored = score_documents(table, TreeRules(depth=DEPTH, chunk_bytes=chunk_bytes)).select(
            F.coalesce("doc_id", F.lit(-1)), "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
        for got, expected in zip(sorted(map(tuple, scored.collect())), sorted(want), strict=True):
            assert got == pytest.approx(expected, rel=1e-8)
    assert True in held.values()


def test_probabilities_of_all_bytes_add_up_to_one(spark):
    counts = {0x616100 + b: 0 for b in range(256)} | {0x616162: 9, 0x616163: 2, 0x626162: 5, 0x626364: 1}
    table = spark.createDataFrame(list(counts.items()), "key bigint, n bigint")
    after_aa = log_probabilities(table, 2).where("key div 256 = 24929")
    assert after_aa.agg(F.sum(F.pow(F.lit(10.0), "log10"))).first()[0] == pytest.approx(1)


def test_held_out_prose_is_predicted(spark, docs, no_docs):
    """Invented prose of 12 letters in equal shares takes 3.6 bits a letter without any context."""
    scored = score_documents(docs.where("length(text) > 200 and doc_id < 26")).where("held_out")
    assert scored.count() > 0 and scored.agg(F.max("bits_per_byte")).first()[0] < 3
    assert score_documents(no_docs).count() == 0
