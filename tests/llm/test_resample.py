"""Drawing documents that resemble a target: against a plain computation, word by word."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from revsift.llm import crc
from revsift.llm.resample import DrawRules, draw

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text, longest):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [" ".join(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1)]


def plainly(docs, target, rules):
    """The same draw over Python lists."""
    def count(texts):
        return Counter(zlib.crc32(f.encode()) % rules.buckets for t in texts for f in features(t, rules.longest)[1])

    s, t = count(text for _, text in docs), count(target)
    s_all, t_all = sum(s.values()) + rules.buckets, sum(t.values()) + rules.buckets
    rows = []
    for doc_id, text in docs:
        words, own = features(text, rules.longest)
        gains = [math.floor(1000 * math.log((t[b] + 1.0) * s_all / ((s[b] + 1.0) * t_all)))
                 for b in (zlib.crc32(f.encode()) % rules.buckets for f in own)]
        weight = sum(gains) // len(gains) if gains else 0
        name = f"{rules.seed}:{'' if doc_id is None else doc_id}"
        h = int(hashlib.sha256(name.encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([doc_id, len(words), len(own), weight, score, None])
    able = sorted((r for r in rows if r[1] >= rules.min_words),
                  key=lambda r: (-r[4], r[0] is None, r[0]))
    for rank, row in enumerate(able[:rules.drawn_percent * len(able) // 100], 1):
        row[5] = rank
    return rows


def in_order(rows):
    return sorted(map(tuple, rows), key=lambda r: [(x is None, x) for x in r])


@pytest.mark.parametrize("rules", [DrawRules(longest=1), DrawRules(longest=2, head_size=5, drawn_percent=60),
                                   DrawRules(longest=3, buckets=97, drawn_percent=100, min_words=0)])
def test_draw_agrees_with_a_plain_computation(spark, docs, rules):
    target = ["Amo lane tu " * 9, None, "", "one Étude für zwei"]
    drawn = draw(docs, spark.createDataFrame([(t,) for t in target], "text string"), rules)
    want = plainly([(r.doc_id, r.text) for r in docs.collect()], target, rules)
    assert in_order(drawn.select("doc_id", "n_words", "n_features", "weight", "score", "rank").collect()) == in_order(want)


def test_empty_tables(spark, docs, no_docs):
    assert draw(no_docs, docs).count() == 0
    assert draw(docs, no_docs).count() == docs.count()


def test_checksums_of_spans_and_of_joined_strings():
    text = "añb, a longer one; ".encode()
    data = np.frombuffer(text + b"x" * 100, np.uint8)
    starts, ends = np.array([0, 3, 3, 6, len(text), 0]), np.array([4, 3, 9, 17, len(data), len(data)])
    sums = crc.crc32(data, starts, ends)
    assert sums.tolist() == [zlib.crc32(data[a:b].tobytes()) for a, b in zip(starts, ends)]
    both = crc.join(sums[[0, 1]], sums[[4, 2]], (ends - starts)[[4, 2]])
    assert both.tolist() == [zlib.crc32(data[:4].tobytes() + b"x" * 100), sums[2]]
