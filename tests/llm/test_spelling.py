"""Spelling groups: against a plain comparison of all words with each other."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import numpy as np

from revsift.llm.lettertree import LetterTree
from revsift.llm.spelling import SpellingRules, near_words, spelling_groups


def near(a, b):
    """Exactly one letter put in, taken out or replaced."""
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plainly(docs, rules):
    counts = Counter()
    for doc_id, text in docs:
        for run in re.findall(r"[A-Za-zÀ-ÿ]+", text or ""):
            word = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
            if rules.typo_rate and h % rules.typo_rate == 0:
                at = h % len(word)
                word = word[:at] + word[at + 1:]
            counts[word] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= rules.min_length and n >= rules.min_count}
    others = {w: [v for v in counts if near(w, v)] for w in counts}
    best = {w: min(o, key=lambda v: (-counts[v], v)) for w, o in others.items() if o}
    form = {w: b for w, b in best.items() if counts[b] >= rules.min_ratio * counts[w]}
    rows = []
    for w, n in counts.items():
        root = w
        while root in form:
            root = form[root]
        rows.append((w, form.get(w), root, n, len(others[w]), counts[form[w]] if w in form else None))
    return sorted(rows)


def test_groups_agree_with_a_plain_comparison(spark, docs):
    # Made-up misspellings, each rarer than the form before it, with letters beyond ASCII.
    extra = " ".join(["banana"] * 2000 + ["bananas"] * 300 + ["bananass"] * 40 + ["bananasss"] * 5 + ["Ébanana"] * 6 + ["éclair÷s"] * 9)
    more = docs.select("doc_id", "text").unionByName(spark.createDataFrame([(99, extra)], "doc_id bigint, text string"))
    for rules in (SpellingRules(typo_rate=7, cell_words=20), SpellingRules(min_length=3, min_count=2, cell_words=10**6)):
        want = plainly([tuple(r) for r in more.collect()], rules)
        assert sorted(map(tuple, spelling_groups(more, rules).collect())) == want
        assert any(r[4] for r in want)
    assert any(r[0] == "bananasss" and r[2] == "banana" for r in want)


def test_cells_that_a_small_sample_shaped_hold_all_pairs(spark):
    rng = random.Random(5)
    words = sorted({"".join(rng.choice("abcd") for _ in range(rng.randint(5, 7))) for _ in range(900)})
    table = spark.createDataFrame([(w, 5 + i % 7) for i, w in enumerate(words)], "word string, n bigint")
    found = near_words(table, SpellingRules(cell_words=30, sample_words=60)).collect()
    want = {(a, b) for a in words for b in words if near(a, b)}
    assert len(found) == len(want) and {(r["word"], r["near"]) for r in found} == want


def test_boxes_of_the_whole_space_hold_every_point_once():
    rng = np.random.default_rng(1)
    tree = LetterTree(rng.integers(0, 4, (200, 27)).astype(np.int32), 10, whole_space=True)
    points = rng.integers(0, 9, (500, 27)).astype(np.int32)
    assert sorted(tree.reach(points, 0, 0)[0].tolist()) == list(range(500))


def test_empty_table(spark, no_docs):
    assert spelling_groups(no_docs).count() == 0
