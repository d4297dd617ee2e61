"""Licence notices and texts inside documents.

A generalised suffix automaton holds the words of all licence templates.  A text
is streamed through it, which gives for every word the longest passage up to there
that also stands in some template.  Long passages are chained, in the order of
both text and template, into spans; a span counts if it covers enough of its
template.  Short notices have to stand there word for word.

Words are runs of letters and digits, ASCII letters in either case.  NULL texts
are empty and hold no licence.  Repeated rows are each searched.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from revsift.llm import textarrays as ta
from revsift.sources.tables import read_table

# Short notices, found word for word.
NOTICES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}
# Notices and passages of public licences, found in part too.
PASSAGES = {
    "mit": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
           "documentation files the software to deal in the software without restriction including without limitation "
           "the rights to use copy modify merge publish distribute sublicense and or sell copies of the software",
    "apache-2": "licensed under the apache license version 2 0 the license you may not use this file except in "
                "compliance with the license you may obtain a copy of the license at",
    "gpl-3": "licensed under the gnu general public license version 3",
    "gpl": "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
           "public license as published by the free software foundation",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted provided that "
           "the following conditions are met",
    "isc": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
           "granted provided that the above copyright notice and this permission notice appear in all copies",
    "mpl-2": "this source code form is subject to the terms of the mozilla public license v 2 0",
}


@dataclass(frozen=True)
class LicenceRules:
    """``min_match`` words must agree in a row, at most ``max_gap`` may differ between, and the span must cover its share."""

    min_match: int = 4
    max_gap: int = 20
    min_share: float = 0.6


class Span(NamedTuple):
    """A licence in a text, in words, with the share of its template that is there."""

    label: str
    start: int
    end: int
    share: float
    is_notice: bool


class SuffixAutomaton:
    """Every run of words of a set of templates, as states.

    ``places[state]`` lists the ``(template, last word)`` where the runs of a state end.
    """

    def __init__(self, templates: list[list[int]]):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length, self.places = [-1], [0], [[]]
        self.whole: dict[int, int] = {}  # state of a complete template -> template
        for t, words in enumerate(templates):
            state = 0
            for i, word in enumerate(words):
                state = self._extend(state, word)
                self.places[state].append((t, i))
            self.whole[state] = t
        for state in sorted(range(1, len(self.next)), key=lambda s: -self.length[s]):
            self.places[self.link[state]] += self.places[state]

    def _add(self, length: int, link: int, following: dict[int, int]) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        self.places.append([])
        return len(self.next) - 1

    def _split(self, state: int, word: int) -> int:
        """The state for exactly the longest run of ``state`` with ``word`` behind it."""
        old = self.next[state][word]
        if self.length[old] == self.length[state] + 1:
            return old
        new = self._add(self.length[state] + 1, self.link[old], dict(self.next[old]))
        self.link[old] = new
        while state != -1 and self.next[state].get(word) == old:
            self.next[state][word] = new
            state = self.link[state]
        return new

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._add(self.length[last] + 1, 0, {})
        while last != -1 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last != -1:
            self.link[new] = self._split(last, word)
        return new

    def statistics(self, words: list[int]) -> Iterator[tuple[int, int]]:
        """After every word, the state and length of the longest run of a template that ends there."""
        state = length = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            yield state, length


class LicenceFinder:
    """Licence templates ready to be found in runs of known words."""

    def __init__(self, rules: LicenceRules):
        self.rules = rules
        texts = [*NOTICES.items(), *PASSAGES.items()]
        self.labels = [label for label, _ in texts]
        vocabulary = {w: ta.hash_of_bytes(w.encode()) for w in sorted({w for _, text in texts for w in text.split()})}
        self.hashes = np.array(sorted(vocabulary.values()), np.uint64)
        number = {w: int(np.searchsorted(self.hashes, np.uint64(h))) for w, h in vocabulary.items()}
        self.sizes = [len(text.split()) for _, text in texts]
        self.automaton = SuffixAutomaton([[number[w] for w in text.split()] for _, text in texts])
        self.notices: list[list[int]] = []  # per state, the notices among its shorter endings
        for state in range(len(self.automaton.next)):
            ending, found = self.automaton.link[state], []
            while ending > 0:
                found += [t for t in [self.automaton.whole.get(ending)] if t is not None and t < len(NOTICES)]
                ending = self.automaton.link[ending]
            self.notices.append(found)

    def known(self, words: np.ndarray) -> np.ndarray:
        """The number of every word, -1 for words of no template."""
        at = np.minimum(np.searchsorted(self.hashes, words), len(self.hashes) - 1)
        return np.where(self.hashes[at] == words, at, -1)

    def match(self, words: list[int], first: int) -> tuple[list[Span], list[tuple[int, int, int]]]:
        """Notices, and long passages ``(end, state, length)``, in a run of known words that begins at word ``first``."""
        notices, passages, before = [], [], (0, 0)
        for i, (state, length) in enumerate(self.automaton.statistics(words), first):
            own = self.automaton.whole.get(state, len(NOTICES))
            found = [own] if own < len(NOTICES) and length == self.automaton.length[state] else []
            notices += [Span(self.labels[t], i + 1 - self.sizes[t], i + 1, 1.0, True) for t in found + self.notices[state]]
            if length != before[1] + 1:
                passages.append((i, *before))
            before = state, length
        passages.append((first + len(words), *before))
        return notices, [p for p in passages if p[2] >= self.rules.min_match]

    def chain(self, passages: list[tuple[int, int, int]]) -> list[Span]:
        """Spans that cover enough of a template, from the passages of one text."""
        active: dict[int, list[Span]] = {}
        reach: dict[Span, int] = {}  # the last word of the template that a span covers
        ended: list[tuple[int, Span]] = []
        for end, state, length in passages:
            for t, last in self.automaton.places[state]:
                if t < len(NOTICES):
                    continue
                near = [s for s in active.get(t, []) if end - length - s.end <= self.rules.max_gap]
                ended += [(t, s) for s in active.get(t, []) if s not in near]
                span = Span(self.labels[t], end - length, end, length / self.sizes[t], False)
                longer = [(s.share + min(length, end - s.end, last - reach[s]) / self.sizes[t], s)
                          for s in near if end > s.end and last > reach[s]]
                share, earlier = max(longer, default=(0, span))
                if share > span.share:
                    near.remove(earlier)
                    span = Span(span.label, earlier.start, end, share, False)
                reach[span] = last
                active[t] = [*near, span]
        ended += [(t, s) for t, spans in active.items() for s in spans]
        return [s for _, s in ended if s.share >= self.rules.min_share]


def licence_spans(docs: DataFrame, *carried: Column, rules: LicenceRules = LicenceRules()) -> DataFrame:
    """The ``carried`` columns of every document with ``n_words`` and the licence ``spans`` of its text."""
    source = docs.select(*carried, docs["text"].alias("__text"))
    added = StructType.fromDDL("n_words bigint, spans array<struct<label:string, start:bigint, end:bigint, share:double, "
                               "is_notice:boolean>>")
    shortest = min(len(text.split()) for text in NOTICES.values())
    arrow_spans = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                                      ("share", pa.float64()), ("is_notice", pa.bool_())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = LicenceFinder(rules)
        for batch in batches:
            n_words, spans = [], []
            for _, data, bounds in ta.slices(batch.column("__text")):
                starts, ends = ta.runs(ta.LETTER_OR_DIGIT[data], bounds)
                first = np.searchsorted(starts, bounds)
                words = finder.known(ta.SpanHasher(data, lower=True)(starts, ends))
                run_from, run_to = ta.runs(words >= 0, first)
                long = run_to - run_from >= shortest
                run_from, run_to = run_from[long], run_to[long]
                n_words += np.diff(first).tolist()
                of_row = np.searchsorted(run_from, first)
                for begin, a, b in zip(first.tolist(), of_row.tolist(), of_row[1:].tolist()):
                    notices, passages = [], []
                    for i, j in zip(run_from[a:b].tolist(), run_to[a:b].tolist()):
                        new = finder.match(words[i:j].tolist(), i - begin)
                        notices += new[0]
                        passages += new[1]
                    spans.append([s._asdict() for s in notices + finder.chain(passages)])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(n_words, pa.int64()), pa.array(spans, arrow_spans)],
                names=batch.schema.names[:-1] + added.names)

    return source.mapInArrow(find, StructType(source.schema.fields[:-1] + added.fields))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its licences: where short notices stand, all labels, and the best share of a template."""
    docs = read_table(spark, data_dir, "documents")
    notices = F.filter("spans", lambda s: s["is_notice"])
    starts = F.transform(notices, lambda s: s["start"])

    def labels(spans: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")

    best = F.array_max(F.transform("spans", lambda s: s["share"]))
    return licence_spans(docs, docs["doc_id"]).select(
        "doc_id", "n_words", F.size(notices).cast("bigint").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(notices).alias("base_labels"),
        labels(F.col("spans")).alias("labels"), F.least(F.coalesce(best, F.lit(0.0)), F.lit(1.0)).alias("score"))
