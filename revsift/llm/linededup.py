"""Lines that many documents share are kept in one document only.

Every line long enough to matter is reduced to a 64-bit hash of its trimmed,
lower-case form.  The hashes are range-partitioned by hash and document and
sorted, largest document first, so a task streams over equal lines and keeps
those of the first document it meets.  A line so common that it fills several
tasks is settled from the tasks' short summaries of their first and last runs.
What comes out is a compressed bitmap of kept lines per document, not text.

NULL and empty texts are one empty line, which stays.  A NULL ``doc_id`` counts
as the smallest id.  Repeated rows count as one document and get equal bitmaps.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revsift.llm import textarrays as ta
from revsift.llm.staging import staged
from revsift.sources.tables import read_table

MIN_CHARACTERS = 40
MIN_DOCUMENTS = 5
NO_ID = -(1 << 63)


def _row_key(docs: DataFrame) -> list[Column]:
    """Id and text hash: what tells one document from another, even if ids repeat."""
    return [F.coalesce(docs["doc_id"].cast("bigint"), F.lit(NO_ID)).alias("document"),
            F.xxhash64(docs["text"]).alias("version")]


def line_hashes(docs: DataFrame, min_characters: int = MIN_CHARACTERS) -> DataFrame:
    """Per document: ``n_lines``, and the hashes and numbers of its lines of ``min_characters`` or more."""
    def hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, bounds in ta.slices(batch.column("text")):
                starts, ends, first = ta.line_spans(data, bounds)
                solid_from, solid_to = ta.runs(~ta.SPACE[data], bounds)
                a, b = np.searchsorted(solid_from, starts), np.searchsorted(solid_from, ends)
                lines = np.flatnonzero(b > a)
                starts, ends = solid_from[a[lines]], solid_to[b[lines] - 1]
                characters = np.zeros(len(data) + 1, np.int64)
                np.cumsum(ta.FIRST_BYTE[data], out=characters[1:])
                long = characters[ends] - characters[starts] >= min_characters
                lines, starts, ends = lines[long], starts[long], ends[long]
                offsets = pa.array(np.searchsorted(lines, first).astype(np.int32))
                numbers = lines - np.repeat(first[:-1], np.diff(first))[lines]
                hashes = ta.SpanHasher(data, lower=True)(starts, ends).view(np.int64)
                rows = batch.slice(at, len(first) - 1)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("document"), rows.column("version"), pa.array(np.diff(first)),
                     pa.ListArray.from_arrays(offsets, pa.array(hashes)),
                     pa.ListArray.from_arrays(offsets, pa.array(numbers.astype(np.int32)))],
                    names=["document", "version", "n_lines", "hashes", "numbers"])

    return docs.select(*_row_key(docs), "text").mapInArrow(
        hash_lines, "document bigint, version bigint, n_lines bigint, hashes array<bigint>, numbers array<int>")


SORTED = "line bigint, document bigint, version bigint, number int"


@dataclass
class _Run:
    """The run of equal lines that a task is in."""

    line: int
    largest: int  # its first document
    opening: bool  # whether it began with the task, and so perhaps in an earlier one
    documents: int = 0
    last: int | None = None
    held: list = field(default_factory=list)


def _stream_runs(batches: Iterator[pa.RecordBatch], min_documents: int) -> Iterator[tuple[str, list]]:
    """One task's pass over lines sorted by hash and falling document.

    Yields rows to 'drop', rows 'open' as their line may go on in another task,
    and a 'summary' of such a line: its largest document and their number here.
    """
    run = None
    for batch in batches:
        columns = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(4)]
        for part in ([c[a:b] for c in columns] for a, b in _head_middle_tail(columns[0])):
            line, documents = part[0][0], part[1]
            if run and run.line != line and run.opening:
                yield "summary", [[run.line], [run.largest], [run.documents], [0]]
            if line != part[0][-1]:
                run = _Run(line, 0, opening=False)  # several whole runs
                yield "drop", [c[_repeats(part, min_documents)] for c in part]
                continue
            if run is None or run.line != line:
                run = _Run(line, documents[0], opening=run is None)
            run.documents += int((np.diff(documents) != 0).sum()) + int(documents[0] != run.last)
            run.last = documents[-1]
            if run.opening:
                yield "open", part
                continue
            run.held.append(part)
            if run.documents >= min_documents:
                for p in run.held:
                    yield "drop", [c[p[1] != run.largest] for c in p]
                run.held = []
    if run:
        for p in run.held:
            yield "open", p
        yield "summary", [[run.line], [run.largest], [run.documents], [0]]


def _head_middle_tail(lines: np.ndarray) -> list[tuple[int, int]]:
    """Bounds of a batch's first run, of the whole runs between, and of its last run."""
    cuts = np.flatnonzero(np.diff(lines)) + 1
    bounds = sorted({0, *cuts[:1].tolist(), *cuts[-1:].tolist(), len(lines)})
    return list(zip(bounds, bounds[1:]))


def _repeats(part: list[np.ndarray], min_documents: int) -> np.ndarray:
    """Which rows of whole runs to drop: all but the first document's, in runs of enough documents."""
    new_run = np.concatenate(([True], np.diff(part[0]) != 0))
    new_document = new_run | np.concatenate(([True], np.diff(part[1]) != 0))
    run = np.cumsum(new_run) - 1
    enough = np.bincount(run, new_document) >= min_documents
    return enough[run] & (part[1] != part[1][new_run][run])


def repeated_lines(hashed: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``(document, version, number)`` of every line to drop, from the table of ``line_hashes``."""
    lines = hashed.select(F.explode(F.arrays_zip("hashes", "numbers")).alias("at"), "document", "version").select(
        F.col("at.hashes").alias("line"), "document", "version", F.col("at.numbers").alias("number"))
    largest_first = [F.col("line"), F.col("document").desc()]
    dealt = lines.repartitionByRange(*largest_first).sortWithinPartitions(*largest_first)

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for state, columns in _stream_runs(batches, min_documents):
            arrays = [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.int32()))]
            yield pa.RecordBatch.from_arrays([*arrays, pa.array([state] * len(arrays[0]), pa.string())],
                                             names=["line", "document", "version", "number", "state"])

    found = staged(dealt.mapInArrow(stream, SORTED + ", state string"), "line-runs")
    # Two summaries a task at most, so this table is small enough to broadcast.
    settled = (found.where("state = 'summary'").groupBy("line")
               .agg(F.sum("version").alias("documents"), F.max("document").alias("largest"))
               .where(F.col("documents") >= min_documents))
    late = found.where("state = 'open'").join(F.broadcast(settled), "line").where("document <> largest")
    rows = ["document", "version", "number"]
    return found.where("state = 'drop'").select(*rows).unionByName(late.select(*rows))


def line_bitmaps(docs: DataFrame, min_characters: int = MIN_CHARACTERS,
                 min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``(document, version, n_lines, n_dropped, kept_lines)`` for every document.

    ``kept_lines`` is a zlib-compressed bitmap, one bit a line, set for lines that stay.
    """
    hashed = staged(line_hashes(docs, min_characters), "line-hashes")
    dropped = repeated_lines(hashed, min_documents)
    by_document = (hashed.select("document", "version", "n_lines", F.lit(None).cast("int").alias("number"))
                   .unionByName(dropped.withColumn("n_lines", F.lit(None).cast("bigint")))
                   .groupBy("document", "version")
                   .agg(F.max("n_lines").alias("n_lines"), F.collect_set("number").alias("numbers")))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            maps = []
            for n, numbers in zip(batch.column("n_lines").to_pylist(), batch.column("numbers")):
                kept = np.ones(n, bool)
                kept[numbers.values.to_numpy()] = False
                maps.append(zlib.compress(np.packbits(kept).tobytes(), 1))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pc.list_value_length(batch.column("numbers")).cast(pa.int64()),
                 pa.array(maps, pa.binary())],
                names=["document", "version", "n_lines", "n_dropped", "kept_lines"])

    return by_document.mapInArrow(
        pack, "document bigint, version bigint, n_lines bigint, n_dropped bigint, kept_lines binary")


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """``(document, n_lines, n_dropped)``: each row of ``docs`` as a struct, its text cut to the kept lines."""
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), *_row_key(docs))
    joined = rows.join(bitmaps, ["document", "version"])

    @F.pandas_udf("string")
    def kept_text(text: pd.Series, n_dropped: pd.Series, kept_lines: pd.Series) -> pd.Series:
        def cut(t: str, dropped: int, packed: bytes) -> str:
            if not dropped:
                return t
            keep = np.unpackbits(np.frombuffer(zlib.decompress(packed), np.uint8))
            return "\n".join(line for line, stays in zip(t.split("\n"), keep) if stays)

        return pd.Series(list(map(cut, text, n_dropped, kept_lines)), dtype=object)

    text = kept_text(F.col("row.text"), F.col("n_dropped"), F.col("kept_lines"))
    return joined.select(F.col("row").withField("text", text).alias("document"), "n_lines", "n_dropped")


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without the lines that other documents keep."""
    return apply_bitmaps(docs, line_bitmaps(docs)).select("document.*")


def line_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: lines before, lines dropped, and the SHA-256 of what is left."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    cut = apply_bitmaps(docs, line_bitmaps(docs))
    return cut.select("document.doc_id", "n_lines", "n_dropped",
                      F.sha2(F.coalesce("document.text", F.lit("")), 256).alias("kept_sha256"))
