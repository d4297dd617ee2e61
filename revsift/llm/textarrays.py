"""Words, lines and hashes of many texts at once, as numpy arrays over their UTF-8 bytes.

An Arrow column of texts is one byte buffer with row bounds.  The functions
here find runs of word bytes and hash spans of that buffer without a Python
step per word.  ``slices`` cuts a batch into pieces of about 128 KB, whole texts
each, so the arrays stay in the processor's cache whatever the batch size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 17

# Byte tables.  All bytes of characters beyond ASCII are 0x80 or more.
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LETTER_OR_DIGIT = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])
LOWER = np.array([b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)], np.uint8)
FIRST_BYTE = np.arange(256) >> 6 != 2  # every byte but UTF-8 continuation bytes: one per code point

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_LOWER_VALUE = _BYTE_VALUE[LOWER]


def slices(column: pa.Array, step: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, bytes, bounds)``; row ``i`` of a slice is ``bytes[bounds[i]:bounds[i + 1]]``.

    NULL counts as the empty text.
    """
    texts = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(bounds, bounds[row] + step, "right")) - 1)
        yield row, data[bounds[row]:bounds[last]], bounds[row:last + 1] - bounds[row]
        row = last


def runs(inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of True in ``inside``; a run never crosses a row bound."""
    before, after = np.zeros(len(inside), bool), np.zeros(len(inside), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    filled = bounds[1:] > bounds[:-1]
    before[bounds[:-1][filled]] = False
    after[bounds[1:][filled] - 1] = False
    return np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1


def line_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every line, split at line feeds, and the index of each row's first line."""
    breaks = np.flatnonzero(data == 0x0A)
    first = np.searchsorted(breaks, bounds) + np.arange(len(bounds))
    starts, ends = np.empty(first[-1], np.int64), np.empty(first[-1], np.int64)
    is_first, is_last = np.zeros(first[-1], bool), np.zeros(first[-1], bool)
    is_first[first[:-1]] = True
    is_last[first[1:] - 1] = True
    starts[is_first], starts[~is_first] = bounds[:-1], breaks + 1
    ends[is_last], ends[~is_last] = bounds[1:], breaks
    return starts, ends, first


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


class SpanHasher:
    """Hashes of spans of a byte array; equal bytes give equal hashes wherever they stand."""

    def __init__(self, data: np.ndarray, lower: bool = False):
        powers, self._inverse = _powers_up_to(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((_LOWER_VALUE if lower else _BYTE_VALUE)[data] * powers[:len(data)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for every ``size`` consecutive word hashes; the caller drops windows that cross rows."""
    n = max(0, len(words) - size + 1)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + words[k:k + n]
    return mix(total)


def within_rows(first: np.ndarray, size: int, total: int) -> np.ndarray:
    """For every window start, whether its ``size`` words lie in one row; ``first`` bounds the rows' words."""
    last = np.repeat(first[1:], np.diff(first))
    n = max(0, total - size + 1)
    return np.arange(n) + size <= last[:n]


def per_row(counts: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``counts`` between consecutive ``bounds``."""
    sums = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=sums[1:])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def hash_of_bytes(data: bytes) -> int:
    """The hash that ``SpanHasher`` gives these bytes."""
    values = np.frombuffer(data, np.uint8)
    return int(SpanHasher(values)(np.array([0]), np.array([len(values)]))[0])


def sequence_hashes(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A hash of all the words of each row, in their order; ``first`` bounds the rows' words."""
    powers, inverse = _powers_up_to(len(words) + 1)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * powers[:len(words)], out=sums[1:])
    return mix((sums[first[1:]] - sums[first[:-1]]) * inverse[first[:-1]] + np.diff(first).astype(np.uint64))
