"""CRC-32 of many byte spans at once.

The checksum is linear, so that of two strings in a row follows from the
checksums of both and the length of the second.  ``join`` does this for whole
arrays: a run of words, or a word behind a prefix, needs no pass over its bytes.
"""

from __future__ import annotations

import zlib

import numpy as np

POLYNOMIAL = 0xEDB88320
LONG_SPAN = 64  # bytes; longer spans are rare and go to zlib one by one


def _byte_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, table >> 1 ^ np.uint32(POLYNOMIAL), table >> 1).astype(np.uint32)
    return table


_BYTES = _byte_table()


def _apply(tables: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return (tables[0][crc & 0xFF] ^ tables[1][crc >> 8 & 0xFF] ^ tables[2][crc >> 16 & 0xFF] ^ tables[3][crc >> 24])


def _shift_tables() -> list[np.ndarray]:
    """For 1, 2, 4, ... bytes: what that many following bytes do to a checksum, by each of its four bytes."""
    single = np.array([np.arange(256, dtype=np.uint32) << np.uint32(8 * k) for k in range(4)])
    tables = [_BYTES[single & 0xFF] ^ single >> 8]
    while len(tables) < 32:
        tables.append(np.array([_apply(tables[-1], tables[-1][k]) for k in range(4)]))
    return tables


_SHIFTS = _shift_tables()


def crc32(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The CRC-32 of each span ``data[start:end]``."""
    lengths = ends - starts
    order = np.argsort(-lengths, kind="stable")
    n_long = int((lengths > LONG_SPAN).sum())
    out = np.empty(len(starts), np.uint32)
    for i in order[:n_long]:
        out[i] = zlib.crc32(data[starts[i]:ends[i]])
    rest = order[n_long:]
    at, crc = starts[rest], np.full(len(rest), 0xFFFFFFFF, np.uint32)
    # Spans are sorted by length, so those with a byte left are the first ones.
    left = len(rest) - np.searchsorted(lengths[rest][::-1], np.arange(1, LONG_SPAN + 1))
    for k, n in enumerate(left[left > 0]):
        crc[:n] = _BYTES[(crc[:n] ^ data[at[:n] + k]) & 0xFF] ^ crc[:n] >> 8
    out[rest] = ~crc
    return out


def join(first: np.ndarray, second: np.ndarray, second_length: np.ndarray) -> np.ndarray:
    """The CRC-32 of strings put together, from those of their two parts."""
    crc = np.array(np.broadcast_to(first, np.shape(second)), np.uint32)
    lengths = np.asarray(second_length)
    for k in range(int(lengths.max(initial=0)).bit_length()):
        moved = (lengths >> k & 1).astype(bool)
        crc[moved] = _apply(_SHIFTS[k], crc[moved])
    return crc ^ second
