"""Vectorised reading of text columns: Arrow batches to bytes, words and hashes.

The operators that hash every word of a corpus work on the raw UTF-8 bytes of
an Arrow batch.  A word's 64-bit hash is a polynomial in its bytes, taken from
running sums over the whole buffer, so a batch costs a few array operations
instead of a Python step for each word.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes that separate words: space, tab, line feed, vertical tab, form feed and carriage return.
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Bytes with A-Z in lower case; all others, and so all of UTF-8 beyond ASCII, unchanged.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

#: Bytes of text handled at once; a longer text is handled alone.
CHUNK_BYTES = 1 << 20

_BASE, _STEP = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93


#: glibc keeps freed blocks below a size that rises with use, so workers that stay between tasks would only grow.
#: This fixes the size; other C libraries have no such setting.
_M_MMAP_THRESHOLD, _RETURNED_BYTES = -3, 1 << 18
if hasattr(ctypes.CDLL(None), "mallopt"):
    ctypes.CDLL(None).mallopt(_M_MMAP_THRESHOLD, _RETURNED_BYTES)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection, so distinct values stay distinct)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(_STEP)
    x = x ^ (x >> np.uint64(29))
    x = x * np.uint64(_STEP)
    return x ^ (x >> np.uint64(32))


_LETTER = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _powers(base: int, n: int) -> np.ndarray:
    """Powers 0 to n-1 modulo 2**64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


#: Bytes whose powers are tabled; the powers of later bytes are products of two.
_ROW = 1 << 16
_INVERSE = pow(_BASE, -1, 1 << 64)
_IN_ROW, _IN_ROW_INVERSE = _powers(_BASE, _ROW), _powers(_INVERSE, _ROW)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, letters: np.ndarray | None = _LETTER) -> np.ndarray:
    """64-bit hashes of the spans ``data[start:end]`` of bytes; equal spans have equal hashes.

    Without ``letters``, a value for each byte, ``data`` may hold code points.
    """
    if not len(starts):
        return np.zeros(0, np.uint64)
    rows = len(data) // _ROW + 1
    total = np.zeros(len(data) + 1, np.uint64)
    for row, power in enumerate(_powers(pow(_BASE, _ROW, 1 << 64), rows)):
        part = data[row * _ROW:(row + 1) * _ROW]
        values = part + np.uint64(1) if letters is None else letters[part]
        np.multiply(values * _IN_ROW[:len(part)], power, out=total[row * _ROW + 1:row * _ROW + 1 + len(part)])
    np.cumsum(total, out=total)
    inverse = _IN_ROW_INVERSE[starts % _ROW] * _powers(pow(_INVERSE, _ROW, 1 << 64), rows)[starts // _ROW]
    return mix((total[ends] - total[starts]) * inverse + (ends - starts).astype(np.uint64))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of each run of ``size`` neighbouring hashes."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = hashes[:n].copy()
    for i in range(1, size):
        out *= np.uint64(_BASE)
        out += hashes[i:i + n]
    return mix(out)


class Texts:
    """Some neighbouring rows of a text column as bytes; null texts are empty.

    ``offsets`` has the byte where each text begins and, last, the end.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, first: int):
        self.data, self.offsets, self.first = data, offsets, first

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def words(self, lower: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Hash, first byte and end byte of each word, and where each text's words begin in these."""
        data = LOWER[self.data] if lower else self.data
        edge = np.zeros(len(data) + 2, np.int8)
        edge[1:-1] = ~SPACE[data]
        step = np.diff(edge)
        cuts = self.offsets[1:-1]
        cuts = cuts[(cuts > 0) & (cuts < len(data))]
        joined = np.unique(cuts[(edge[cuts] == 1) & (edge[cuts + 1] == 1)])  # words that touch across two texts
        starts, ends = np.flatnonzero(step == 1), np.flatnonzero(step == -1)
        if len(joined):
            starts, ends = np.sort(np.append(starts, joined)), np.sort(np.append(ends, joined))
        return span_hashes(data, starts, ends), starts, ends, np.searchsorted(starts, self.offsets)

    def sums(self, flags: np.ndarray) -> np.ndarray:
        """For each text, the sum of a value given for each byte."""
        total = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=total[1:])
        return np.diff(total[self.offsets])


def text_chunks(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Texts]:
    """Cut a text column into runs of whole rows of about ``chunk_bytes``."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + chunk_bytes, side="right")) - 1
        last = min(max(last, first + 1), n)
        yield Texts(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first], first)
        first = last
