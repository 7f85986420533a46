"""Cut texts into the pieces that byte-pair tokenizers encode one by one.

The pieces follow from the kinds of neighbouring characters, so a whole batch
is cut with array operations.  Equal pieces are found by hash and encoded once.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

from payrisk.llm.text import span_hashes

SPACE, LETTER, NUMBER, OTHER = range(4)

#: Code points with Unicode's White_Space property.
WHITE_SPACE = (*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F,
               0x3000)

#: Texts with these need the tokenizer's own rules: English contractions and the strings of special tokens.
SPECIAL = re.compile(r"'(?:[stmd]|re|ve|ll)|<\|")

#: Characters handled at once; a longer text is handled alone.
CHUNK_CHARS = 1 << 19


@lru_cache(maxsize=1)
def kinds() -> np.ndarray:
    """The kind of each code point."""
    kind = np.full(0x110000, OTHER, np.uint8)
    for code in range(0x110000):
        group = unicodedata.category(chr(code))[0]
        if group in "LN":
            kind[code] = LETTER if group == "L" else NUMBER
    kind[list(WHITE_SPACE)] = SPACE
    return kind


class Pieces:
    """The pieces of some texts: each distinct one once, and each text as numbers of distinct pieces."""

    def __init__(self, texts: list[str], codes: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        keys = span_hashes(codes, starts, ends, letters=None)
        _, first, self.number = np.unique(keys, return_index=True, return_inverse=True)
        self.starts, self.ends, self.codes = starts[first], ends[first], codes
        self.first = np.searchsorted(starts, offsets)
        self.whole = "".join(texts)

    def distinct(self, which: np.ndarray | None = None) -> list[str]:
        starts, ends = (self.starts, self.ends) if which is None else (self.starts[which], self.ends[which])
        whole = self.whole
        return [whole[a:b] for a, b in zip(starts.tolist(), ends.tolist())]

    def counts(self) -> np.ndarray:
        return np.bincount(self.number, minlength=len(self.starts))

    def of_text(self, i: int) -> list[int]:
        return self.number[self.first[i]:self.first[i + 1]].tolist()


def _classes(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Code points and kinds of the joined texts, where each text begins, and whether a text begins at a character."""
    codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    offsets = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) for t in texts], out=offsets[1:])
    begins = np.zeros(len(codes) + 1, bool)
    begins[offsets] = True
    return codes, kinds()[codes], offsets, begins


def word_pieces(texts: list[str]) -> Pieces:
    """Runs of letters, single digits and runs of other signs; white space separates."""
    codes, kind, offsets, begins = _classes(texts)
    change = begins.copy()
    change[1:-1] |= (kind[1:] != kind[:-1]) | (kind[1:] == NUMBER)
    edges = np.flatnonzero(change)
    starts, ends = edges[:-1], edges[1:]
    seen = kind[starts] != SPACE if len(codes) else np.zeros(0, bool)
    return Pieces(texts, codes, offsets, starts[seen], ends[seen])


def spaced_pieces(texts: list[str]) -> Pieces:
    """Runs of letters, of numbers or of other signs, each with a space before it, and the white space between."""
    codes, kind, offsets, begins = _classes(texts)
    if not len(codes):
        return Pieces(texts, codes, offsets, np.zeros(0, np.int64), np.zeros(0, np.int64))
    space, plain = kind == SPACE, codes == 0x20
    start = begins[:-1].copy()
    before_word = np.zeros(len(codes), bool)  # the last white space before a word is a piece, or part of the word's
    before_word[:-1] = space[:-1] & ~space[1:] & ~begins[1:-1]
    start |= before_word
    start[1:] |= (kind[1:] != kind[:-1]) & (space[1:] | ~plain[:-1])
    edges = np.append(np.flatnonzero(start), len(codes))
    return Pieces(texts, codes, offsets, edges[:-1], edges[1:])


def string_chunks(column: pa.Array, size: int = CHUNK_CHARS) -> Iterator[tuple[int, list[str]]]:
    """Runs of whole rows of a text column with about ``size`` characters, each with its first row; null is empty."""
    first, total, rows = 0, 0, []
    for i, value in enumerate(column):
        text = value.as_py() or ""
        if rows and total + len(text) > size:
            yield first, rows
            first, total, rows = i, 0, []
        rows.append(text)
        total += len(text)
    if rows:
        yield first, rows
