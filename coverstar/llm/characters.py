"""Represent a batch of texts as a flat array of code points, with words and lines as spans."""

from __future__ import annotations

import sys
import unicodedata
from dataclasses import dataclass
from enum import IntEnum
from functools import cache

import numpy as np
import pyarrow as pa

# The 64-bit golden ratio constant. It is odd, so it has an inverse modulo 2^64.
_HASH_BASE = 0x9E3779B97F4A7C15


class CharClass(IntEnum):
    """Character classes. The first two are letters, and the first four are token characters."""

    LOWER = 0
    UPPER = 1
    MARK = 2
    DIGIT = 3
    SPACE = 4
    STOP = 5
    SYMBOL = 6
    OTHER = 7


_CHAR_CLASS_BY_CATEGORY = {
    "Lu": CharClass.UPPER,
    "Lt": CharClass.UPPER,
    "L": CharClass.LOWER,
    "M": CharClass.MARK,
    "N": CharClass.DIGIT,
}
# ASCII whitespace, sentence terminators, and markup or decorative symbols.
_EXPLICIT_CHARS_BY_CLASS = {
    CharClass.SPACE: " \t\n\v\f\r",
    CharClass.STOP: ".!?。！？",
    CharClass.SYMBOL: "#*$%&|<>",
}


@dataclass(frozen=True)
class CodePointBatch:
    """Concatenated code points of all texts, each followed by a newline, and the start offset of each text."""

    codes: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> CodePointBatch:
        """Build a batch by decoding UTF-8, replacing invalid bytes with U+FFFD."""
        decoded = [text.decode(errors="replace") + "\n" for text in texts.to_pylist()]
        lengths = np.fromiter(map(len, decoded), np.int64)
        return cls(
            np.frombuffer("".join(decoded).encode("utf-32-le"), "<u4"),
            np.cumsum(lengths) - lengths,
        )

    def kinds(self) -> np.ndarray:
        return _build_char_class_table().take(self.codes)

    def lower_case(self) -> np.ndarray:
        return _build_lowercase_table().take(self.codes)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each position. Positions must be in ascending order."""
        return find_segment_indices(self.starts, positions)


class SpanHasher:
    """Computes the 64-bit polynomial hash of any span of an array from two prefix sums."""

    def __init__(self, codes: np.ndarray):
        self._sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(_powers(_HASH_BASE, len(codes)) * codes, out=self._sums[1:])
        self._unshift = _powers(pow(_HASH_BASE, -1, 1 << 64), len(codes))

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._unshift[starts]


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end offsets of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def find_segment_indices(starts: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the last start at or before each position. Positions must be in ascending order."""
    return np.repeat(
        np.arange(len(starts)),
        np.diff(np.searchsorted(positions, starts), append=len(positions)),
    )


def factorize_spans(
    codes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Dictionary-encode sorted, disjoint spans by exact content, assigning IDs in order of first occurrence."""
    offsets = np.append(np.column_stack([starts, ends]), len(codes)) * codes.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(codes)]
    spans_and_gaps = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
    return (
        spans_and_gaps.take(np.arange(len(starts)) * 2)
        .dictionary_encode()
        .indices.to_numpy()
    )


def factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Dictionary-encode pairs of 31-bit integers, assigning IDs in order of first occurrence."""
    return (
        pa.array(first.astype(np.int64) << 32 | second)
        .dictionary_encode()
        .indices.to_numpy()
    )


def duplicate_mask(ids: np.ndarray) -> np.ndarray:
    """Flag every occurrence of an ID after its first. IDs must be assigned in order of first occurrence."""
    return np.diff(np.maximum.accumulate(ids), prepend=-1) == 0


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


@cache
def _build_char_class_table() -> np.ndarray:
    @cache
    def get_char_class(category: str) -> int:
        return _CHAR_CLASS_BY_CATEGORY.get(
            category, _CHAR_CLASS_BY_CATEGORY.get(category[0], CharClass.OTHER)
        ).value

    table = np.fromiter(
        map(
            get_char_class,
            map(unicodedata.category, map(chr, range(sys.maxunicode + 1))),
        ),
        np.uint8,
    )
    for char_class, characters in _EXPLICIT_CHARS_BY_CLASS.items():
        table[list(map(ord, characters))] = char_class
    return table


@cache
def _build_lowercase_table() -> np.ndarray:
    """Build a lookup table mapping each code point to a single lowercase code point, so offsets stay valid."""
    table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    uppercase_codes = np.flatnonzero(_build_char_class_table() == CharClass.UPPER)
    table[uppercase_codes] = [ord(chr(code).lower()[0]) for code in uppercase_codes]
    return table
