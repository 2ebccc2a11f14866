"""Hash the words of many texts at once with numpy.

A text column arrives from Spark as one byte buffer. Every byte gets a random
64-bit value, and a polynomial over these values hashes each run of word bytes
from two running sums, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

WHITE_SPACE = b" \t\n\x0b\x0c\r"
# Texts are hashed in slices of about this many bytes, so that the working
# arrays stay small whatever the batch holds. Only a longer text exceeds it.
SLICE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def scramble(x: np.ndarray) -> np.ndarray:
    """Mix 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def byte_values(separators: bytes) -> np.ndarray:
    """A value per byte: 0 for separators, A-Z valued as a-z."""
    values = scramble(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
    values[65:91] = values[97:123]
    values[list(separators)] = 0
    return values


_EXACT = scramble(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)


_WORDS = byte_values(WHITE_SPACE)
_FOLDED = (byte_values(b""), scramble(byte_values(b"")))


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    ones = np.ones(size, np.uint64)
    up, down = ones * _BASE, ones * _BASE_INVERSE
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def text_slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into (first row, bytes, text offsets within the bytes); null texts are empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every word, word offsets per text) for texts laid end to end in ``data``."""
    n = len(data)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    value = values[data]
    inside = value != 0
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < n)]  # a text's end also ends a word
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    begin, end = np.flatnonzero(begins), np.flatnonzero(ends)
    return _span_hashes(value, begin, end + 1), np.searchsorted(begin, offsets)


def _span_hashes(value: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each ``value[begin:end]`` (none empty), the same wherever the span lies."""
    up, down = _powers(1 << max(20, (len(value) - 1).bit_length()))
    value = value * up[:len(value)]
    total = np.cumsum(value, dtype=np.uint64)
    hashes = (total[end - 1] - total[begin] + value[begin]) * down[begin]
    return scramble(hashes + (end - begin).astype(np.uint64) * _BASE)


def word_spans_hash(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each ``data[begin:end]``, upper and lower case kept apart."""
    return _span_hashes(_EXACT[data], begin, end)


def line_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """(text, line in it, characters, two hashes) of every line that is not blank.

    White space around a line does not count, nor does the case of A-Z.
    """
    newline = np.flatnonzero(data == 10)
    start = np.sort(np.concatenate([offsets[:-1], newline + 1]))
    end = np.sort(np.concatenate([newline, offsets[1:]]))
    lines = 1 + np.diff(np.searchsorted(newline, offsets))
    text = np.repeat(np.arange(len(lines)), lines)
    number = np.arange(len(text)) - np.repeat(np.cumsum(lines) - lines, lines)
    ink = np.flatnonzero(_WORDS[data])
    first, last = np.searchsorted(ink, start), np.searchsorted(ink, end) - 1
    some = np.flatnonzero(last >= first)
    if not len(some):
        return (np.zeros(0, np.int64),) * 5
    start, end = ink[first[some]], ink[last[some]] + 1
    characters = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    return (text[some], number[some], characters[end] - characters[start],
            *(_span_hashes(values[data], start, end).astype(np.int64) for values in _FOLDED))
