"""Whole texts inside Arrow functions: slices bounded by bytes, and words as 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20


def byte_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut a string column into row slices of about ``max_bytes``; nulls become empty texts.

    A row is never cut, so a longer text is a slice of its own.  Yields the first row's index too.
    """
    texts = texts.fill_null("")
    ends = text_offsets(texts)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(ends, ends[first] + max_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, texts.slice(first, last - first)
        first = last


def text_offsets(texts: pa.Array) -> np.ndarray:
    """Byte offsets of the texts in their buffer, one more than there are texts."""
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    if not len(texts):
        return np.zeros(1, np.int64)
    return np.frombuffer(texts.buffers()[1], width)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)


@cache
def _byte_tables() -> tuple[np.ndarray, np.ndarray]:
    """Which bytes belong to words, and a random number for each byte, the same for A-Z and a-z."""
    codes = np.arange(256)
    upper = (codes >= 65) & (codes <= 90)
    in_word = upper | (codes >= 97) & (codes <= 122) | (codes >= 48) & (codes <= 57) | (codes >= 128)
    values = np.random.Generator(np.random.PCG64(1)).integers(1, 1 << 63, 256, np.uint64)
    values[upper] = values[codes[upper] + 32]
    return in_word, values


@cache
def _place_values(n: int) -> np.ndarray:
    return np.random.Generator(np.random.PCG64(2)).integers(1, 1 << 63, n, np.uint64) | np.uint64(1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)
    return h ^ (h >> np.uint64(32))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The words of each text as hashes, and where each text's words begin (one entry more than texts).

    Words are runs of digits, letters and all characters beyond ASCII; A-Z count as a-z.
    """
    offsets = text_offsets(texts)
    if offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    table, values = _byte_tables()
    inside = table[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    begins[heads] = inside[heads]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    at = np.flatnonzero(inside)
    firsts = np.searchsorted(at, starts)
    place = at - np.repeat(starts, np.diff(np.append(firsts, len(at))))
    need = 1 << max(8, int(place.max()).bit_length())
    sums = np.add.reduceat(values[data[at]] * _place_values(need)[place], firsts)
    return mix(sums), np.searchsorted(starts, offsets)


def spans_sum(values: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between neighbouring entries of ``begins``."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[begins])
