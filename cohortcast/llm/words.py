"""Word splitting and hashing of whole text columns with NumPy.

Texts arrive as Arrow string arrays, whose bytes lie in one buffer. Words are
found and hashed in that buffer without creating a Python object per word, so a
task reads tens of megabytes of text per second in bounded memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_BLOCK_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A 256-entry mask that is true for the bytes in the inclusive ``ranges``."""
    mask = np.zeros(256, dtype=bool)
    for low, high in ranges:
        mask[low:high + 1] = True
    return mask


# Words between ASCII white space; words of ASCII letters, digits and all other characters.
SPACED = ~byte_set((0x20, 0x20), (0x09, 0x0D))
ALPHANUMERIC = byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32


class Words(NamedTuple):
    """Words of a text column: byte spans, hashes, and each row's first word (one entry more than rows)."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    rows: np.ndarray
    bytes: np.ndarray
    offsets: np.ndarray


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with at most ``size`` bytes of text, or one longer row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = text_buffer(batch[column])[1][1:]
        row = 0
        while row < batch.num_rows:
            before = ends[row - 1] if row else 0
            stop = max(row + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(row, stop - row)
            row = stop


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each row's offset in them; null is empty."""
    texts = texts.fill_null("")
    if pa.types.is_large_string(texts.type):
        texts = texts.cast(pa.string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[offsets[0]:offsets[-1]], offsets - offsets[0]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values so that any part of them is a good hash."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> list[np.ndarray]:
    if len(_POWERS[0]) < n + 1:
        for i, base in enumerate((_BASE, _INVERSE)):
            table = np.full(n + 1, base, np.uint64)
            table[0] = 1
            _POWERS[i] = np.cumprod(table, dtype=np.uint64)
    return _POWERS


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; spans are ascending and don't overlap."""
    out = np.empty(len(starts), np.uint64)
    if not len(starts):
        return out
    cuts = np.unique(np.searchsorted(starts, np.arange(starts[0], starts[-1] + _BLOCK_BYTES + 1, _BLOCK_BYTES)))
    for a, b in zip(cuts[:-1], cuts[1:]):
        s, e = starts[a:b] - starts[a], ends[a:b] - starts[a]
        up, down = _powers(max(int(e[-1]), _BLOCK_BYTES))
        sums = np.zeros(e[-1] + 1, np.uint64)
        part = data[starts[a]:ends[b - 1]].astype(np.uint64)
        part += np.uint64(1)
        part *= up[:len(part)]
        np.cumsum(part, out=sums[1:])
        out[a:b] = (sums[e] - sums[s]) * down[s]
    return mix(out)


def split_words(texts: pa.Array, word_bytes: np.ndarray = SPACED, lower: bool = False) -> Words:
    """Find and hash all words of a text column; ``lower`` folds A-Z first."""
    data, offsets = text_buffer(texts)
    if lower:
        data = _LOWER[data]
    inside = word_bytes[data]
    first, last = inside.copy(), inside.copy()
    if len(data):
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        edges = offsets[(offsets > 0) & (offsets < len(data))]
        first[edges] = inside[edges]
        last[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Words(starts, ends, span_hashes(data, starts, ends), np.searchsorted(starts, offsets), data, offsets)


def hash_words(words: list[str]) -> np.ndarray:
    """The hashes that ``split_words`` gives to these words, one each."""
    array = pa.array(words, pa.string())
    data, offsets = text_buffer(array)
    return np.array([span_hashes(data[a:b], np.array([0]), np.array([b - a]))[0] if b > a else 0
                     for a, b in zip(offsets[:-1], offsets[1:])], dtype=np.uint64)


def shingle_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` consecutive words, regardless of row limits."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(hashes) - n + 1, np.uint64)
    for i in range(n):
        total = total * _BASE + hashes[i:len(hashes) - n + 1 + i]
    return mix(total)
