"""Vectorised word and shingle hashes of text columns, on the bytes of an Arrow array.

A word is a run of bytes other than space and tab to carriage return, with A-Z lower-cased unless
``CASED_VALUES`` are asked for.
All words of a batch are hashed together, so there is no Python step per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C15)
FIRST, SECOND = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
# Bytes hashed at once; bounds the temporary arrays to a few hundred MB.
CHUNK_BYTES = 4 << 20


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * FIRST
    h = (h ^ (h >> np.uint64(27))) * SECOND
    return h ^ (h >> np.uint64(31))


def _byte_values(cased: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * BASE)
    if not cased:
        values[65:91] = values[97:123]
    values[[32, *range(9, 14)]] = 0
    return values


BYTE_VALUES, CASED_VALUES = _byte_values(cased=False), _byte_values(cased=True)


def chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string array into pieces of whole texts: (first row, bytes, text offsets).

    NULL counts as an empty text.  A text longer than ``size`` makes a piece of its own.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        last = min(last, len(texts))
        yield first, raw[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_hashes(raw: np.ndarray, offsets: np.ndarray, byte_values: np.ndarray = BYTE_VALUES) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words, and for each text where its words begin (one more at the end)."""
    values = byte_values[raw]
    inside = values != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(raw)]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    lengths = np.diff(starts, append=len(raw))
    position = np.arange(starts[0], len(raw)) - np.repeat(starts, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), BASE, np.uint64))
    values = values[starts[0] :] * powers[position]
    return mix(np.add.reduceat(values, starts - starts[0])), np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words within a text, and where each text's runs begin.

    A text with fewer words has one run, its whole word sequence; without words it has none.
    """
    if not len(words):
        return words, np.zeros(len(bounds), np.int64)
    count = np.diff(bounds)
    runs = np.where(count >= width, count - width + 1, (count > 0).astype(np.int64))
    out_bounds = np.concatenate([[0], np.cumsum(runs)])
    first = np.arange(out_bounds[-1]) - np.repeat(out_bounds[:-1] - bounds[:-1], runs)
    length = np.repeat(np.minimum(count, width), runs)
    total = length.astype(np.uint64)
    for k in range(width):
        there = length > k
        at = np.where(there, first + k, 0)
        total = total * FIRST + np.where(there, words[at], np.uint64(0))
        total ^= total >> np.uint64(29)
    return mix(total), out_bounds
