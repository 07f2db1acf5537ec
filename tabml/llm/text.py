"""Vectorised text helpers for Arrow batches: flat UTF-8 bytes, words and 64-bit hashes.

A batch's texts are handled as one flat byte array with the offset where each
text begins, so that NumPy works on millions of bytes at a time. Null texts
count as empty ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text that are worked on at a time; a single longer text is still taken whole.
CHUNK_BYTES = 1 << 17

SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True

ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[ord("A") : ord("Z") + 1] += 32

MULTIPLIER = 0x9E3779B97F4A7C15


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values so that every input bit affects every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mix64(np.arange(1, 257, dtype=np.uint64) * np.uint64(MULTIPLIER))


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' UTF-8 bytes end to end, and their offsets (one more than there are texts)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column) or column.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    flat = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return flat, offsets - offsets[0]


def chunks(column: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, flat bytes, offsets) for runs of whole texts of about ``size`` bytes."""
    flat, offsets = flat_bytes(column)
    start = 0
    while start < len(offsets) - 1:
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1)
        yield start, end, flat[offsets[start] : offsets[end]], offsets[start : end + 1] - offsets[start]
        start = end


def word_bounds(flat: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word (a run without white space), and each text's first word (and the count)."""
    inside = ~SPACES[flat]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(flat))]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[edges] = inside[edges]
    ends[:-1] &= ~inside[1:]
    ends[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def word_hashes(flat: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    within = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    codes = BYTE_CODES[flat[within + np.repeat(starts, lengths)]]
    powers = np.cumprod(np.full(int(lengths.max()), MULTIPLIER, np.uint64))
    return mix64(np.add.reduceat(codes * powers[within], first) + lengths.astype(np.uint64))


def window_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` consecutive 64-bit values, by doubling the length of hashed runs."""
    if len(values) < length:
        return np.zeros(0, np.uint64)
    power, span, out, done = values, 1, None, 0
    rest = length
    while True:
        if rest & 1:
            if out is None:
                out = power
            else:
                n = len(values) - done - span + 1
                out = out[:n] * np.uint64(pow(MULTIPLIER, span, 1 << 64)) + power[done : done + n]
            done += span
        rest >>= 1
        if not rest:
            return mix64(out[: len(values) - length + 1])
        n = len(power) - span
        power = power[:n] * np.uint64(pow(MULTIPLIER, span, 1 << 64)) + power[span : span + n]
        span *= 2


def contained(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are among ``known``, which is sorted."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values
