"""Vectorised text primitives over Arrow string columns.

A batch of texts is one long byte array with offsets, so tokenising and hashing
run as a few numpy passes over the whole batch instead of once per word.
Words are runs of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; only A-Z are lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are handled in groups of about this many bytes, which bounds a task's memory.
CHUNK_BYTES = 1 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

#: An odd multiplier has an inverse modulo 2**64, so any slice of a prefix sum can be shifted to position 0.
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)

_powers: dict[int, np.ndarray] = {}


def powers_of(base: int, length: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below at least ``length``; kept for the next call."""
    known = _powers.get(base)
    if known is None or len(known) < length:
        known = np.full(max(length, CHUNK_BYTES) + 1, base, dtype=np.uint64)
        known[0] = 1
        np.multiply.accumulate(known, out=known)
        _powers[base] = known
    return known


def mix64(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (splitmix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and its offsets (one more than rows). Null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or not len(texts) or bounds[-1] == bounds[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Split a batch at row borders into groups of about ``size`` bytes: (first row, end row, bytes, offsets).

    A text longer than that forms a group of its own; no text is ever cut.
    """
    data, bounds = byte_view(texts)
    first = 0
    while first < len(texts):
        end = int(np.searchsorted(bounds, bounds[first] + size, side="right")) - 1
        end = min(max(end, first + 1), len(texts))
        yield first, end, data[bounds[first] : bounds[end]], bounds[first : end + 1] - bounds[first]
        first = end


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and for each text the index of its first word (one more than texts)."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    np.logical_not(IS_SPACE[data], out=inside[1:-1])
    border = np.zeros(len(data) + 1, dtype=bool)
    border[bounds] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | border[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | border[1:])) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word with A-Z lower-cased, and the first-word index of each text."""
    starts, ends, first = word_spans(data, bounds)
    prefix = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((LOWER[data].astype(np.uint64) + np.uint64(1)) * powers_of(BASE, len(data))[: len(data)], out=prefix[1:])
    return mix64((prefix[ends] - prefix[starts]) * powers_of(BASE_INVERSE, len(data))[starts]), first


def shingle_sets(texts: pa.Array, width: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """For groups of rows: the first row, and each text's sorted distinct hashes of ``width`` words in a row.

    A text with fewer words has its whole sequence as its one shingle; one
    without words has none.
    """
    seeds = mix64(np.arange(1, width + 2, dtype=np.uint64) * np.uint64(BASE)) | np.uint64(1)
    for row, _, data, bounds in chunks(texts):
        words, first = word_hashes(data, bounds)
        counts = np.diff(first)
        position = np.arange(len(words))
        begin, end = np.repeat(first[:-1], counts), np.repeat(first[1:], counts)
        total = np.minimum(end - position, width).astype(np.uint64) * seeds[width]
        for step in range(width):
            usable = position + step < end
            total[usable] += words[position[usable] + step] * seeds[step]
        whole = (position + width <= end) | (position == begin)
        hashes, kept = mix64(total[whole]), np.concatenate([[0], np.cumsum(whole)])[first]
        yield row, [np.unique(hashes[a:b]) for a, b in zip(kept[:-1], kept[1:], strict=True)]
