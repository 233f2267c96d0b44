"""Whole texts as byte arrays: words, shingles and their hashes, many documents at a time.

The functions here run inside Arrow batches. A batch is cut into slices of
about ``SLICE`` bytes (one document at least), so that temporary arrays stay
small whatever the batch holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE = 1 << 18

#: ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True
#: Everything but ASCII letters, ASCII digits and the bytes of non-ASCII characters.
NOT_ALNUM = np.ones(256, bool)
NOT_ALNUM[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False
#: Lower-cases A-Z and leaves other bytes alone.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {base: np.ones(1, np.uint64) for base in (_BASE, _INVERSE)}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below n."""
    if len(_powers[base]) < n:
        steps = np.full(max(n, SLICE + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


class Slice(NamedTuple):
    """Some consecutive documents of a batch: rows [first, first + len(ends)) and their joined bytes."""

    first: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the offsets of its rows; null counts as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8), offsets


def slices(column: pa.Array, limit: int = SLICE) -> Iterator[Slice]:
    """Cut a text column into slices of at most ``limit`` bytes, or one longer document."""
    if not len(column):
        return
    data, offsets = text_buffer(column)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        last = min(last, len(column))
        base = offsets[first]
        yield Slice(first, data[base : offsets[last]], offsets[first:last] - base, offsets[first + 1 : last + 1] - base)
        first = last


class Words(NamedTuple):
    """Words of a slice: byte positions, document number within the slice, and 64-bit hash."""

    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray
    hash: np.ndarray


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Sums from which :func:`span_hashes` takes the hash of any span."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(_BASE, len(data)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the bytes in [start, end), equal for equal bytes wherever they stand."""
    return mix((sums[end] - sums[start]) * powers(_INVERSE, len(sums))[start] + (end - start).astype(np.uint64))


def words(part: Slice, separator: np.ndarray = WHITE, fold: np.ndarray = LOWER) -> Words:
    """Maximal runs of non-separator bytes; a word never crosses documents."""
    data = fold[part.data]
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~separator[data]
    begins, stops = inside.copy(), np.zeros(len(data) + 1, bool)
    begins[1:] &= ~inside[:-1]
    stops[1:] = inside[:-1] & ~inside[1:]
    filled = part.starts[part.starts < part.ends]
    begins[filled] = inside[filled]
    filled = filled[1:]
    stops[filled] |= inside[filled - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(stops)
    doc = np.searchsorted(part.ends, start, "right")
    return Words(start, end, doc, span_hashes(prefix_hashes(data), start, end))


def shingles(found: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Document number and hash of every run of n words; shorter documents give their whole sequence once."""
    count = len(found.doc)
    if not count:
        return found.doc, found.hash
    first = np.flatnonzero(np.r_[True, found.doc[1:] != found.doc[:-1]])
    length = np.diff(np.r_[first, count])
    hashes = np.zeros(count, np.uint64)
    for i in range(min(n, count)):
        step = np.uint64(pow(_BASE, n - i, 1 << 64))
        hashes[: count - i] += found.hash[i:] * step
    keep = np.zeros(count, bool)
    keep[: max(0, count - n + 1)] = found.doc[: max(0, count - n + 1)] == found.doc[n - 1 :]
    for i in first[length < n]:
        inside = found.hash[i : i + n][found.doc[i : i + n] == found.doc[i]]
        hashes[i] = sum(int(h) * pow(_BASE, 2 * n - j, 1 << 64) for j, h in enumerate(inside)) & (2**64 - 1)
        keep[i] = True
    return found.doc[keep], mix(hashes[keep])


def distinct(doc: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (document, hash) pairs, ordered by document and hash."""
    order = np.argsort(hashes)
    order = order[np.argsort(doc[order].astype(np.int32), kind="stable")]
    doc, hashes = doc[order], hashes[order]
    keep = np.ones(len(doc), bool)
    keep[1:] = (doc[1:] != doc[:-1]) | (hashes[1:] != hashes[:-1])
    return doc[keep], hashes[keep]
