"""Vectorised word handling over the raw UTF-8 bytes of a batch of texts.

A batch of texts is one byte buffer with offsets; words, their documents and
64-bit hashes come out of whole-array operations, so no Python object is made
per word.  Memory is a small multiple of the batch's text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))

# ASCII letters A-Z map to a-z, all other bytes to themselves.
ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[65:91] += 32

# Bytes that separate words: space, tab, line feed, vertical tab, form feed, return.
WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[32, 9, 10, 11, 12, 13]] = True


class Words(NamedTuple):
    """Words of a batch in text order."""

    doc: np.ndarray      # row of the batch each word belongs to
    start: np.ndarray    # first byte in the buffer
    end: np.ndarray      # one past the last byte
    hash: np.ndarray     # uint64, equal for equal words in any batch


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and its row offsets; null reads as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[
        column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    raw = np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]]
    return raw, offsets - offsets[0]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of uint64 values (a bijection)."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def _powers(base: np.uint64, count: int) -> np.ndarray:
    powers = np.full(count, base, dtype=np.uint64)
    if count:
        powers[0] = 1
    return np.multiply.accumulate(powers)


def split_words(raw: np.ndarray, offsets: np.ndarray) -> Words:
    """Words of every row: runs of bytes that are not white space.

    A word's hash is a polynomial in its bytes modulo 2**64, read off one running
    sum over the buffer, then mixed; its length enters as well.
    """
    gap = np.ones(len(raw) + len(offsets) + 1, dtype=bool)
    # One separator before each row keeps words from joining across rows.
    shift = np.repeat(np.arange(1, len(offsets)), np.diff(offsets))
    gap[np.arange(len(raw)) + shift] = WHITE_SPACE[raw]
    edges = np.flatnonzero(gap[1:] != gap[:-1]) + 1
    first, last = edges[0::2], edges[1::2]
    row_start = offsets[:-1] + np.arange(1, len(offsets))
    doc = np.searchsorted(row_start, first, side="right") - 1
    start, end = first - doc - 1, last - doc - 1
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(raw)), out=sums[1:])
    hashes = (sums[end] - sums[start]) * _powers(_INVERSE, len(raw) + 1)[start]
    return Words(doc, start, end, mix(hashes + (end - start).astype(np.uint64)))


def slices(raw: np.ndarray, offsets: np.ndarray, rows: int = 1024,
           size: int = 4 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a batch into runs of at most ``rows`` rows and about ``size`` bytes."""
    first = 0
    while first < len(offsets) - 1:
        fits = np.searchsorted(offsets, offsets[first] + size, side="right") - 1
        last = min(max(int(fits), first + 1), first + rows, len(offsets) - 1)
        yield first, raw[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def shingle_sets(words: Words, rows: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs of ``width`` words per row, as (row, hash) sorted by both.

    A row with fewer words has its whole sequence as its one shingle; a row
    without words has none.  At most 1,024 rows: a hash keeps its 54 leading bits
    so that row and hash sort as one number.
    """
    n = len(words.doc)
    counts = np.bincount(words.doc, minlength=rows)
    firsts = np.cumsum(counts) - counts
    left = (firsts + counts)[words.doc] - np.arange(n)
    padded = np.concatenate([words.hash, np.zeros(width, dtype=np.uint64)])
    mixed = np.full(n, np.uint64(width), dtype=np.uint64)
    for step in range(width):
        mixed *= np.uint64(0xD6E8FEB86659FD93)
        mixed += np.where(left > step, padded[step:step + n], np.uint64(0))
        mixed ^= mixed >> np.uint64(29)
    short = counts[words.doc] < width
    keep = (left >= width) | (short & (left == counts[words.doc]))
    keys = (words.doc[keep].astype(np.uint64) << np.uint64(54)) | (mix(mixed[keep]) >> np.uint64(10))
    keys.sort()
    if len(keys):
        keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])]
    return (keys >> np.uint64(54)).astype(np.int64), keys << np.uint64(10)
