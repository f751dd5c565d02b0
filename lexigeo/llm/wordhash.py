"""Vectorised word hashing over the UTF-8 buffers of Arrow string columns.

Tasks that shingle or fingerprint whole texts call these helpers once per slice
of an Arrow batch, so the per-word work is a handful of numpy passes and never
a Python loop over words.  Words are runs of bytes other than space, tab, line
feed, vertical tab, form feed and carriage return, with A-Z lower-cased.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20
SLICE_ROWS = 1023  # a text's number within its slice fits 10 bits
LONG_WORD = 2048

_MULT = np.uint64(0x9E3779B97F4A7C15)
_MIX1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX2 = np.uint64(0x94D049BB133111EB)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_TAIL_MASK = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [2**64 - 1], dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser."""
    x = (x ^ (x >> np.uint64(30))) * _MIX1
    x = (x ^ (x >> np.uint64(27))) * _MIX2
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """The words of consecutive texts: ``row_start[r]:row_start[r + 1]`` are those of text ``r``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    row_start: np.ndarray


def text_slices(column: pa.Array | pa.ChunkedArray, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of whole texts of about ``max_bytes``.

    Yields ``(first row, row count, bytes, offsets)`` for at most ``SLICE_ROWS``
    rows at a time; a null text is empty and a text longer than the limit is a
    slice of its own.
    """
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    base = 0
    for chunk in chunks:
        chunk = chunk.cast(pa.large_string()).fill_null("")
        n = len(chunk)
        _, offs, data = chunk.buffers()
        offsets = np.frombuffer(offs, dtype=np.int64)[chunk.offset : chunk.offset + n + 1] if n else np.zeros(1, np.int64)
        buf = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
        i = 0
        while i < n:
            j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + max_bytes, side="right")) - 1)
            j = min(j, i + SLICE_ROWS)
            yield base + i, j - i, buf[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]
            i = j
        base += n


def hash_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Split the texts into words and hash each lower-cased word to 64 bits."""
    n = len(data)
    low = np.zeros(n + 8, dtype=np.uint8)
    low[:n] = _LOWER[data]
    solid = np.ones(n + 1, dtype=bool)
    solid[:n] = ~_SPACE[data]
    solid[n] = False
    first = solid[:n].copy()
    if n:
        first[1:] &= ~solid[: n - 1]
        cut = offsets[:-1][offsets[:-1] < n]
        first[cut] = solid[cut]
    start = np.flatnonzero(first)
    stop = solid[:n] & ~solid[1:]
    cut = offsets[1:][offsets[1:] > 0] - 1
    stop[cut] = solid[cut]
    end = np.flatnonzero(stop) + 1
    return Words(low, start, end, _hash_spans(low, start, end), np.searchsorted(start, offsets))


def _hash_spans(low: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    eight = np.ndarray(shape=(len(low) - 7,), dtype="<u8", buffer=low, strides=(1,))
    length = end - start
    out = length.astype(np.uint64) * _MULT
    live = np.flatnonzero(length <= LONG_WORD)
    at, left = start[live], length[live]
    while len(live):
        block = eight[at] & _TAIL_MASK[np.minimum(left, 8)]
        out[live] = mix((out[live] ^ block) * _MULT)
        more = left > 8
        live, at, left = live[more], at[more] + 8, left[more] - 8
    for i in np.flatnonzero(length > LONG_WORD):
        digest = hashlib.blake2b(low[start[i] : end[i]].tobytes(), digest_size=8).digest()
        out[i] = np.frombuffer(digest, dtype="<u8")[0]
    return out


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``size``-word shingles of every text of a slice as 54-bit hashes, sorted by text and hash.

    A text with fewer words has its whole word sequence as its one shingle, an
    empty text has none.  Returns ``(text number, hash)`` arrays.
    """
    n = len(words.hash)
    row = np.repeat(np.arange(len(words.row_start) - 1), np.diff(words.row_start))
    after = words.row_start[row + 1] - np.arange(n)
    pos = np.flatnonzero((after >= size) | (np.arange(n) == words.row_start[row]))
    width = np.minimum(after[pos], size)
    h = width.astype(np.uint64)
    padded = np.concatenate([words.hash, np.zeros(size, np.uint64)])
    short = np.flatnonzero(width < size)
    for k in range(size):
        part = padded[pos + k]
        part[short[width[short] <= k]] = 0
        h = (h ^ (h >> np.uint64(29))) * _MIX1 + part
    key = np.sort((row[pos].astype(np.uint64) << np.uint64(54)) | (mix(h) >> np.uint64(10)))
    key = key[np.concatenate([[True], key[1:] != key[:-1]])] if len(key) else key
    return (key >> np.uint64(54)).astype(np.int64), (key & np.uint64((1 << 54) - 1)).astype(np.int64)
