"""Words and word shingles of Arrow text columns as numpy arrays.

A word is a maximal run of characters other than space and the controls
0x09-0x0D.  Those separators are single bytes in UTF-8, so words are found and
hashed on the raw bytes of a whole batch at once, without making strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
SLICE_BYTES = 1 << 20

_rng = np.random.default_rng(20240607)
_BYTE_VALUE = _rng.integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_VALUE_FOLDED = _BYTE_VALUE.copy()
_BYTE_VALUE_FOLDED[65:91] = _BYTE_VALUE[97:123]
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_BASE = 0x9E3779B97F4A7C15
_PLACE = _rng.integers(1, 2**63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that each output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, grown on demand."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) <= n:
            size = max(n + 1, SLICE_BYTES + 1)
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
                factors = np.full(size, base, np.uint64)
                factors[0] = 1
                setattr(cls, name, np.cumprod(factors, dtype=np.uint64))
        return cls.up, cls.down


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the offsets of its rows in them; null rows are empty."""
    if column.null_count:
        column = column.fill_null("")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if len(column) == 0 or offsets is None:
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``size`` bytes of text, or one longer row."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        _, offsets = text_bytes(batch.column(column))
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
            yield batch.slice(at, end - at)
            at = end


class Words(NamedTuple):
    raw: np.ndarray  # bytes of all rows
    start: np.ndarray  # first byte of each word
    end: np.ndarray  # byte after each word
    row: np.ndarray  # index of each row's first word, and the number of words


def words_of(column: pa.Array) -> Words:
    raw, offsets = text_bytes(column)
    inside = np.zeros(len(raw) + 1, bool)
    inside[:-1] = ~_IS_SPACE[raw]
    before = np.concatenate(([False], inside[:-1]))
    before[offsets] = False
    start = np.flatnonzero(inside & ~before)
    after = np.concatenate((inside[1:], [False]))
    after[offsets[offsets > 0] - 1] = False
    end = np.flatnonzero(inside & ~after) + 1
    return Words(raw, start, end, np.searchsorted(start, offsets))


def word_hashes(words: Words, fold_case: bool = True) -> np.ndarray:
    """A 64-bit hash per word; with ``fold_case``, A-Z count as a-z."""
    values = (_BYTE_VALUE_FOLDED if fold_case else _BYTE_VALUE)[words.raw]
    up, down = _Powers.upto(len(values))
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=total[1:])
    return mixed((total[words.end] - total[words.start]) * down[words.start])


def sequence_hashes(hashed: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash per sequence of word hashes, from ``start`` to before ``end``."""
    up, down = _Powers.upto(len(hashed))
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashed * up[: len(hashed)], dtype=np.uint64)))
    return mixed((total[end] - total[start]) * down[start])


def shingle_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of every row, joined, and the rows' offsets in them.

    A shingle is five consecutive words, A-Z folded; a row with fewer words
    has its whole word sequence as its only shingle, a row without words none.
    """
    words = words_of(column)
    hashed = word_hashes(words)
    n = len(hashed)
    counts = np.diff(words.row)
    padded = np.concatenate((hashed, np.zeros(SHINGLE_WORDS, np.uint64)))
    last = np.repeat(words.row[1:], counts)  # end of the row of each word
    at = np.arange(n)
    total = np.zeros(n, np.uint64)
    for k in range(SHINGLE_WORDS):
        total += np.where(at + k < last, padded[k : n + k] * _PLACE[k], np.uint64(0))
    first = np.repeat(words.row[:-1], counts)
    whole = (at + SHINGLE_WORDS <= last) | (at == first)
    row_of = np.repeat(np.arange(len(counts)), counts)[whole]
    shingles = mixed(total[whole])
    bounds = np.searchsorted(row_of, np.arange(len(counts) + 1))
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a > 1:
            shingles[a:b].sort()
    fresh = np.ones(len(shingles), bool)
    fresh[1:] = shingles[1:] != shingles[:-1]
    fresh[bounds[:-1][bounds[:-1] < len(shingles)]] = True
    kept = np.concatenate(([0], np.cumsum(fresh)))
    return shingles[fresh], kept[bounds]
