"""Words of whole text columns as flat numpy arrays.

Tasks that need every word of a corpus cannot afford a Python object per
word. This module finds the words of an Arrow text column directly in its
UTF-8 buffer and gives each a 64-bit fingerprint, so later steps (shingles,
windows, vocabulary lookups) are array operations. Two different words, or
windows of words, share a fingerprint with a chance of about 2^-60.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2_000_000
_HASH_BYTES = 500_000
_STEP = 0x9E3779B97F4A7C15 | 1
_BASE = np.uint64(0xD1342543DE82EF95)

WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
BETWEEN_WORDS = ~WHITE_SPACE
LETTERS_DIGITS = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])


@dataclass
class Words:
    """Words of several rows: byte spans in `data`, fingerprints, and each row's first word."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    prints: np.ndarray
    first: np.ndarray
    row_bytes: np.ndarray

    @property
    def row_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def chunks(batch: pa.RecordBatch, text: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of `batch` holding at most `limit` bytes of text each, or one row if that row is longer."""
    sizes = pc.fill_null(pc.binary_length(batch.column(batch.schema.get_field_index(text))), 0)
    total = np.cumsum(np.asarray(sizes, dtype=np.int64))
    start = 0
    while start < batch.num_rows:
        before = total[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(total, before + limit, "right")))
        yield batch.slice(start, end - start)
        start = end


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all rows and the offset of each row in them; null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    raw = column.buffers()[2]
    if raw is None or len(offsets) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def read_words(column: pa.Array, word_bytes: np.ndarray, lower: bool = False) -> Words:
    """Maximal runs of `word_bytes` within each row; `lower` folds A-Z to a-z in the fingerprints."""
    data, row_bytes = text_bytes(column)
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = word_bytes[data]
    row_start = np.zeros(len(data) + 1, bool)
    row_start[row_bytes] = True
    begins = inside[:-1].copy()
    begins[1:] &= ~inside[:-2] | row_start[1:-1]
    finishes = inside[:-1] & (~inside[1:] | row_start[1:])
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    prints = _fingerprints(data, starts, ends, _weights(word_bytes, lower))
    return Words(data, starts, ends, prints, np.searchsorted(starts, row_bytes), row_bytes)


def _weights(word_bytes: np.ndarray, lower: bool) -> np.ndarray:
    weights = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
    if lower:
        weights[ord("A") : ord("Z") + 1] = weights[ord("a") : ord("z") + 1]
    return np.where(word_bytes, weights, np.uint64(0))


_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < size:
        tables = []
        for step in (_STEP, pow(_STEP, -1, 2**64)):
            table = np.full(max(size, _HASH_BYTES // 2), step, np.uint64)
            table[0] = 1
            tables.append(np.cumprod(table, dtype=np.uint64))
        _powers = tables[0], tables[1]
    return _powers


def _fingerprints(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Sum of byte weight times a power of the position in the word, mixed."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        base = int(starts[i])
        j = max(i + 1, int(np.searchsorted(ends, base + _HASH_BYTES, "right")))
        up, down = _power_tables(int(ends[j - 1]) - base)
        values = weights[data[base : ends[j - 1]]]
        values *= up[: len(values)]
        at = starts[i:j] - base
        out[i:j] = np.add.reduceat(values, at) * down[at]
        i = j
    return mix(out)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def window_prints(prints: np.ndarray, width: int) -> np.ndarray:
    """Fingerprint of prints[i : i + width] for every i that has a whole window."""
    count = len(prints) - width + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total, covered, block, size, rest = np.zeros(count, np.uint64), 0, prints, 1, width
    while rest:
        power = np.uint64(pow(int(_BASE), size, 2**64))
        if rest & 1:
            total = total * power + block[covered : covered + count]
            covered += size
        rest >>= 1
        if rest:
            block = block[:-size] * power + block[size:]
            size *= 2
    return mix(total)


def whole_windows(words: Words, width: int) -> np.ndarray:
    """Positions i whose window of `width` words lies within one row."""
    row = words.row_of
    if len(row) < width:
        return np.zeros(0, np.int64)
    return np.flatnonzero(row[: len(row) - width + 1] == row[width - 1 :])


def code_points(words: Words) -> np.ndarray:
    """Number of characters before each byte of the chunk."""
    before = np.zeros(len(words.data) + 1, np.int64)
    np.cumsum((words.data & 0xC0) != 0x80, out=before[1:])
    return before


def lists(values: np.ndarray, counts: np.ndarray, kind: pa.DataType) -> pa.Array:
    """An Arrow list column whose rows take `counts` consecutive values each."""
    offsets = np.zeros(len(counts) + 1, np.int32)
    np.cumsum(counts, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))


def joined(words: Words, keep: np.ndarray) -> pa.Array:
    """The kept words of each row joined by one space."""
    starts, ends, row = words.starts[keep], words.ends[keep], words.row_of[keep]
    more = np.append(row[1:] == row[:-1], False)[: len(row)]
    data = np.append(words.data, np.uint8(0))
    data[ends[more]] = 0x20
    used = np.zeros(len(data) + 1, np.int8)
    used[starts] += 1
    np.add.at(used, ends + more, -1)
    sizes = np.bincount(row, weights=ends + more - starts, minlength=len(words.first) - 1)
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    text = data[np.cumsum(used[:-1], dtype=np.int8) > 0]
    return pa.LargeStringArray.from_buffers(len(sizes), pa.py_buffer(offsets), pa.py_buffer(text)).cast(pa.string())


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Positions start, start + 1, ... of all spans, one after the other."""
    return np.arange(int(sizes.sum())) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def span_prints(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Fingerprints of the adjoining spans of `data` that begin at `starts`."""
    return _fingerprints(data, starts, np.append(starts[1:], len(data)), _weights(np.ones(256, bool), False))
