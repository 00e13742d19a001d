"""Vectorised hashes of the bytes and words of Arrow string columns.

All hashes are polynomial: with prefix sums ``c`` of ``value[i] * base**i`` the
hash of any stretch ``[a, b)`` is ``(c[b] - c[a]) * base**-a`` modulo 2**64, so a
whole column is hashed by a handful of numpy operations and no text becomes a
Python object.  Values are drawn at random once per byte, with fixed seeds, so
every task and every rerun computes the same hashes.

Modulo 2**64, long strings of a regular pattern can collide, so byte strings
longer than ``DIGEST_ABOVE`` get an ordinary digest instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

DIGEST_ABOVE = 48
SLICE_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15

_rng = np.random.default_rng(20_231)
BYTE_VALUES = _rng.integers(0, 2**64, 256, dtype=np.uint64)
FOLDED_VALUES = BYTE_VALUES.copy()
FOLDED_VALUES[ord("A"):ord("Z") + 1] = BYTE_VALUES[ord("a"):ord("z") + 1]
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_powers: dict[str, np.ndarray] = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """``base**i`` and ``base**-i`` for ``i < n``."""
    if "up" not in _powers or _powers["up"].size < n:
        size = max(n, SLICE_BYTES + 1)
        for name, base in (("up", BASE), ("down", pow(BASE, -1, 2**64))):
            column = np.full(size, base, np.uint64)
            column[0] = 1
            _powers[name] = np.multiply.accumulate(column)
    return _powers["up"][:n], _powers["down"][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def prefix_sums(values: np.ndarray) -> np.ndarray:
    sums = np.zeros(values.size + 1, np.uint64)
    np.cumsum(values * powers(values.size)[0], out=sums[1:])
    return sums


def stretch_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each ``[start, end)`` of the values behind ``sums``; depends on content and length only."""
    down = powers(sums.size)[1]
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64) * np.uint64(BASE))


def byte_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """Hash of each ``[start, end)`` of ``data``, whatever its pattern; ``fold_case`` lower-cases A-Z."""
    hashes = stretch_hashes(prefix_sums((FOLDED_VALUES if fold_case else BYTE_VALUES)[data]), starts, ends)
    for k in np.flatnonzero(ends - starts > DIGEST_ABOVE):
        text = data[starts[k]:ends[k]].tobytes()
        hashes[k] = xxhash.xxh3_64_intdigest(text.lower() if fold_case else text)
    return hashes


def string_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the offsets of its texts in them (null: empty)."""
    column = column.fill_null("")
    if len(column) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    wide = pa.types.is_large_string(column.type)
    offsets = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    data = np.empty(0, np.uint8) if data is None else np.frombuffer(data, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES,
           rows: int = 4096) -> Iterator[pa.RecordBatch]:
    """Cut batches into pieces of up to ``rows`` rows with about ``limit`` bytes of text, or one longer text."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        ends = string_bytes(batch.column(batch.schema.get_field_index(column)))[1]
        start = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(ends, ends[start] + limit, "right")) - 1)
            stop = min(stop, start + rows)
            yield batch.slice(start, stop - start)
            start = stop


@dataclass
class Words:
    """Words of several texts: hashes, byte ranges, and each text's first word (one more entry at the end)."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def words(data: np.ndarray, offsets: np.ndarray, fold_case: bool = False) -> Words:
    """Words are runs of bytes other than ASCII white space; ``fold_case`` lower-cases A-Z."""
    n = data.size
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = ~IS_SPACE[data]
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    return Words(byte_hashes(data, starts, ends, fold_case), starts, ends, np.searchsorted(starts, offsets))


def window_starts(first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and text number of every run of ``length`` consecutive values inside one text."""
    count = np.maximum(np.diff(first) - length + 1, 0)
    text = np.repeat(np.arange(count.size), count)
    return np.arange(text.size) - np.repeat(np.cumsum(count) - count, count) + first[:-1][text], text


def windows(hashes: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, text number and hash of every run of ``length`` consecutive values inside one text."""
    starts, text = window_starts(first, length)
    return starts, text, stretch_hashes(prefix_sums(hashes), starts, starts + length)


def covered(starts: np.ndarray, length: int | np.ndarray, size: int) -> np.ndarray:
    """Mask of the positions that some ``[start, start + length)`` covers."""
    change = np.bincount(starts, minlength=size + 1) - np.bincount(starts + length, minlength=size + 1)
    return np.cumsum(change)[:size] > 0
