"""Vectorised text primitives over Arrow string columns, for functions that run in tasks.

A slice of a string column is seen as one UTF-8 byte array with the bounds of
each row. Words, lines and n-grams are index ranges into that array and are
compared by 64-bit hashes that come from prefix sums, so no Python object is
made per word, and memory follows the slice size, not the partition size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
MULTIPLIER = 0x9E3779B97F4A7C15

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_powers: list[np.ndarray] = []


def slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts record batches into runs of whole rows with about ``max_bytes`` of text each (one row at least)."""
    for batch in batches:
        lengths = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        total = np.cumsum(lengths.astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = total[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(total, before + max_bytes, side="right")))
            yield batch.slice(start, end - start)
            start = end


def text_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All rows' UTF-8 bytes in one array, and the rows' bounds in it (one more than rows); null rows are empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[values.offset : values.offset + len(values) + 1]
    flat = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return flat[bounds[0] : bounds[-1]], bounds - bounds[0]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of unsigned 64-bit values, so that every bit depends on every input bit."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(MULTIPLIER)) | np.uint64(1)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the multiplier and of its inverse modulo 2**64, kept for later slices."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        tables = []
        for base in (MULTIPLIER, pow(MULTIPLIER, -1, 1 << 64)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            tables.append(np.multiply.accumulate(table))
        _powers[:] = tables
    return _powers[0][:n], _powers[1][:n]


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``data[start:end]`` for each range, from one prefix sum over the bytes."""
    power, inverse = _power_tables(len(data) + 1)
    terms, sums = BYTE_VALUES[data], np.zeros(len(data) + 1, np.uint64)
    terms *= power[:-1]
    np.cumsum(terms, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


@dataclass
class Words:
    """Words of a slice: byte ranges in ``data`` and the row that holds each, in text order."""

    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    row: np.ndarray

    @property
    def n_rows(self) -> int:
        return len(self.bounds) - 1

    def hashes(self) -> np.ndarray:
        return range_hashes(self.data, self.starts, self.ends)

    def counts(self) -> np.ndarray:
        """Words per row."""
        return np.bincount(self.row, minlength=self.n_rows)


def split_words(values: pa.Array, separators: np.ndarray = WHITE_SPACE, lower: bool = False) -> Words:
    """Maximal runs of bytes outside ``separators`` (a 256-entry mask) in each row.

    ``lower`` lower-cases A-Z first. Null and empty rows have no words.
    """
    data, bounds = text_bytes(values)
    if lower:
        data = LOWER[data]
    inside = ~separators[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    first, last = bounds[:-1], bounds[1:]
    filled = last > first
    edge = first[filled]
    begins[edge] = inside[edge]
    edge = last[filled] - 1
    stops[edge] = inside[edge]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return Words(data, bounds, starts, ends, np.searchsorted(bounds, starts, side="right") - 1)


def windows(hashes: np.ndarray, row: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``n`` consecutive words of one row, and the index of each window's first word."""
    m = len(hashes) - n + 1
    if m <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = hashes[:m].copy()
    for k in range(1, n):
        total *= np.uint64(MULTIPLIER)
        total += hashes[k : k + m]
    at = np.flatnonzero(row[:m] == row[n - 1 :])
    return mix(total[at]), at


def row_keys(hashes: np.ndarray, row: np.ndarray) -> np.ndarray:
    """The hashes made distinct by row, so that equal keys mean equal content within one row."""
    return mix(hashes ^ mix((row.astype(np.uint64) + np.uint64(1)) * np.uint64(MULTIPLIER)))


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two masks over ``keys``: those that occur twice or more, and those equal to an earlier one."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    same = ordered[1:] == ordered[:-1]
    later, any_ = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    any_[order[:-1][same]] = True
    return any_ | later, later


def covered(n_items: int, starts: np.ndarray, length: np.ndarray | int) -> np.ndarray:
    """A mask of the items inside any of the ranges ``start .. start + length``."""
    edges = np.zeros(n_items + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + length, -1)
    return np.cumsum(edges[:-1]) > 0


def sums_by_row(row: np.ndarray, values: np.ndarray, n_rows: int) -> np.ndarray:
    return np.bincount(row, weights=values, minlength=n_rows).astype(np.int64)


def code_points(data: np.ndarray) -> np.ndarray:
    """Code points before each byte, so that a range's length in characters is one difference."""
    total = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=total[1:])
    return total
