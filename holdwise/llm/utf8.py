"""Hashes of words, lines and byte strings over whole Arrow columns, without a Python step per word.

The texts of a column lie end to end as UTF-8 bytes.  A prefix sum of
``table[byte] * BASE**position`` (modulo 2**64) then gives the hash of any
stretch from two of its entries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15
#: White space between words: space and U+0009 to U+000D.
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of unsigned 64-bit values over all bits, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


def parts(batch: pa.RecordBatch, column: str, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` with at most ``most`` bytes in ``column``, or one row."""
    size = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(batch):
        end = max(at + 1, int(np.searchsorted(size, (size[at - 1] if at else 0) + most, "right")))
        yield batch.slice(at, end - at)
        at = end


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all rows end to end, and where each row begins, with the end of the last; null is empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def runs(inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of true values begin and end; a run ends where a row of ``bounds`` does."""
    edge = np.zeros(len(inside) + 1, bool)
    edge[bounds] = True
    before = np.concatenate([[False], inside])
    after = np.concatenate([inside, [False]])
    return np.flatnonzero(after & (edge | ~before)), np.flatnonzero(before & (edge | ~after))


class Stretches:
    """Hashes of stretches ``[start, end)`` of ``data``; another ``base`` gives independent ones."""

    def __init__(self, data: np.ndarray, base: int = BASE):
        def powers(x: int) -> np.ndarray:
            power = np.full(len(data) + 1, x, np.uint64)
            power[0] = 1
            return np.cumprod(power, out=power)

        self.back = powers(pow(base, -1, 1 << 64))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTES[data] * powers(base)[:-1], out=self.sums[1:])

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.back[start] + (end - start).astype(np.uint64))


def words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word and the row it is in."""
    start, end = runs(~SPACE[data], bounds)
    return Stretches(data).hash(start, end), np.searchsorted(bounds, start, "right") - 1
