"""Texts of an Arrow batch as NumPy byte and word arrays.

Tasks hold the texts of a batch as one byte array with document offsets, so hashing,
splitting into words and comparing run over whole slices instead of per row.
"""

from __future__ import annotations

import ctypes
import inspect
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

SPACES = np.array([9, 10, 11, 12, 13, 32])
SLICE_BYTES = 1 << 19
ODD = 0x9E3779B97F4A7C15


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and the n + 1 offsets of the texts in them; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.large_string())
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1] \
        if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8) if column.buffers()[2] else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(data: np.ndarray, offsets: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Whole texts in slices of about ``size`` bytes: first row, bytes and offsets of each."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def characters(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number; positions past the end read zeros."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,)).copy()


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of an odd base modulo 2**64, and their inverses."""
    out = []
    for base in (ODD, pow(ODD, -1, 1 << 64)):
        p = np.full(max(n, 1), base, np.uint64)
        p[0] = 1
        out.append(np.cumprod(p))
    return out[0], out[1]


class Words:
    """Words (runs without ASCII white space) of a slice of texts.

    ``starts`` and ``ends`` are byte positions, ``bounds`` the n + 1 word offsets of the
    texts, ``hashes`` one 64-bit value per word.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, hashed: bool = True):
        inside = np.zeros(len(data) + 2, np.int8)
        inside[1:-1] = ~((data == 32) | ((data >= 9) & (data <= 13)))
        step = np.diff(inside)
        starts, ends = step[:-1] == 1, step == -1
        # A text ends a word even where the next text begins without a space.
        cut = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
        cut = np.unique(cut[(inside[cut] == 1) & (inside[cut + 1] == 1)])
        starts[cut] = True
        ends[cut] = True
        self.starts, self.ends = np.flatnonzero(starts), np.flatnonzero(ends)
        self.bounds = np.searchsorted(self.starts, offsets)
        if hashed:
            self.hashes = self._hash(data)

    def _hash(self, data: np.ndarray) -> np.ndarray:
        up, down = powers(len(data))
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up, out=sums[1:])
        return mix((sums[self.ends] - sums[self.starts]) * down[self.starts])


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A-Z in lower case, all other bytes unchanged."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table[data]


def group_firsts(*keys: np.ndarray) -> np.ndarray:
    """Where, in rows sorted by ``keys``, a new group of equal keys begins."""
    if not len(keys[0]):
        return np.zeros(0, np.int64)
    new = np.zeros(len(keys[0]), bool)
    new[0] = True
    for k in keys:
        new[1:] |= k[1:] != k[:-1]
    return np.flatnonzero(new)


def tidy(work: Callable) -> Callable:
    """The group function ``work``, after which the worker gives the memory of freed arrays back to the system.

    Otherwise it keeps the most it ever used, also while it is idle.
    """
    def run(*args):
        try:
            return work(*args)
        finally:
            pa.default_memory_pool().release_unused()
            getattr(ctypes.CDLL(None), "malloc_trim", int)(0)

    # Spark passes the key only to functions that have room for it.
    return {1: lambda a: run(a), 2: lambda a, b: run(a, b), 3: lambda a, b, c: run(a, b, c)}[len(inspect.signature(work).parameters)]
