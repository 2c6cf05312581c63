"""Words of whole Arrow batches as NumPy arrays: boundaries and 64-bit hashes without a Python loop over words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)

# Separators as code points of single bytes; every byte of a non-ASCII character belongs to a word.
SPACES = bytes([0x20, *range(0x09, 0x0E)])
NOT_ALPHANUMERIC = bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column without nulls, and the offset of each text (one more than there are texts)."""
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return raw[ends[0] : ends[-1]], ends - ends[0]


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Parts of a batch with about ``limit`` bytes of text each (a longer text stands alone), with their text buffers."""
    if not batch.num_rows:
        return
    _, offsets = text_buffers(batch.column(column))
    at = 0
    while at < batch.num_rows:
        stop = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        part = batch.slice(at, stop - at)
        yield part, *text_buffers(part.column(column))
        at = stop


def powers(n: int, base: int = _BASE) -> np.ndarray:
    out = np.full(max(n, 1), base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


class _Powers:
    """Powers of the base and of its inverse, as many as were needed so far."""

    up, down = powers(1 << 12), powers(1 << 12, _INVERSE)

    @classmethod
    def get(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(cls.up):
            size = 1 << int(n - 1).bit_length()
            cls.up, cls.down = powers(size), powers(size, _INVERSE)
        return cls.up, cls.down


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each range ``values[start:end]`` that depends on nothing but its values; starts and ends ascend."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        stop = max(at + 1, int(np.searchsorted(ends, starts[at] + SLICE_BYTES, "right")))
        lo, hi = int(starts[at]), int(ends[stop - 1])
        up, down = _Powers.get(hi - lo + 1)
        sums = np.zeros(hi - lo + 1, np.uint64)
        np.cumsum(values[lo:hi] * up[: hi - lo], out=sums[1:])
        s = starts[at:stop] - lo
        out[at:stop] = (sums[ends[at:stop] - lo] - sums[s]) * down[s]
        at = stop
    return mix(out)


class Words:
    """The words of some texts: ``starts`` and ``ends`` in bytes, ``first`` (word number at which each text begins, and the total)."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, separators: bytes = SPACES):
        inside = np.ones(256, bool)
        inside[list(separators)] = False
        word = inside[data]
        begins, ends = word.copy(), word.copy()
        begins[1:] &= ~word[:-1]
        ends[:-1] &= ~word[1:]
        edges = offsets[(offsets > 0) & (offsets < len(data))]
        begins[edges] = word[edges]
        ends[edges - 1] = word[edges - 1]
        self.data = data
        self.starts, self.ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.starts, offsets)

    def hashes(self, lower: bool = False) -> np.ndarray:
        """A 64-bit hash of each word, never 0; ``lower`` folds the letters A-Z."""
        table = _BYTE_VALUES
        if lower:
            table = table.copy()
            table[65:91] = table[97:123]
        out = np.empty(len(self.starts), np.uint64)
        at = 0
        while at < len(out):
            stop = max(at + 1, int(np.searchsorted(self.ends, self.starts[at] + SLICE_BYTES, "right")))
            lo, hi = self.starts[at], self.ends[stop - 1]
            out[at:stop] = range_hashes(table[self.data[lo:hi]], self.starts[at:stop] - lo, self.ends[at:stop] - lo)
            at = stop
        out[out == 0] = 1
        return out


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` consecutive values."""
    starts = np.arange(max(0, len(words) - size + 1))
    return range_hashes(words, starts, starts + size)


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of each range, one range after the other."""
    total = int(lengths.sum())
    before = np.cumsum(lengths) - lengths
    return np.arange(total) + np.repeat(starts - before, lengths)
