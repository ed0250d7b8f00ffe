"""Words of whole text batches and hashes of their sequences, as numpy arrays.

A word is a maximal run of bytes other than space, tab, newline, vertical tab,
form feed and carriage return.  Everything here runs inside a Spark task on one
slice of an Arrow batch.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True

_RNG = np.random.default_rng(20090101)
_BYTE_VALUE = _RNG.integers(1, 1 << 63, 256, dtype=np.uint64)
_CHUNK = 1 << 18  # bytes hashed at a time, so that the work arrays stay in the CPU cache
_LONG_WORD = 256
_BASE = 0x9E3779B97F4A7C15


def _powers(base: int) -> np.ndarray:
    values = np.full(_CHUNK + _LONG_WORD + 1, base, np.uint64)
    values[0] = 1
    return np.cumprod(values, dtype=np.uint64)


_POWER, _INVERSE = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a string column in UTF-8; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection), in place."""
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@dataclass
class Words:
    """Words of a text batch: byte ranges, and the first word of each text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # text i has the words first[i] to first[i + 1]

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word's bytes."""
        out = np.zeros(len(self.starts), np.uint64)
        low = 0
        while low < len(out):
            begin = self.starts[low]
            high = max(low + 1, int(np.searchsorted(self.starts, begin + _CHUNK)))
            start, end = self.starts[low:high] - begin, self.ends[low:high] - begin
            long = end - start > _LONG_WORD
            sums = np.zeros(min(int(end[-1]), _CHUNK + _LONG_WORD) + 1, np.uint64)
            part = _BYTE_VALUE[self.data[begin : begin + len(sums) - 1]]
            part *= _POWER[: len(part)]
            np.cumsum(part, out=sums[1:])
            out[low:high] = (sums[np.minimum(end, len(sums) - 1)] - sums[start]) * _INVERSE[start]
            for i in np.flatnonzero(long):
                raw = self.data[self.starts[low + i] : self.ends[low + i]].tobytes()
                out[low + i] = int.from_bytes(hashlib.blake2b(raw, digest_size=8).digest(), "little")
            low = high
        return mix(out)


def split_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """The words of texts that lie one after the other in ``data``; none crosses a text's end."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(data, none, none, np.zeros(len(offsets), np.int64))
    inside = ~SPACES[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    borders = offsets[1:-1]
    borders = borders[(borders > 0) & (borders < len(data))]
    starts[borders] |= inside[borders]
    ends[borders - 1] |= inside[borders - 1]
    at = np.flatnonzero(starts)
    return Words(data, at, np.flatnonzero(ends) + 1, np.searchsorted(at, offsets))


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of each run of ``width`` consecutive values, along the last axis (fewer values: none)."""
    count = max(0, values.shape[-1] - width + 1)
    out, at, size = None, 0, 1
    span = _BYTE_VALUE[values] if values.dtype == np.uint8 else mix(values.astype(np.uint64) + np.uint64(1))
    while count:
        if width & size:
            part = span[..., at : at + count]
            # the constant tells ``out`` from the first half of ``part``, else the two could change places
            out = part.copy() if out is None else _folded(out + np.uint64(_BASE), part)
            at += size
        size *= 2
        if size > width:
            return mix(out)
        span = _folded(span[..., : -(size // 2)], span[..., size // 2 :])
    return np.zeros((*values.shape[:-1], 0), np.uint64)


def _folded(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    out = x * np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(32)
    out += y
    return out


def sliding(values: np.ndarray, width: int, choose=np.minimum) -> np.ndarray:
    """``choose`` (minimum or maximum) over each run of ``width`` consecutive values."""
    size = 1
    while size * 2 <= width:
        values = choose(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return choose(values[:-rest], values[rest:]) if rest else values


def anchors(values: np.ndarray, width: int) -> np.ndarray:
    """Positions that hold the smallest value of some run of ``width`` values.

    The choice depends on the run's content alone, so equal runs have their
    anchors at equal places, however different their surroundings are.
    """
    if len(values) < width:
        return np.zeros(0, np.int64)
    least = sliding(values, width)
    top = np.zeros(len(values) + width - 1, values.dtype)
    top[width - 1 : width - 1 + len(least)] = least
    return np.flatnonzero(values == sliding(top, width, np.maximum))
