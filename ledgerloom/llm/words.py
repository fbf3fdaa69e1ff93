"""Words and word windows of whole texts as 64-bit hashes, computed over Arrow buffers.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE = np.random.default_rng(20240101).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: An odd base has an inverse modulo 2**64, so any run's hash follows from two running sums.
_BASE = 0x9E3779B97F4A7C1B
_powers: dict[bool, np.ndarray] = {}


def _power(n: int, inverse: bool) -> np.ndarray:
    """The first ``n`` powers of the base or of its inverse, modulo 2**64."""
    if len(_powers.get(inverse, ())) < max(n, 1):
        base = pow(_BASE, -1, 1 << 64) if inverse else _BASE
        factors = np.full(max(n, 1 << 20), base, dtype=np.uint64)
        factors[0] = 1
        _powers[inverse] = np.cumprod(factors)
    return _powers[inverse][:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole value."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(33))


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each run ``values[start:end]``; equal runs have equal hashes wherever they stand."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _power(len(values), False), out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _power(len(values) + 1, True)[starts])


@dataclass
class Words:
    """The words of a batch: byte positions in ``data``, hashes, and the first word of each text (and the end)."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    def windows(self, size: int, first: int, end: int) -> np.ndarray:
        """Hashes of all windows of ``size`` words among the words ``first`` to ``end`` of one text."""
        starts = np.arange(max(0, end - first - size + 1))
        return run_hashes(self.hashes[first:end], starts, starts + size)


def words_of(texts: pa.Array, lower: bool) -> Words:
    """The words of each text (null: none), with A-Z as a-z if ``lower``."""
    texts = pa.concat_arrays([pc.fill_null(texts.cast(pa.large_string()), "")])
    at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    raw = texts.buffers()[2] if len(texts) else None
    data = np.frombuffer(raw, np.uint8)[at[0] : at[-1]] if raw is not None and at[-1] > at[0] else np.zeros(0, np.uint8)
    at = at - at[0]
    if lower:
        data = _LOWER[data]
    visible = ~_SEPARATOR[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[at] = True
    opens, closes = visible.copy(), visible.copy()
    opens[1:] &= ~visible[:-1] | edge[1:-1]
    closes[:-1] &= ~visible[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(data, starts, ends, run_hashes(_BYTE[data], starts, ends), np.searchsorted(starts, at))


def shingle_set(words: Words, text: int, size: int) -> np.ndarray:
    """The sorted distinct shingles of a text as signed numbers; a shorter text is one shingle, none without words."""
    first, end = words.bounds[text], words.bounds[text + 1]
    if end == first:
        return np.zeros(0, np.int64)
    return np.unique(words.windows(min(size, end - first), first, end).view(np.int64))


def joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> bytes:
    """The words at ``starts`` to ``ends`` joined by one space."""
    if not len(starts):
        return b""
    base = starts[0]
    change = np.zeros(ends[-1] - base + 2, dtype=np.int8)
    change[starts - base] = 1
    change[ends - base + 1] -= 1
    out = np.append(data[base : ends[-1]], np.uint8(32))
    out[ends - base] = 32
    return out[np.cumsum(change[:-1], dtype=np.int8) > 0][:-1].tobytes()


def byte_hashes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each run of bytes ``data[start:end]``."""
    return run_hashes(_BYTE[np.frombuffer(data, np.uint8)], starts, ends)
