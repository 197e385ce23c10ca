"""Vectorised words and shingles over Arrow string columns.

Texts stay in the Arrow buffer as UTF-8 bytes. A word is a run of bytes other
than ASCII white space (space and 0x09-0x0D), with A-Z read as a-z, and is
represented by a 64-bit hash. All functions work on slices of a batch that hold
a bounded number of bytes, so memory follows the longest single text, not the
batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer text makes a slice of its own.
SLICE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _grown(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, at least ``n`` of each."""
    global _powers, _inverses
    if len(_powers) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), _BASE)
        steps[0] = 1
        _powers = np.cumprod(steps)
        steps = np.full(len(steps), _BASE_INVERSE)
        steps[0] = 1
        _inverses = np.cumprod(steps)
    return _powers, _inverses


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit mix, so that every bit of a hash depends on every input bit."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


_BYTE = np.arange(256, dtype=np.uint64)
_BYTE[65:91] += np.uint64(32)
_BYTE = mixed(_BYTE + np.uint64(1))
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True


def slices(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of rows as ``(first, last + 1, bytes, bounds)``; a null text has no bytes."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.type != pa.large_string():
        column = column.cast(pa.large_string())
    column = column.fill_null("")
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset: column.offset + n + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < n:
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + SLICE_BYTES, "right")) - 1)
        yield at, to, raw[bounds[at]: bounds[to]], bounds[at: to + 1] - bounds[at]
        at = to


@dataclass
class Words:
    """Words of a slice: hashes, byte ranges, and where each text's words begin (``first[i]:first[i + 1]``)."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def words(raw: np.ndarray, bounds: np.ndarray) -> Words:
    """All words of the texts in a slice; a word never crosses from one text into the next."""
    n = len(raw)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), none, none, np.zeros(len(bounds), np.int64))
    inside = ~_SPACE[raw]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    cuts = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < n)]
    opens[cuts] = inside[cuts]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    closes[cuts - 1] = inside[cuts - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    powers, inverses = _grown(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE[raw] * powers[:n], out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))
    return Words(hashes, starts, ends, np.searchsorted(starts, bounds))


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` neighbouring words (fewer words give none)."""
    m = len(hashes) - n + 1
    if m <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(m, np.uint64)
    for k in range(n):
        out = (out + hashes[k: k + m]) * np.uint64(0xD6E8FEB86659FD93)
    return mixed(out)


def shingle_sets(w: Words, n: int) -> list[np.ndarray]:
    """Per text, its distinct ``n``-word shingles in ascending hash order.

    A text with fewer than ``n`` words has its whole sequence as one shingle; one without words has none.
    """
    grams = ngrams(w.hashes, n)
    out = []
    for a, b in zip(w.first[:-1], w.first[1:], strict=True):
        if b - a >= n:
            s = np.sort(grams[a: b - n + 1])
            out.append(s[np.concatenate(([True], s[1:] != s[:-1]))])
        else:
            out.append(ngrams(w.hashes[a:b], b - a) if b > a else np.zeros(0, np.uint64))
    return out
