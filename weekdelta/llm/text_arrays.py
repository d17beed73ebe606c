"""Whole texts as numpy arrays: the bytes of many texts end to end, their words, lines and hashes.

The operators hand Arrow string columns to these helpers inside a task. A
slice holds about ``SLICE_BYTES`` of text (a longer text stands alone), so
the working memory follows the longest text and not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
_random = np.random.default_rng(20240229)
#: A random 64-bit code for each byte, and the odd base that tells positions apart.
_CODES = _random.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
_powers = np.ones(1, np.uint64)


@dataclass
class Texts:
    """``data`` holds the UTF-8 bytes of all texts; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def owner(self, positions: np.ndarray) -> np.ndarray:
        """The text that holds each byte position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def totals(self, flags: np.ndarray) -> np.ndarray:
        """The sum of a per-byte array over each text."""
        summed = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return summed[self.offsets[1:]] - summed[self.offsets[:-1]]


@dataclass
class Spans:
    """Words or lines: first byte, end byte, text and 64-bit content hash of each, in order."""

    begin: np.ndarray
    end: np.ndarray
    text: np.ndarray
    hash: np.ndarray


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut a string or binary column into :class:`Texts`; NULL counts as an empty text."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, ends, data = column.buffers()
    if not len(column):
        return
    offsets = np.frombuffer(ends, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield Texts(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def span_hashes(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the non-overlapping spans ``data[begin:end]``; equal bytes give equal hashes."""
    global _powers
    if not len(begin):
        return np.zeros(0, np.uint64)
    if len(_powers) <= len(data):
        steps = np.full(max(len(data) + 1, SLICE_BYTES + 1), _BASE, np.uint64)
        steps[0] = 1
        _powers = np.multiply.accumulate(steps)
    summed = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * _powers[:len(data)], out=summed[1:])
    # Scaling every span to the same power makes its hash independent of where it stands.
    scaled = (summed[end] - summed[begin]) * _powers[len(data) - begin]
    return mix(scaled * _inverse_power(len(data)) + (end - begin).astype(np.uint64))


def _inverse_power(exponent: int) -> np.uint64:
    return np.uint64(pow(pow(_BASE, -1, 1 << 64), exponent, 1 << 64))


def words(texts: Texts, lower: bool = False) -> Spans:
    """Words are runs of bytes other than space and ``\\t`` to ``\\r``; ``lower`` folds A-Z first."""
    data = LOWER[texts.data] if lower else texts.data
    inside = ~IS_SPACE[data]
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = ~inside[:-1] | ~inside[1:]
    edge[texts.offsets] = True
    begin = np.flatnonzero(inside & edge[:-1])
    end = np.flatnonzero(inside & edge[1:]) + 1
    return Spans(begin, end, texts.owner(begin), span_hashes(data, begin, end))


def combine(*hashes: np.ndarray) -> np.ndarray:
    """One hash for each sequence of hashes, depending on their order."""
    out = np.zeros(len(hashes[0]), np.uint64)
    for part in hashes:
        out = mix(out * np.uint64(_BASE) + part + np.uint64(1))
    return out
