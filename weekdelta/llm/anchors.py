"""Positions that equal passages choose alike, wherever they stand.

A window of text chooses the piece of ``GRAM`` bytes with the least hash inside it,
the leftmost among equal ones. Equal windows choose the same piece at the same
distance, so windows need to be compared only where their pieces have the same hash.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from weekdelta.llm.text_arrays import _BASE, _CODES, Texts, mix, span_hashes

GRAM = 32
PLACE_BITS = 22
_LOW = np.uint64((1 << PLACE_BITS) - 1)


@dataclass
class Anchors:
    """Runs of windows that chose the same piece, with all bytes of these windows as their context."""

    text: np.ndarray     # text that holds the run
    begin: np.ndarray    # first byte of the first window
    end: np.ndarray      # end of the last window
    lead: np.ndarray     # bytes before the chosen piece
    hash: np.ndarray     # hash of the chosen piece
    context: np.ndarray  # hash of all bytes of the run


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Least value of every ``width`` successive ones."""
    done = 1
    while done * 2 <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    return np.minimum(values[:len(values) - (width - done)], values[width - done:]) if width > done else values


def anchors(texts: Texts, length: int) -> Anchors:
    """The anchors of all windows of ``length`` bytes (at least ``GRAM``); ``texts`` hold less than 4 MB."""
    data, n = texts.data, len(texts.data) - length + 1
    if n <= 0:
        return Anchors(*[np.zeros(0, np.int64)] * 4, *[np.zeros(0, np.uint64)] * 2)
    hashes, done, base = _CODES[data], 1, _BASE
    while done < GRAM:
        hashes = hashes[:-done] * np.uint64(base) + hashes[done:]
        done, base = done * 2, base * base % (1 << 64)
    hashes = mix(hashes)
    placed = (hashes & ~_LOW) | np.arange(len(hashes), dtype=np.uint64)
    chosen = (_least(placed, length - GRAM + 1) & _LOW).astype(np.int64)
    # The last windows of each text would reach into the next one.
    inside = np.ones(n + length, bool)
    ends = texts.offsets[1:]
    counts = np.zeros(n + length + 1, np.int64)
    np.add.at(counts, np.maximum(texts.offsets[:-1], ends - length + 1), 1)
    np.add.at(counts, ends, -1)
    inside = np.cumsum(counts)[:n] == 0
    change = np.ones(n + 1, bool)
    change[1:-1] = (chosen[1:] != chosen[:-1]) | (inside[1:] != inside[:-1])
    starts = np.flatnonzero(change)
    begin, last = starts[:-1], starts[1:] - 1
    keep = inside[begin]
    begin, last = begin[keep], last[keep]
    at, end = chosen[begin], last + length
    return Anchors(texts.owner(begin), begin, end, at - begin, hashes[at], span_hashes(data, begin, end))
