"""Token counts of whole texts, from a byte-level BPE tokenizer compiled to a finite-state transducer.

The transducer reads bytes. Each transition carries the number of tokens it
adds to the encoding of the text read so far (negative when a merge joins
earlier ones), so a text's token count is the sum over its transitions. Its
states remember only the endings that a longer token could still absorb.
Transitions are compiled when a text first needs them.

Texts are cut into chunks that run side by side. The map from a chunk's
start state to its end state and count is evaluated for the start state; where the chunk before
ends in another state, the map is evaluated again for that one, until all
chunks fit together. Their counts are then summed by text.
"""

from __future__ import annotations

import json
import os
from bisect import bisect_left
from functools import lru_cache
from math import inf

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekdelta.llm.merges import Merges
from weekdelta.llm.text_arrays import Texts, slices

CHUNK_BYTES = 128
#: Slots of the transition table. At a quarter full it is emptied and compiled anew, which bounds a worker's memory.
SLOT_BITS = 22
LETTER, NUMBER, OTHER, BLANK, SPACE, NONE = range(6)


def byte_symbols() -> dict[str, int]:
    """The printable characters that stand for the 256 bytes in byte-level vocabularies."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(hidden)}


@lru_cache(1)
def _character_classes() -> np.ndarray:
    """LETTER, NUMBER, OTHER, BLANK (the space character) or SPACE for every code point."""
    classes = np.full(0x110000, OTHER, np.uint8)
    points = np.r_[0:0xD800, 0xE000:0x110000].astype(np.uint32)
    text = points.astype("<u4").tobytes().decode("utf-32-le")
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
        for found in regex.finditer(pattern, text):
            classes[points[found.start():found.end()]] = kind
    classes[ord(" ")] = BLANK
    return classes


def piece_starts(texts: Texts) -> np.ndarray:
    """Flags the bytes where a new piece begins; merges never cross these.

    Pieces are English contractions, and runs of letters, of digits or of
    other characters, each with one space before it. Of longer white space
    the last character stands alone or goes to the run that follows.
    """
    leads = (texts.data & 0xC0) != 0x80
    at = np.flatnonzero(leads)
    points = np.frombuffer(texts.data.tobytes().decode().encode("utf-32-le"), np.uint32)
    kind = _character_classes()[points]
    first = np.zeros(len(texts.data) + 1, bool)
    first[texts.offsets] = True
    first = np.append(first[:-1][leads], True)
    before = np.where(first[:-1], NONE, np.concatenate([[NONE], kind[:-1]]).astype(np.uint8))
    after = np.where(first[1:], NONE, np.append(kind[1:], NONE))
    space, space_before = kind >= BLANK, (before == BLANK) | (before == SPACE)
    starts = np.where(space, ~space_before | (after < BLANK), (kind != before) & (before != BLANK))
    quotes = np.flatnonzero((points == ord("'")) & (before != OTHER) & (before != BLANK))
    if len(quotes):
        padded = np.concatenate([points, [0, 0]])
        ends = np.concatenate([first, [True, True]])
        one, two = padded[quotes + 1], padded[quotes + 2]
        short = np.isin(one, [ord(c) for c in "stmd"]) & ~ends[quotes + 1]
        long = np.zeros(len(quotes), bool)
        for a, b in ("re", "ve", "ll"):
            long |= (one == ord(a)) & (two == ord(b))
        long &= ~ends[quotes + 1] & ~ends[quotes + 2]
        starts[quotes[short | long] + 1] = False
        for found, length in ((short, 2), (long, 3)):
            following = quotes[found] + length
            starts[following[following < len(starts)]] = True
    flags = np.zeros(len(texts.data), bool)
    flags[at[starts]] = True
    return flags


class Transducer:
    """Deterministic byte transducer for one vocabulary; see the module's text."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model, split = spec["model"], spec["pre_tokenizer"] or {}
        if model["type"] != "BPE" or split.get("type") != "ByteLevel" or split.get("add_prefix_space") \
                or not split.get("use_regex", True) or spec.get("normalizer"):
            raise ValueError("only byte-level BPE tokenizers without a normalizer can be compiled")
        symbols = byte_symbols()
        as_bytes = lambda token: bytes(symbols[c] for c in token)
        self.special = [t["content"].encode() for t in spec["added_tokens"]]
        ranks = {}
        for i, pair in enumerate(model["merges"]):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            ranks[as_bytes(a), as_bytes(b)] = i
        self.merges = Merges(lambda a, b: ranks.get((a, b)))
        self.partners: dict[bytes, list[int]] = {}
        for (a, _), i in ranks.items():
            self.partners.setdefault(a, []).append(i)
        tokens = {a + b for a, b in ranks} | {bytes([b]) for b in range(256)}
        self.edges = {t: self._edge(t) for t in tokens if self.merges.edges(t)}
        self.longer: dict[bytes, list[bytes]] = {}
        for t in sorted(self.edges, key=len):
            for i in range(1, len(t)):
                self.longer.setdefault(t[:i], []).append(t)
        self._open: dict[tuple, bool] = {}
        self._reset()

    def _edge(self, token: bytes) -> tuple:
        """The right edge, in one form for all tokens that allow the same tokens after them."""
        edge = []
        for symbol, ends in self.merges.right_edge(token):
            ranks = self.partners.get(symbol, [])
            if ranks and ranks[0] < ends:
                later = bisect_left(ranks, ends)
                edge.append((symbol, ranks[later] if later < len(ranks) else inf))
        return tuple(edge)

    def _reset(self) -> None:
        # An open ending: (bytes since a token boundary, right edge before it, tokens up to it minus tokens in all).
        start = ((b"", (), 0),)
        self.states, self.numbers, self._entries, self.filled = [start], {start: 0}, {}, 0
        self.cells = np.full(1 << SLOT_BITS, -1, np.int32)
        self.next = np.zeros(1 << SLOT_BITS, np.int32)
        self.adds = np.zeros(1 << SLOT_BITS, np.int8)

    def _slots(self, cell: np.ndarray) -> np.ndarray:
        """Where each transition (``256 * state + byte``) stands in the table; new ones are compiled."""
        slot = (cell.astype(np.uint32) * np.uint32(0x9E3779B1)) >> np.uint32(32 - SLOT_BITS)
        away = np.flatnonzero(self.cells[slot] != cell)
        while len(away):
            found = self.cells[slot[away]]
            for i in away[found < 0].tolist():
                if self.cells[slot[i]] < 0:
                    self._compile(int(cell[i]), slot[i])
            away = away[self.cells[slot[away]] != cell[away]]
            slot[away] = (slot[away] + np.uint32(1)) & np.uint32((1 << SLOT_BITS) - 1)
            away = away[self.cells[slot[away]] != cell[away]]
        return slot

    def _stays_open(self, before: tuple, ending: bytes) -> bool:
        """Whether some longer token that begins with ``ending`` may come after ``before``."""
        known = self._open.get((before, ending))
        if known is None:
            known = self._open[before, ending] = any(
                not self.merges.joins(before, t) for t in self.longer.get(ending, ()))
        return known

    def _compile(self, cell: int, slot: int) -> None:
        """Put the transition of state ``cell // 256`` for byte ``cell % 256`` into a free slot."""
        byte, grown, last, added = bytes([cell & 255]), [], None, 0
        for ending, before, tokens in self.states[cell >> 8]:
            ending += byte
            if last is None and ending in self.edges and not self.merges.joins(before, ending):
                last, added = ending, tokens + 1
            if self._stays_open(before, ending):
                grown.append((ending, before, tokens))
        grown = [(ending, before, tokens - added) for ending, before, tokens in grown]
        state = tuple(self._entries.setdefault(x, x) for x in (*grown, (b"", self.edges[last], 0)))
        number = self.numbers.setdefault(state, len(self.states))
        if number == len(self.states):
            self.states.append(state)
        self.cells[slot], self.next[slot], self.adds[slot] = cell, number << 8, added
        self.filled += 1

    def _run(self, data: np.ndarray, keep: np.ndarray, begin: np.ndarray, length: np.ndarray,
             start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """End state and token count of each chunk; ``keep`` is 0 where a piece begins, else 1."""
        order = np.argsort(-length, kind="stable")
        position, state, count = begin[order], start[order].copy(), np.zeros(len(order), np.int64)
        running = np.searchsorted(-length[order], -np.arange(length.max(initial=0)), "left")
        for step, n in enumerate(running):
            at = position[:n] + step
            cell = state[:n] * keep[at] + data[at]
            slot = self._slots(cell)
            state[:n] = self.next[slot]
            count[:n] += self.adds[slot]
        back = np.empty_like(order)
        back[order] = np.arange(len(order))
        return state[back], count[back]

    def count(self, texts: Texts) -> np.ndarray:
        """Tokens of each text; special tokens' own strings count as one token each."""
        if self.filled > len(self.cells) // 4:
            self._reset()
        parts, special = self._parts(texts)
        tokens = np.zeros(len(parts), np.int64)
        if len(texts.data):
            starts = piece_starts(parts)
            begin = self._chunks(parts, starts)
            length = np.diff(np.append(begin, len(parts.data)))
            keep, fresh = (~starts).astype(np.int32), starts[begin]
            start = np.zeros(len(begin), np.int32)
            end, count = self._run(parts.data, keep, begin, length, start)
            while True:
                needed = np.where(fresh, 0, np.concatenate([[0], end[:-1]])).astype(np.int32)
                redo = np.flatnonzero(needed != start)
                if not len(redo):
                    break
                start[redo] = needed[redo]
                end[redo], count[redo] = self._run(parts.data, keep, begin[redo], length[redo], start[redo])
            np.add.at(tokens, parts.owner(begin), count)
        tokens[special] = 1
        return np.add.reduceat(np.append(tokens, 0), np.searchsorted(parts.offsets[:-1], texts.offsets[:-1])) \
            * (np.diff(texts.offsets) > 0)

    def _parts(self, texts: Texts) -> tuple[Texts, np.ndarray]:
        """The texts cut around special tokens, and which parts are such tokens."""
        cuts, whole = [texts.offsets], texts.data.tobytes()
        found = []
        if any(s in whole for s in self.special):
            pattern = regex.compile(b"|".join(regex.escape(s) for s in self.special))
            for a, b in zip(texts.offsets[:-1].tolist(), texts.offsets[1:].tolist()):
                found += [m.span() for m in pattern.finditer(whole, a, b)]
            cuts.append(np.array(found, np.int64).ravel())
        offsets = np.unique(np.concatenate(cuts))
        if len(offsets) == 1:
            offsets = np.repeat(offsets, 2)
        return Texts(texts.data, offsets), np.searchsorted(offsets, [a for a, _ in found]).astype(np.int64)

    @staticmethod
    def _chunks(texts: Texts, starts: np.ndarray) -> np.ndarray:
        """Chunk beginnings: every text's first byte, and cuts moved to a piece's start where one is near."""
        cuts = np.arange(0, len(texts.data), CHUNK_BYTES)
        pieces = np.append(np.flatnonzero(starts), len(texts.data))
        near = pieces[np.searchsorted(pieces, cuts)]
        cuts = np.where(near - cuts < CHUNK_BYTES, near, cuts)
        return np.unique(np.concatenate([texts.offsets[:-1], cuts[cuts < len(texts.data)]]))


@lru_cache(2)
def _transducer(tokenizer_json: str) -> Transducer:
    return Transducer(tokenizer_json)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, or else in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_count(text: Column, tokenizer_json: str) -> Column:
    """Number of tokens (bigint) in each whole text under the tokenizer described by ``tokenizer_json``.

    No begin, end or padding tokens are added. NULL and empty texts have 0 tokens.
    """
    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        transducer = _transducer(tokenizer_json)
        return pa.array(np.concatenate([np.zeros(0, np.int64), *(transducer.count(x) for x in slices(texts))]))

    return count(text)


def token_counts(docs: DataFrame, tokenizer_json: str, limit: int = 512) -> DataFrame:
    """``doc_id``, UTF-8 size, token count and whether it exceeds ``limit``, one row per row of ``docs``.

    Repeated rows and NULL ids are kept as they are; other columns are not read.
    """
    tokens = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                         token_count(F.col("text"), tokenizer_json).alias("n_tokens"))
    return tokens.withColumn("over_limit", F.col("n_tokens") > limit)
