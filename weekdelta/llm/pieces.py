"""SentencePiece encoding and decoding of whole texts, by matching the vocabulary against a suffix array.

Texts are cut where no piece can reach across, and each distinct part is
encoded once per slice of a batch. The distinct parts stand end to end with
their suffixes in sorted order; two binary searches per piece give the range of all
its occurrences. Every occurrence is an edge between two positions. Taken
in order of position, an edge is kept if its start was reached by a piece
that may stand before it (see :mod:`weekdelta.llm.merges`), which leaves
exactly the path that the vocabulary's merges produce.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekdelta.llm.merges import Merges
from weekdelta.llm.text_arrays import Texts, slices, span_hashes

BLANK = "▁"
KEY_BYTES = 8
SLICE_BYTES = 3 << 19
MEMO_BITS = 23
PART_IDS = 500_000


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The concatenation of ``arange(start, start + count)`` over all pairs."""
    before = np.cumsum(counts) - counts
    return np.repeat(starts - before, counts) + np.arange(int(counts.sum()))


class PieceModel:
    """Encoder for BPE models that add a first blank and spell unknown characters as bytes."""

    def __init__(self, model: bytes):
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.size = processor.get_piece_size()
        if self.size > 46_000:
            raise ValueError("a pair of pieces must fit 31 bits")
        names = [processor.id_to_piece(i) for i in range(self.size)]
        plain = [i for i in range(self.size) if not (
            processor.is_byte(i) or processor.is_control(i) or processor.is_unknown(i) or processor.is_unused(i))]
        if "".join(processor.encode(" a", out_type=str)) != BLANK * 2 + "a" or not any(map(processor.is_byte, range(self.size))):
            raise ValueError("only BPE models with a first blank and byte pieces are supported")
        if any(a != BLANK and b == BLANK for i in plain for a, b in zip(names[i], names[i][1:])):
            raise ValueError("a piece reaches across the start of a word")
        scores = {names[i]: -processor.get_score(i) for i in plain}
        self.merges = Merges(lambda a, b: scores.get(a + b))
        self.names = names
        self.byte_ids = np.array([processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        spelled = [names[i].replace(BLANK, " ").encode() for i in range(self.size)]
        for b, i in enumerate(self.byte_ids):
            spelled[i] = bytes([b])
        for i in range(self.size):
            if processor.is_control(i):
                spelled[i] = b""
        self.lengths = np.array([*map(len, spelled), 0], np.int32)
        self.spelling = np.frombuffer(b"".join(spelled), np.uint8)
        self.offsets = np.cumsum(self.lengths, dtype=np.int64) - self.lengths
        usable = [i for i in plain if self.merges.edges(names[i])]
        keys = [spelled[i][:KEY_BYTES] for i in usable]
        self.usable = np.array(usable, np.int32)
        self.low = np.array([int.from_bytes(k.ljust(KEY_BYTES, b"\0"), "big") for k in keys], np.uint64)
        self.high = np.array([int.from_bytes(k.ljust(KEY_BYTES, b"\xff"), "big") for k in keys], np.uint64)
        self.single = np.zeros(self.size, bool)
        self.single[[i for i in plain if len(names[i]) == 1]] = True
        #: ASCII characters that stand in no longer piece are parts of their own, with these ids.
        inner = {c for i in plain if len(names[i]) > 1 for c in names[i]}
        self.alone = np.array([chr(b) not in inner and b != 32 for b in range(128)] + [False] * 128)
        self.alone_ids = self.byte_ids.copy()
        for i in plain:
            if len(names[i]) == 1 and names[i].isascii():
                self.alone_ids[ord(names[i])] = i
        self.memo_keys = np.full(1 << MEMO_BITS, -1, np.int32)
        self.memo = np.zeros(1 << MEMO_BITS, bool)

    # Beside the piece ids, a position's last piece may be: an unknown character, the start, or nothing yet.
    @property
    def unknown(self) -> int:
        return self.size

    def _allowed(self, before: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """Whether each piece may follow the one before it."""
        key = before.astype(np.int64) * (self.size + 2) + piece
        slot = ((key.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - MEMO_BITS)).astype(np.int64)
        out = self.memo[slot]
        for i in np.flatnonzero(self.memo_keys[slot] != key).tolist():
            a, b = int(before[i]), int(piece[i])
            out[i] = a >= self.size or b >= self.size or not self.merges.joins(
                self.merges.right_edge(self.names[a]), self.names[b])
            self.memo_keys[slot[i]], self.memo[slot[i]] = key[i], out[i]
        return out

    def _edges(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and piece of every occurrence in ``data``, whose parts end with a zero byte."""
        padded = np.concatenate([data, np.zeros(KEY_BYTES, np.uint8)]).astype(np.uint64)
        keys = np.zeros(len(data), np.uint64)
        for i in range(KEY_BYTES):
            keys = (keys << np.uint64(8)) | padded[i:i + len(data)]
        suffixes = np.argsort(keys)
        keys, suffixes = keys[suffixes], suffixes.astype(np.int32)
        first = np.searchsorted(keys, self.low, "left")
        count = np.searchsorted(keys, self.high, "right") - first
        piece = np.repeat(self.usable, count)
        start = suffixes[ranges(first, count)]
        long = np.flatnonzero(self.lengths[piece] > KEY_BYTES)
        rest = self.lengths[piece[long]] - KEY_BYTES
        padded = np.concatenate([data, np.zeros(int(self.lengths.max()), np.uint8)])
        same = padded[ranges(start[long] + KEY_BYTES, rest)] == \
            self.spelling[ranges(self.offsets[piece[long]] + KEY_BYTES, rest)]
        wrong = np.ones(len(start), bool)
        if len(long):
            wrong[long] = np.logical_and.reduceat(same, np.cumsum(rest) - rest)
        return start[wrong], piece[wrong]

    def _solve(self, data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all parts ``data[begin:end]`` in order, and how many each part has."""
        start, piece = self._edges(data)
        length = self.lengths[piece]
        leads = ((data & 0xC0) != 0x80) & (data != 0)
        leads[start[self.single[piece]]] = False
        strange = np.flatnonzero(leads)
        if len(strange):
            lead = data[strange]
            start = np.concatenate([start, strange.astype(np.int32)])
            piece = np.concatenate([piece, np.full(len(strange), self.unknown, np.int32)])
            length = np.concatenate([length, np.int32(1) + (lead >= 0xC0) + (lead >= 0xE0) + (lead >= 0xF0)])
        depth = start + length - np.repeat(begin.astype(np.int32), end - begin + 1)[start]
        order = np.argsort(depth.astype(np.uint16) if depth.max(initial=0) < 1 << 16 else depth, kind="stable")
        start, piece, length, depth = start[order], piece[order], length[order], depth[order]
        begins, nothing = self.size + 1, -1
        last = np.full(len(data) + 1, nothing, np.int32)
        last[begin] = begins
        bounds = np.flatnonzero(np.diff(depth, prepend=-1, append=-1))
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            before = last[start[a:b]]
            reached = np.flatnonzero(before != nothing)
            kept = a + reached[self._allowed(before[reached], piece[a:b][reached])]
            last[start[kept] + length[kept]] = piece[kept]
        return self._trace(data, last, begin, end)

    def _trace(self, data, last, begin, end) -> tuple[np.ndarray, np.ndarray]:
        """Walk back from every part's end and spell unknown characters as bytes."""
        steps, at, part = [], end.copy(), np.arange(len(begin))
        while len(part):
            piece = last[at]
            strange = piece == self.unknown
            ids = np.where(strange, self.byte_ids[data[at - 1]], piece)
            steps.append((part, ids))
            at = at - np.where(strange, 1, self.lengths[piece])
            inside = strange & ((data[at] & 0xC0) == 0x80)
            last[at[inside]] = self.unknown
            more = at > begin[part]
            at, part = at[more], part[more]
        if not steps:
            return np.zeros(0, np.int32), np.zeros(0, np.int64)
        part = np.concatenate([p for p, _ in reversed(steps)])
        ids = np.concatenate([i for _, i in reversed(steps)])
        return ids[np.argsort(part, kind="stable")].astype(np.int32), np.bincount(part, minlength=len(begin))

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts in order, and how many each text has. Empty texts have none."""
        data, offsets = texts.data, texts.offsets
        if len(data) == 0:
            return np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
        blank = BLANK.encode()
        if blank in data.tobytes():  # this character reads as a space
            parts = [data[a:b].tobytes().replace(blank, b" ") for a, b in zip(offsets[:-1], offsets[1:])]
            data, offsets = np.frombuffer(b"".join(parts), np.uint8), np.cumsum([0, *map(len, parts)])
        filled = np.flatnonzero(np.diff(offsets) > 0)
        data = np.insert(data, offsets[filled], ord(" "))
        first = offsets[filled] + np.arange(len(filled))
        is_blank, alone = data == ord(" "), self.alone[data]
        cut = alone.copy()
        cut[1:] |= alone[:-1] | (is_blank[1:] & ~is_blank[:-1])
        cut[first] = True
        begin = np.flatnonzero(cut)
        end = np.append(begin[1:], len(data))
        single = alone[begin]
        _, example, number = np.unique(span_hashes(data, begin[~single], end[~single]),
                                       return_index=True, return_inverse=True)
        ids, counts = self._encode_parts(data, begin[~single][example], end[~single][example])
        # After the distinct parts' ids stand those of the 256 bytes, for characters that are parts of their own.
        number_of = np.empty(len(begin), np.int64)
        number_of[~single], number_of[single] = number, data[begin[single]] + np.int64(len(counts))
        ids, counts = np.concatenate([ids, self.alone_ids]), np.concatenate([counts, np.ones(256, np.int64)])
        each = counts[number_of]
        sizes = np.zeros(len(texts), np.int64)
        sizes[filled] = np.add.reduceat(each, np.searchsorted(begin, first)) if len(first) else 0
        return ids[ranges((np.cumsum(counts) - counts)[number_of], each)], sizes

    def _encode_parts(self, data, begin, end) -> tuple[np.ndarray, np.ndarray]:
        """Copy the given parts end to end, a zero byte after each, and encode them."""
        sizes = end - begin
        starts = np.cumsum(sizes + 1) - sizes - 1
        joined = np.zeros(int((sizes + 1).sum()), np.uint8)
        joined[ranges(starts, sizes)] = data[ranges(begin, sizes)]
        return self._solve(joined, starts, starts + sizes)

    def decode(self, ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """UTF-8 bytes and byte length of each text; the first blank is left out."""
        lengths = self.lengths[ids]
        data = self.spelling[ranges(self.offsets[ids], lengths)]
        ends = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])[np.concatenate([[0], np.cumsum(sizes)])]
        total = np.diff(ends)
        first = ends[:-1][total > 0]
        first = first[data[first] == ord(" ")]
        total[np.searchsorted(ends, first, "right") - 1] -= 1
        return np.delete(data, first), total


@lru_cache(2)
def _model(model: bytes) -> PieceModel:
    return PieceModel(model)


def encode(text: Column, model: bytes) -> Column:
    """Piece ids (array<int>) of each whole text, as the model's own library gives them.

    ``model`` holds the bytes of a ``.model`` file. NULL and empty texts have no pieces.
    """
    @F.arrow_udf("array<int>")
    def pieces(texts: pa.Array) -> pa.Array:
        out = [_model(model).encode(x) for x in slices(texts, SLICE_BYTES)]
        ids = np.concatenate([np.zeros(0, np.int32), *(ids for ids, _ in out)])
        ends = np.cumsum(np.concatenate([[0], *(sizes for _, sizes in out)]))
        return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids))

    return pieces(text)


def decode(ids: Column, model: bytes) -> Column:
    """The text that piece ids spell; control pieces are silent and broken UTF-8 becomes U+FFFD.

    NULL reads as no pieces, which spell the empty text.
    """
    @F.arrow_udf("string")
    def spelled(lists: pa.Array) -> pa.Array:
        sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
        ids, ends = lists.flatten().to_numpy(zero_copy_only=False), np.concatenate([[0], np.cumsum(sizes)])
        # Rows are spelled in parts of about PART_IDS pieces, which bounds the working memory.
        cuts = np.unique(np.append(np.searchsorted(ends, np.arange(0, ends[-1] + 1, PART_IDS)), len(sizes)))
        parts = [_model(model).decode(ids[ends[a]:ends[b]], sizes[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]
        data = np.concatenate([np.zeros(0, np.uint8), *(data for data, _ in parts)])
        total = np.concatenate([np.zeros(0, np.int64), *(total for _, total in parts)])
        ends = np.concatenate([[0], np.cumsum(total)])
        binary = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(lists), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data)])
        try:
            return binary.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([x.decode(errors="replace") for x in binary.to_pylist()], pa.string())

    return spelled(ids)


def encoded_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id``, its piece ids and their number, and whether they decode to the very same text.

    A NULL text has no pieces and is compared as an empty one. ``restored`` is false only for texts
    that hold U+2581, which the model reads as a space. Repeated rows and NULL ids are kept.
    """
    text = F.coalesce("text", F.lit(""))
    ids = encode(text, model)
    return docs.select("doc_id", ids.alias("piece_ids"), F.size(ids).cast("long").alias("n_pieces"),
                       (decode(ids, model) == text).alias("restored"))
