"""Benchmark passages inside documents, found by fingerprints of windows as long as the benchmark's items.

Every window of a document that has an item's number of words is compared
with the items of that length. A document that is somewhat shorter than an item is
compared with it as a whole. SimHash fingerprints are cut into one block
more than bits may differ, so two fingerprints within the radius share a block, and
an index on (length, block, value) finds them all. The weighted Jaccard
similarity of the five-word shingles, each as heavy as its number of
occurrences, then decides. A window with too few of the benchmark's shingles
to reach the required similarity is not fingerprinted. Items of fewer than
five words have no shingles; they are found where their words stand in the same order.

The benchmark is read in blocks of bounded size; the documents are scanned
once for each block, without a shuffle.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekdelta.llm.pieces import ranges
from weekdelta.llm.text_arrays import Texts, combine, slices, words

SHINGLE = 5
RADIUS = 16
ITEMS_PER_BLOCK = 5000
WORD_BREAK = r"[ \t-\r]+"
MATCH = "array<struct<item_id: long, position: long, similarity: double>>"


def shingles(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the five-word shingles of all texts, the text of each, and its first word's place in the text."""
    found = words(texts, lower=True)
    at = np.flatnonzero(found.text[SHINGLE - 1:] == found.text[:len(found.text) - SHINGLE + 1]) \
        if len(found.text) >= SHINGLE else np.zeros(0, int)
    owner = found.text[at]
    first = np.searchsorted(found.text, np.arange(len(texts)))
    if not len(at):
        return np.zeros(0, np.uint64), owner, at
    return combine(*(found.hash[at + i] for i in range(SHINGLE))), owner, at - first[owner]


def window_fingerprints(hashes: np.ndarray, starts: np.ndarray, size: int | np.ndarray) -> np.ndarray:
    """SimHash of ``size`` shingles from each start; every start may have a size of its own."""
    out = np.zeros(len(starts), np.uint64)
    for bit in range(64):
        ones = np.concatenate([[0], np.cumsum((hashes >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)])
        out |= (2 * (ones[starts + size] - ones[starts]) > size).astype(np.uint64) << np.uint64(bit)
    return out


def blocks(fingerprints: np.ndarray, size: int) -> np.ndarray:
    """Index keys, one column for each of ``RADIUS + 1`` blocks: item size, block number and the block's bits."""
    cuts = np.arange(RADIUS + 2) * 64 // (RADIUS + 1)
    columns = []
    for i, (low, high) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist())):
        value = (fingerprints >> np.uint64(low)) & np.uint64((1 << (high - low)) - 1)
        columns.append(((size * (RADIUS + 1) + i) << 8) + value.astype(np.int64))
    return np.stack(columns, 1)


class Benchmark:
    """One block of items, indexed by length and fingerprint blocks; items of fewer than five words by their hash."""

    def __init__(self, items: list[tuple[int, str]], similarity: float):
        self.similarity = similarity
        self.ids, self.counts, prints, keys, numbers = [], [], [], [], []
        #: By number of words: the items of each hash.
        self.phrases: dict[int, dict[int, list[int]]] = {}
        for item_id, text in items:
            for part in slices(pa.array([text], pa.string()), 1 << 40):
                hashes, _, _ = shingles(part)
                if len(hashes):
                    own = window_fingerprints(hashes, np.zeros(1, int), len(hashes))
                    keys.append(blocks(own, len(hashes))[0])
                    numbers.append(np.full(RADIUS + 1, len(self.ids)))
                    prints.append(own)
                    self.ids.append(item_id)
                    self.counts.append(Counter(hashes.tolist()))
                elif len(found := words(part, lower=True).hash):
                    phrase = int(combine(*found[:, None])[0])
                    self.phrases.setdefault(len(found), {}).setdefault(phrase, []).append(item_id)
        self.sizes = sorted({c.total() for c in self.counts})
        self.known = np.array(sorted({h for c in self.counts for h in c}), np.uint64)
        self.seen = np.zeros(1 << 20, bool)
        self.seen[(self.known >> np.uint64(44)).astype(np.int64)] = True
        if self.ids:
            self.prints, keys, numbers = np.concatenate(prints), np.concatenate(keys), np.concatenate(numbers)
            order = np.argsort(keys, kind="stable")
            self.keys, self.numbers = keys[order], numbers[order]

    def find(self, texts: Texts) -> dict[int, list[dict]]:
        """For each text with benchmark passages the best window for every item found."""
        hashes, owner, place = shingles(texts)
        known = self.seen[(hashes >> np.uint64(44)).astype(np.int64)]
        known[known] = np.isin(hashes[known], self.known)
        touched = np.zeros(len(texts), bool)
        touched[owner[known]] = True
        inside = touched[owner]
        hashes, owner, place, known = hashes[inside], owner[inside], place[inside], known[inside]
        best: dict[tuple[int, int], tuple[float, int]] = {}
        total = np.concatenate([[0], np.cumsum(known)])
        begins = np.flatnonzero(np.diff(owner, prepend=-1))
        lengths = np.diff(begins, append=len(owner))
        known_in_text = total[begins + lengths] - total[begins]
        for size in self.sizes:
            starts = np.arange(len(hashes) - size + 1)
            # At least this share of a window's shingles must be the item's own.
            starts = starts[(total[size:] - total[:len(starts)] >= self.similarity * size)
                            & (owner[size - 1:] == owner[:len(starts)])] if len(starts) else starts
            short = (lengths < size) & (known_in_text >= self.similarity * size)
            for starts, length in ((starts, size), (begins[short], lengths[short])):
                for window, end, item in self._candidates(hashes, starts, length, size) if len(starts) else ():
                    similarity = self._similarity(hashes[window:end], item)
                    key = int(owner[window]), item
                    if similarity >= self.similarity and similarity > best.get(key, (0, 0))[0]:
                        best[key] = similarity, int(place[window])
        out: dict[int, list[dict]] = {}
        for (text, item), (similarity, position) in sorted(best.items()):
            out.setdefault(text, []).append(
                {"item_id": self.ids[item], "position": position, "similarity": similarity})
        for text, item_id, position in self._phrases_in(texts) if self.phrases else ():
            out.setdefault(text, []).append({"item_id": item_id, "position": position, "similarity": 1.0})
        return out

    def _phrases_in(self, texts: Texts) -> Iterator[tuple[int, int, int]]:
        """Text, item and first place of every item of fewer than five words."""
        found = words(texts, lower=True)
        first = np.searchsorted(found.text, np.arange(len(texts)))
        for size, items in self.phrases.items():
            at = np.flatnonzero(found.text[size - 1:] == found.text[:max(len(found.text) - size + 1, 0)])
            if not len(at):
                continue
            hashes = combine(*(found.hash[at + i] for i in range(size)))
            known = np.isin(hashes, np.array(list(items), np.uint64))
            at, hashes = at[known], hashes[known]
            _, earliest = np.unique(np.stack([found.text[at].astype(np.uint64), hashes]), axis=1, return_index=True)
            for place, phrase in zip(at[earliest].tolist(), hashes[earliest].tolist()):
                text = int(found.text[place])
                yield from ((text, item_id, int(place - first[text])) for item_id in items[phrase])

    def _candidates(self, hashes: np.ndarray, starts: np.ndarray, length: int | np.ndarray,
                    size: int) -> Iterator[tuple[int, int, int]]:
        """Start and end of windows, and items of ``size`` whose fingerprints differ in at most ``RADIUS`` bits."""
        ends = starts + length
        lowest, highest = int(starts.min()), int(ends.max())
        prints = window_fingerprints(hashes[lowest:highest], starts - lowest, length)
        keys = blocks(prints, size).ravel()
        first = np.searchsorted(self.keys, keys, "left")
        count = np.searchsorted(self.keys, keys, "right") - first
        window = np.repeat(np.repeat(np.arange(len(starts)), RADIUS + 1), count)
        pairs = np.unique(window * len(self.ids) + self.numbers[ranges(first, count)])
        window, item = pairs // len(self.ids), pairs % len(self.ids)
        close = np.bitwise_count(prints[window] ^ self.prints[item]) <= RADIUS
        return zip(starts[window[close]].tolist(), ends[window[close]].tolist(), item[close].tolist())

    def _similarity(self, window: np.ndarray, item: int) -> float:
        own, other = Counter(window.tolist()), self.counts[item]
        return (own & other).total() / (own | other).total()


def _item_blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    block = []
    for row in benchmark.select("item_id", "text").where("text is not null").toLocalIterator():
        block.append((row.item_id, row.text))
        if len(block) == ITEMS_PER_BLOCK:
            yield block
            block = []
    if block:
        yield block


def passages(text: Column, items: list[tuple[int, str]], similarity: float) -> Column:
    """The items found in each whole text: id, number of the first word, and similarity."""
    cache: list[Benchmark] = []

    @F.arrow_udf(MATCH)
    def find(texts: pa.Array) -> pa.Array:
        if not cache:
            cache.append(Benchmark(items, similarity))
        rows: list[list[dict]] = []
        for part in slices(texts):
            found = cache[0].find(part)
            rows += [found.get(i, []) for i in range(len(part))]
        return pa.array(rows, pa.list_(pa.struct(
            [("item_id", pa.int64()), ("position", pa.int64()), ("similarity", pa.float64())])))

    return find(text)


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """One row for every document row and benchmark item that it holds: the best place and its similarity.

    Documents without such a passage have no row. NULL texts hold none. Items that repeat are all reported. Of equally
    similar places the first one counts.
    """
    found = docs.select("doc_id", F.lit(None).cast(MATCH).alias("m")).limit(0)
    for items in _item_blocks(benchmark):
        found = found.union(docs.select("doc_id", passages(F.col("text"), items, similarity)))
    return found.select("doc_id", F.explode("m").alias("m")).select("doc_id", "m.*")


def keep_clean(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage, with their own columns.

    An item of fewer than five words is an ordinary phrase inside a longer text. It rejects only documents that are
    themselves shorter than five words.
    """
    is_phrase = F.size(F.split(F.trim(F.regexp_replace("text", WORD_BREAK, " ")), " ")) < SHINGLE
    for phrases in (False, True):
        for items in _item_blocks(benchmark.where(is_phrase if phrases else ~is_phrase)):
            holds = F.size(passages(F.col("text"), items, similarity)) > 0
            docs = docs.where(~F.coalesce(holds & is_phrase if phrases else holds, F.lit(False)))
    return docs
