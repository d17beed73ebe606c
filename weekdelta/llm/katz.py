"""A Katz backoff language model over words, trained and evaluated with Spark tables.

``P(word | previous word)`` is the Good-Turing discounted share of a word pair
if training saw the pair, else the word's own probability times a weight
that makes the previous word's distribution sum to one. Unseen words share
the probability that Good-Turing sets aside for them.

Every word and every pair of neighbouring words is counted. There are nearly as many different
pairs as words of text, so they are not sent around one by one. The texts are packed into blocks,
and each block asks once for all its different words and pairs: it sends their sorted hashes with its own
counts to the tasks that add them up, and gets back the sums in the same order.
"""

from __future__ import annotations

import gc
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekdelta.llm.sampling import fold
from weekdelta.llm.text_arrays import Texts, combine, slices, words
from weekdelta.session import cut_lineage

END = np.uint64(0x5EED0FE0D0000001)
#: Tokens of a block of texts (a longer text stands alone), and of the input for each share of the hashes.
BLOCK_TOKENS = 2_000_000
SHARE_TOKENS = 2_000_000
#: Counts above this are taken as they are.
DISCOUNTED = 5
WORDS, PAIRS, FOLLOWERS = range(3)
ANSWER = "block long, kind int, share int, data binary"


def tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (A-Z in lower case), each text's followed by :data:`END`, and the text of each."""
    found = words(texts, lower=True)
    ends = np.searchsorted(found.text, np.arange(len(texts)), "right")
    return np.insert(found.hash, ends, END), np.insert(found.text, ends, np.arange(len(texts)))


def pack(values: np.ndarray) -> bytes:
    """Compressed bytes of an array, all first bytes of its numbers first, then all second ones, and so on."""
    planes = np.ascontiguousarray(values.reshape(-1, 1).view(np.uint8).T)
    return planes.size.to_bytes(8, "little") + pa.Codec("zstd", 1).compress(planes.tobytes(), asbytes=True)


def unpack(data: bytes, kind: type) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.Codec("zstd").decompress(data[8:], size, asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def pack_sorted(hashes: np.ndarray) -> bytes:
    return pack(np.diff(hashes, prepend=np.uint64(0)))


def unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data, np.uint64), dtype=np.uint64)


class Block:
    """The tokens of some texts as places in the sorted ``vocabulary``, and their different pairs."""

    def __init__(self, vocabulary: bytes, places: bytes, sizes: bytes, held_out: bytes):
        self.vocabulary, self.places = unpack_sorted(vocabulary), unpack(places, np.uint32).astype(np.int64)
        self.sizes, self.held_out = unpack(sizes, np.int64), unpack(held_out, np.bool_)
        self.owner = np.repeat(np.arange(len(self.sizes)), self.sizes)
        self.trains = ~self.held_out[self.owner]
        self.second = np.flatnonzero(self.owner[1:] == self.owner[:-1]) + 1
        code = self.places[self.second - 1] * len(self.vocabulary) + self.places[self.second]
        code, self.pair = np.unique(code, return_inverse=True)
        self.before, self.after = code // len(self.vocabulary), code % len(self.vocabulary)
        hashes = combine(self.vocabulary[self.before], self.vocabulary[self.after])
        self.order = np.argsort(hashes)
        self.pair_hashes = hashes[self.order]

    def word_counts(self) -> np.ndarray:
        """Occurrences of each word in this block's training texts."""
        return np.bincount(self.places, self.trains, len(self.vocabulary))

    def pair_counts(self) -> np.ndarray:
        return np.bincount(self.pair, self.trains[self.second], len(self.before))

    def in_pair_order(self, sums: np.ndarray) -> np.ndarray:
        """Undo the sorting by hash."""
        out = np.empty_like(sums)
        out[self.order] = sums
        return out


def _blocks(docs: DataFrame, size: int) -> DataFrame:
    """The rows of ``docs`` (``doc_id``, ``held_out``, ``text``) packed into blocks of about ``size`` tokens."""
    def packed(parts: list[tuple]) -> pa.RecordBatch:
        hashes, sizes, held_out = (np.concatenate(x) for x in list(zip(*parts))[:3])
        vocabulary, places = np.unique(hashes, return_inverse=True)
        ids = pa.concat_arrays([p[3] for p in parts])
        return pa.RecordBatch.from_pydict({
            "ids": pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
            "vocabulary": [pack_sorted(vocabulary)], "places": [pack(places.astype(np.uint32))],
            "sizes": [pack(sizes)], "held_out": [pack(held_out)], "tokens": [len(hashes)]})

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, gathered = [], 0
        for batch in batches:
            at = 0
            for part in slices(batch.column(2)):
                hashes, owner = tokens(part)
                if gathered and gathered + len(hashes) > size:
                    yield packed(parts)
                    parts, gathered = [], 0
                parts.append((hashes, np.bincount(owner, minlength=len(part)),
                              batch.column(1)[at:at + len(part)].to_numpy(zero_copy_only=False).astype(bool),
                              # A copy, since a slice would keep the whole batch with its texts.
                              batch.column(0).take(pa.array(np.arange(at, at + len(part))))))
                gathered += len(hashes)
                at += len(part)
        if parts:
            yield packed(parts)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"ids array<{id_type}>, vocabulary binary, places binary, sizes binary, held_out binary, tokens long"
    return cut_lineage(docs.mapInArrow(gather, schema).withColumn("block", F.monotonically_increasing_id()))


def _questions(block: int, kind: int, hashes: np.ndarray, values: list[np.ndarray], shares: int) -> list[dict]:
    """One row for each share of all possible hashes."""
    cuts = [0, *np.searchsorted(hashes, np.array([(i << 64) // shares for i in range(1, shares)], np.uint64)), len(hashes)]
    return [{"block": block, "kind": kind, "share": i, "hashes": pack_sorted(hashes[a:b]),
             "data": pack(np.concatenate([v[a:b] for v in values]))} for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:]))]


_QUESTION = pa.schema([("block", pa.int64()), ("kind", pa.int32()), ("share", pa.int32()),
                       ("hashes", pa.binary()), ("data", pa.binary())])
_QUESTION_DDL = "block long, kind int, share int, hashes binary, data binary"


def _answers(questions: DataFrame) -> DataFrame:
    """For every question the sums of all blocks' values, in the order of its hashes.

    One answer for each kind and share also says, in ``frequency``, how many hashes have the sums 1 to
    ``DISCOUNTED + 1``, how many have any, and what all add up to.
    """
    def add_up(table: pa.Table) -> pa.Table:
        asked = [unpack_sorted(x) for x in table["hashes"].to_pylist()]
        ends = np.cumsum([len(x) for x in asked])[:-1]
        values = [unpack(x, np.float64).reshape(-1, len(h)) if len(h) else None
                  for x, h in zip(table["data"].to_pylist(), asked)]
        known, place = np.unique(np.concatenate(asked), return_inverse=True)
        values = [v for v in values if v is not None]
        sums = [np.bincount(place, row, len(known)) for row in np.concatenate(values, 1)] if values else [np.zeros(0)]
        answers = [pack(np.concatenate(x)) for x in zip(*(np.split(s[place], ends) for s in sums))]
        first = sums[0]
        frequency = [*(int((first == r).sum()) for r in range(1, DISCOUNTED + 2)), int((first > 0).sum()), int(first.sum())]
        return pa.table({"block": table["block"], "kind": table["kind"], "share": table["share"],
                         "data": pa.array(answers, pa.binary()),
                         "frequency": pa.array([frequency] + [None] * (len(asked) - 1), pa.list_(pa.int64()))})

    return questions.groupBy("kind", "share").applyInArrow(add_up, f"{ANSWER}, frequency array<long>")


def _free_shuffles(docs: DataFrame) -> None:
    """Let Spark delete the shuffle files of finished steps, which it does when the driver collects its garbage.

    Each pass frees what only the garbage of the one before held on to.
    """
    for _ in range(3):
        gc.collect()
        docs.sparkSession.sparkContext._jvm.System.gc()
        time.sleep(0.7)


def discounts(frequency: dict[int, int]) -> list[float]:
    """Katz's factors for counts 1 to :data:`DISCOUNTED`; ``frequency`` says how many entries have each count.

    Where the counts are too sparse for Good-Turing, half an occurrence is taken off.
    """
    k = DISCOUNTED
    rest = (k + 1) * frequency.get(k + 1, 0) / max(frequency.get(1, 0), 1)
    out = []
    for r in range(1, k + 1):
        n, more = frequency.get(r, 0), frequency.get(r + 1, 0)
        factor = ((r + 1) * more / (r * n) - rest) / (1 - rest) if n and rest < 1 else 0
        out.append(factor if 0 < factor < 1 else 1 - 0.5 / r)
    return out


@dataclass(frozen=True)
class KatzModel:
    """What the model's probabilities depend on besides the counts of the words and pairs at hand."""

    total: int
    distinct: int
    once: int
    mass: float  # discounted occurrences of all words
    word_factors: np.ndarray  # discount of each count, 1 for 0 and from DISCOUNTED + 1 on
    pair_factors: np.ndarray

    @classmethod
    def of(cls, word_frequency: list[int], pair_frequency: list[int]) -> KatzModel:
        """From the number of words and of pairs that occur 1, 2, ... times, of all, and of their occurrences."""
        *seen, distinct, total = word_frequency
        factors = [np.array([1, *discounts(dict(enumerate(x[:DISCOUNTED + 1], 1))), 1]) for x in (seen, pair_frequency)]
        lost = sum(r * n * (1 - factors[0][r]) for r, n in enumerate(seen, 1))
        return cls(total, distinct, seen[0], total - lost or 1.0, *factors)

    @staticmethod
    def factor(factors: np.ndarray, n: np.ndarray) -> np.ndarray:
        return factors[np.minimum(n, DISCOUNTED + 1).astype(int)]

    def base(self, n: np.ndarray) -> np.ndarray:
        """log10 probability of words by their counts, smoothed by half an occurrence."""
        return np.log10((n + 0.5) / (self.total + 0.5 * (self.distinct + 1)))

    def alone(self, n: np.ndarray) -> np.ndarray:
        """Probability of words whatever comes before. As many unseen words as words seen once share those' probability."""
        set_aside = (self.once + 1) / (self.total + 2)
        return np.where(n > 0, self.factor(self.word_factors, n) * n * (1 - set_aside) / self.mass, set_aside / (self.once + 1))

    def followers(self, block: Block, n: np.ndarray, pairs: np.ndarray) -> list[np.ndarray]:
        """The block's part in two sums over the words that follow each word: discounted counts, and probabilities alone.

        A pair that several blocks hold is shared out among them by their counts.
        """
        own = block.pair_counts()
        share = own / np.maximum(pairs, 1)
        size = len(block.vocabulary)
        return [np.bincount(block.before, self.factor(self.pair_factors, pairs) * own, size),
                np.bincount(block.before, self.alone(n)[block.after] * share, size)]

    def conditional(self, before: np.ndarray, alone: np.ndarray, pairs: np.ndarray, kept: np.ndarray,
                    followers: np.ndarray) -> np.ndarray:
        """log10 probability of words after others, by the counts of the words ``before`` and of the ``pairs``.

        ``kept`` and ``followers`` are the sums of :meth:`followers` for the words before. If none of a word's
        pairs is rare enough for a discount, half an occurrence is set aside for other followers.
        """
        total = np.maximum(before, 1)
        scale = np.where(kept > total - 1e-6, (total - 0.5) / total, 1.0)
        seen = scale * self.factor(self.pair_factors, pairs) * pairs / total
        weight = (1 - scale * kept / total) / np.maximum(1 - followers, 1e-12)
        return np.log10(np.where(pairs > 0, seen, np.where(before > 0, weight, 1.0) * alone))


def _with_answers(blocks: DataFrame, answers: DataFrame, use: Callable, schema: str) -> DataFrame:
    """``use(number, ids, block, sums by kind)`` for every block; it returns an Arrow table."""
    def run(table: pa.Table) -> pa.Table:
        rows = table.drop_columns(["ids"]).to_pylist()
        own = next(i for i, r in enumerate(rows) if r["kind"] is None)
        sums: dict[int, list] = {}
        for row in sorted((r for r in rows if r["kind"] is not None), key=lambda r: r["share"]):
            values = unpack(row["data"], np.float64)
            sums.setdefault(row["kind"], []).append(values.reshape(1 + (row["kind"] == FOLLOWERS), -1))
        row = rows[own]
        block = Block(row["vocabulary"], row["places"], row["sizes"], row["held_out"])
        ids = table["ids"].combine_chunks()
        return use(row["block"], ids.slice(own, 1).flatten(), block, {k: np.concatenate(v, 1) for k, v in sums.items()})

    together = blocks.drop("tokens").unionByName(answers.select("block", "kind", "share", "data"), allowMissingColumns=True)
    return together.groupBy("block").applyInArrow(run, schema)


def score(docs: DataFrame, block_tokens: int | None = None, share_tokens: int | None = None) -> DataFrame:
    """Token counts and log10 probabilities of each whole text under the word counts and the model.

    The model counts all whole texts that are not ``held_out``. Without any, every token has the same probability.
    """
    blocks = _blocks(docs.select("doc_id", "held_out", "text"), block_tokens or BLOCK_TOKENS)
    shares = 1 + (blocks.agg(F.sum("tokens")).first()[0] or 0) // (share_tokens or SHARE_TOKENS)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                number = row.pop("block")
                block = Block(**row)
                yield pa.RecordBatch.from_pylist(
                    _questions(number, WORDS, block.vocabulary, [block.word_counts()], shares)
                    + _questions(number, PAIRS, block.pair_hashes, [block.pair_counts()[block.order]], shares), _QUESTION)

    counts = cut_lineage(_answers(blocks.select("block", "vocabulary", "places", "sizes", "held_out").mapInArrow(ask, _QUESTION_DDL)))
    _free_shuffles(docs)
    frequency = {r[0]: [x or 0 for x in r[1:]] for r in counts.where("frequency is not null").groupBy("kind").agg(
        *(F.sum(F.get("frequency", F.lit(i))) for i in range(DISCOUNTED + 3))).collect()}
    nothing = [0] * (DISCOUNTED + 3)
    model = KatzModel.of(frequency.get(WORDS, nothing), frequency.get(PAIRS, nothing))

    def ask_followers(number: int, ids: pa.Array, block: Block, sums: dict) -> pa.Table:
        values = model.followers(block, sums[WORDS][0], block.in_pair_order(sums[PAIRS][0]))
        return pa.Table.from_pylist(_questions(number, FOLLOWERS, block.vocabulary, values, shares), _QUESTION)

    def evaluate(number: int, ids: pa.Array, block: Block, sums: dict) -> pa.Table:
        n, pairs, (kept, followers) = sums[WORDS][0], block.in_pair_order(sums[PAIRS][0]), sums[FOLLOWERS]
        alone, before = model.alone(n), block.before
        logs = np.log10(alone)[block.places]
        logs[block.second] = model.conditional(n[before], alone[block.after], pairs, kept[before], followers[before])[block.pair]
        total = lambda values: np.bincount(block.owner, values[block.places], len(block.sizes))
        return pa.table({"doc_id": ids, "held_out": block.held_out, "n_tokens": block.sizes,
                         "n_known": total(n > 0).astype(np.int64), "train_tokens": np.full(len(ids), model.total),
                         "base_score": total(model.base(n)), "score": np.bincount(block.owner, logs, len(block.sizes))})

    followers = cut_lineage(_answers(_with_answers(blocks, counts, ask_followers, _QUESTION_DDL)))
    _free_shuffles(docs)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return _with_answers(blocks, counts.unionByName(followers), evaluate, f"doc_id {id_type}, held_out boolean, n_tokens long, "
                         "n_known long, train_tokens long, base_score double, score double")


def language_model_scores(docs: DataFrame) -> DataFrame:
    """Scores of all texts under a model of those that are not held out, a fifth of all ids.

    A NULL or empty text consists of the end alone. Repeated rows and NULL ids are kept.
    """
    return score(docs.select("doc_id", (fold(F.col("doc_id"), 5) == 1).alias("held_out"), "text"))
