"""Removing long passages that occur more than once, in one document or in several.

Every window of ``length`` bytes is handed to the piece of text that it chooses as
its anchor (:mod:`weekdelta.llm.anchors`), so equal windows meet whichever documents
hold them, and tasks compare only texts around anchors that occur again. They do it on
a Burrows-Wheeler transform. Breadth-first backward extension of its intervals gives
the places where neighbouring suffixes share 0, 1, 2, ... bytes and stops at
``length``: what has not been told apart by then is repeated.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekdelta.llm.anchors import GRAM, PLACE_BITS, anchors
from weekdelta.llm.text_arrays import Texts, span_hashes
from weekdelta.session import checkpoint_root

LENGTH = 400
#: Bytes that a task compares at once.
BLOCK = 1 << 20
#: An anchor with more different surroundings than this has its windows compared by hashes, spread over all tasks.
#: So many of them make a block of 4 to 6 MB, for which a task needs about half a GB.
CROWD = 8192
TEXT = ["key", "n_bytes"]
PLACE = ["hash", "lead", "context"]


# ---------------------------------------------------------------- inside a task

def suffix_order(data: np.ndarray, depth: int) -> np.ndarray:
    """Positions in the order of the next ``depth`` bytes (or more), going round at the end."""
    n = len(data)
    keys = np.zeros(n, np.uint64)
    for i in range(8):
        keys = (keys << np.uint64(8)) | np.roll(data, -i)
    order, done, bits = np.argsort(keys), 8, np.uint64(max(n - 1, 1).bit_length())
    ordered = keys[order]
    while True:
        ranks = np.cumsum(np.concatenate([[False], ordered[1:] != ordered[:-1]]), dtype=np.uint64)
        if done >= depth or int(ranks[-1]) == n - 1:
            return order
        rank = np.empty(n, np.uint64)
        rank[order] = ranks
        keys = (rank << bits) | np.roll(rank, -done)
        if bits <= 21:
            # Two ranks and the position fit into one number, and sorting numbers is faster than sorting positions.
            ordered = np.sort((keys << bits) | np.arange(n, dtype=np.uint64))
            order = (ordered & np.uint64((1 << int(bits)) - 1)).astype(np.int64)
            ordered >>= bits
        else:
            order = np.argsort(keys)
            ordered = keys[order]
        done *= 2


def classes(data: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Number of each row of ``order``: rows share it just when their next ``length`` bytes are equal.

    Rows are split into intervals by ever longer common prefixes. When an interval
    splits, only its smaller parts are visited. Their rows are extended backwards: two rows with the same
    byte before them and no such row between are neighbours one byte earlier, and have now been told apart.
    """
    n = len(data)
    before = data[order - 1]
    source = np.argsort(before, kind="stable").astype(np.int32)  # Row t starts one byte before row source[t].
    target = np.empty(n, np.int32)
    target[source] = np.arange(n, dtype=np.int32)
    told = np.zeros(n + 1, bool)  # Row t has been told apart from row t - 1.
    told[0] = told[n] = True
    first = data[order]
    new = np.flatnonzero(first[1:] != first[:-1]) + 1
    told[new] = True
    owner = np.zeros(n, np.int32)
    begin, end, used = np.zeros(n + 1, np.int64), np.zeros(n + 1, np.int64), 1
    end[0] = n
    for _ in range(length - 1):
        if not len(new):
            break
        # Parts of every interval that the new boundaries (ascending) split: one from its begin, one from each boundary.
        split = owner[new]
        opens = np.concatenate([[True], split[1:] != split[:-1]])
        parents = split[opens]
        heads = np.flatnonzero(opens) + np.arange(len(parents))
        starts = np.empty(len(new) + len(parents), np.int64)
        starts[np.arange(len(new)) + np.cumsum(opens)] = new
        starts[heads] = begin[parents]
        counts = np.diff(heads, append=len(starts))
        ids = np.repeat(parents, counts)
        ends = np.append(starts[1:], 0)
        ends[heads + counts - 1] = end[parents]
        sizes = ends - starts
        # The largest part keeps the number of the interval.
        largest = np.maximum.reduceat((sizes << 32) + np.arange(len(starts)), heads) & ((1 << 32) - 1)
        begin[ids[largest]], end[ids[largest]] = starts[largest], ends[largest]
        small = np.ones(len(starts), bool)
        small[largest] = False
        starts, ends, sizes = starts[small], ends[small], sizes[small]
        numbers = np.arange(used, used + len(starts))
        used += len(starts)
        begin[numbers], end[numbers] = starts, ends
        rows = np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
        owner[rows] = np.repeat(numbers.astype(np.int32), sizes)
        at = target[rows]
        at = np.concatenate([at, at + 1])
        at = at[~told[at]]
        new = np.sort(at[owner[source[at]] != owner[source[at - 1]]])
        new = new[np.diff(new, prepend=-1) > 0]
        told[new] = True
    return np.cumsum(told[:n]) - 1


def repeated_windows(texts: Texts, length: int) -> np.ndarray:
    """For every byte, whether the ``length`` bytes from there on lie in one text and start anywhere else as well."""
    inside = np.zeros(len(texts.data), bool)
    places = np.arange(len(texts.data))
    inside = places + length <= texts.offsets[1:][texts.owner(places)]
    order = suffix_order(texts.data, length)
    number = classes(texts.data, order, length)
    counts = np.bincount(number, inside[order])
    found = np.zeros(len(texts.data), bool)
    found[order] = counts[number] > 1
    return found & inside


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of each run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.view(np.int8), [0]])))
    return edges[::2], edges[1::2]


def _pieces(text: bytes, length: int) -> Iterator[tuple[int, Texts]]:
    """A text in parts short enough for :func:`anchors`; each window lies whole in just one of them."""
    step = (1 << PLACE_BITS) - 2 * length
    for start in range(0, max(len(text) - length + 1, 0), step):
        part = np.frombuffer(text, np.uint8, min(step + length - 1, len(text) - start), start)
        yield start, Texts(part, np.array([0, len(part)]))


def _find_anchors(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, sizes = (np.asarray(batch.column(i)) for i in (0, 1))
            for i, text in enumerate(batch.column(2)):
                for start, part in _pieces(text.as_py(), length):
                    a = anchors(part, length)
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (
                        np.full(len(a.begin), keys[i]), np.full(len(a.begin), sizes[i]), a.begin + start, a.end - a.begin,
                        a.lead, a.hash.view(np.int64), a.context.view(np.int64))], [*TEXT, "begin", "size", "lead", "hash", "context"])
    return run


def _compare(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by anchor. A block ends where the next anchor begins, so equal windows stay together."""
        held, size = [], 0
        for batch in batches:
            for row in batch.to_pylist():
                if size >= BLOCK and row["hash"] != held[-1]["hash"]:
                    yield found(held)
                    held, size = [], 0
                held.append(row)
                size += len(row["bytes"])
        if held:
            yield found(held)

    def found(rows: list[dict]) -> pa.RecordBatch:
        offsets = np.concatenate([[0], np.cumsum([len(r["bytes"]) for r in rows])])
        texts = Texts(np.frombuffer(b"".join(r["bytes"] for r in rows), np.uint8), offsets)
        begin, end = _runs(repeated_windows(texts, length))
        # Windows at the end of a text reach no further, so no run crosses texts.
        owner = texts.owner(begin)
        return pa.RecordBatch.from_arrays(
            [pa.array([rows[i][c] for i in owner.tolist()], pa.int64()) for c in PLACE]
            + [pa.array(begin - offsets[owner]), pa.array(end - offsets[owner])], [*PLACE, "first", "last"])
    return run


def _window_hashes(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                data = np.frombuffer(row["bytes"], np.uint8)
                first = np.arange(len(data) - length + 1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(first), row[c])) for c in PLACE]
                    + [pa.array(first), pa.array(span_hashes(data, first, first + length).view(np.int64))], [*PLACE, "first", "window"])
    return run


def _digest(text: bytes | None, begins: list[int], ends: list[int]) -> tuple[int, int, str, list[int], list[int]]:
    """Bytes and runs removed, digest of what is left, and the runs."""
    text, spans = text or b"", []
    for begin, end in sorted(zip(begins, ends)):
        if spans and begin <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], end)
        else:
            spans.append([begin, end])
    left, place = hashlib.sha256(), 0
    for begin, end in spans:
        left.update(text[place:begin])
        place = end
    left.update(text[place:])
    return sum(b - a for a, b in spans), len(spans), left.hexdigest(), [a for a, _ in spans], [b for _, b in spans]


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [_digest(*row.values()) for row in batch.select(["bytes", "begins", "ends"]).to_pylist()]
        columns = list(zip(*rows)) or [()] * 5
        types = (pa.int64(), pa.int64(), pa.string(), pa.list_(pa.int64()), pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), *[pa.array(c, t) for c, t in zip(columns, types)]],
            [*TEXT, "n_removed", "n_spans", "kept_sha256", "begins", "ends"])


# ---------------------------------------------------------------- on Spark

def repeated_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """What is left of every text without the passages of at least ``length`` bytes that also start elsewhere.

    One row per row of ``docs``: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes), ``kept_sha256``
    (of the remaining bytes) and the runs as ``begins`` and ``ends``. Texts are UTF-8 bytes; a NULL one is
    empty. All occurrences go, those in the same text and those that overlap included, so of repeated
    rows with long texts nothing is left. Texts shorter than ``length`` stay whole.
    """
    if length < GRAM:
        raise ValueError(f"passages must have at least {GRAM} bytes")
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.xxhash64(text).alias("key"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    # Copies of a text count, but are compared once.
    texts = rows.groupBy(*TEXT).agg(F.first("text").cast("binary").alias("bytes"), F.count(F.lit(1)).alias("copies"))

    found = texts.mapInArrow(_find_anchors(length), ", ".join(
        f"{c} long" for c in (*TEXT, "begin", "size", "lead", "hash", "context")))
    folder = f"{checkpoint_root(docs.sparkSession)}/weekdelta/anchors/{uuid.uuid4().hex}"
    found.write.parquet(folder)
    found = docs.sparkSession.read.parquet(folder)
    contexts = found.groupBy(*PLACE).agg(
        F.count(F.lit(1)).alias("places"), F.min(F.struct(*TEXT, "begin", "size")).alias("sample"))
    around = contexts.groupBy("hash").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
    wanted = contexts.join(around, "hash").groupBy("sample.key", "sample.n_bytes").agg(
        F.collect_list(F.struct(*PLACE, "kinds", "sample.begin", "sample.size")).alias("parts"))
    # All columns of the texts are used in both joins with them, so Spark exchanges the texts once for both.
    parts = texts.where("copies > 0").join(wanted, TEXT).select("bytes", F.explode("parts").alias("p")).select(
        *[f"p.{c}" for c in PLACE], "p.kinds", F.substring("bytes", F.col("p.begin").cast("int") + 1, F.col("p.size").cast("int")).alias("bytes"))

    runs = ", ".join(f"{c} long" for c in (*PLACE, "first", "last"))
    near = parts.where(F.col("kinds") <= CROWD).drop("kinds").repartition("hash").sortWithinPartitions("hash").mapInArrow(
        _compare(length), runs)
    windows = parts.where(F.col("kinds") > CROWD).drop("kinds").mapInArrow(
        _window_hashes(length), ", ".join(f"{c} long" for c in (*PLACE, "first", "window")))
    same = Window.partitionBy("hash", "window")
    crowded = windows.withColumn("n", F.count(F.lit(1)).over(same)).where("n > 1").select(
        *PLACE, "first", (F.col("first") + 1).alias("last"))
    everywhere = contexts.where("places > 1").select(
        *PLACE, F.lit(0).cast("long").alias("first"), (F.col("sample.size") - length + 1).alias("last"))

    covered = found.join(near.unionByName(crowded).unionByName(everywhere), PLACE).select(
        *TEXT, (F.col("begin") + F.col("first")).alias("begin"), (F.col("begin") + F.col("last") + length - 1).alias("end"))
    spans = covered.groupBy(*TEXT).agg(F.collect_list(F.struct("begin", "end")).alias("spans"))
    whole = (F.col("copies") > 1) & (F.col("n_bytes") >= length)
    removed = texts.join(spans, TEXT, "left").select(
        *TEXT, "bytes", *[F.when(whole, F.array(F.lit(0).cast("long") if c == "begin" else F.col("n_bytes")))
                          .otherwise(F.coalesce(f"spans.{c}", F.array().cast("array<long>"))).alias(f"{c}s") for c in ("begin", "end")])
    digests = removed.mapInArrow(_digests, "key long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, "
                                           "begins array<long>, ends array<long>")
    return rows.drop("text").join(digests, TEXT).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "begins", "ends")
