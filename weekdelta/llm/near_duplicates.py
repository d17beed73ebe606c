"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

To find all pairs within ``distance`` bits, a fingerprint is cut into just so
many segments that one of them differs in at most one bit. The index holds
each segment whole, and once for every bit left out. Two fingerprints meet in
an equality join on the whole segment, or on a segment without the one bit
that is 0 in the first and 1 in the second; the full distance is then
checked. Only distinct fingerprints are joined, so exact copies cost nothing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekdelta.llm.components import components
from weekdelta.llm.text_arrays import LOWER, Texts, slices
from weekdelta.session import cut_lineage

SEED = 42


def fingerprints(texts: Texts, shingle: int) -> np.ndarray:
    """One 64-bit SimHash for each text, as signed integers; 0 for a text without words."""
    data, hashes, counts = LOWER[texts.data].tobytes(), [], []
    digest = xxhash.xxh64_intdigest
    for a, b in zip(texts.offsets[:-1].tolist(), texts.offsets[1:].tolist()):
        words = data[a:b].split()
        if len(words) <= shingle:
            found = [digest(b" ".join(words), SEED)] if words else []
        else:
            found = [digest(b" ".join(s), SEED) for s in zip(*(words[i:] for i in range(shingle)))]
        hashes.append(np.array(found, np.uint64))
        counts.append(len(found))
    counts, out = np.array(counts), np.zeros(len(texts), np.uint64)
    filled = np.flatnonzero(counts)
    if len(filled):
        starts = (np.cumsum(counts) - counts)[filled]
        hashes = np.concatenate(hashes)
        for bit in range(64):
            ones = np.add.reduceat((hashes >> np.uint64(bit)) & np.uint64(1), starts)
            out[filled] |= (2 * ones.astype(np.int64) > counts[filled]).astype(np.uint64) << np.uint64(bit)
    return out.view(np.int64)


def simhash(text: Column, shingle: int = 3) -> Column:
    """SimHash (bigint) of the XXH64 hashes of all word shingles of a whole text, A-Z in lower case."""
    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0, np.int64), *(fingerprints(x, shingle) for x in slices(texts))]))

    return fingerprint(text)


def _variants(nodes: DataFrame, name: str, bit: int, segments: int) -> DataFrame:
    """Index entries: each segment whole (its first slot), and without each bit that has the value ``bit``."""
    entries = nodes.select("fingerprint", F.explode(F.sequence(F.lit(0), F.lit(65 * segments - 1))).alias("slot"))
    segment = F.expr("slot div 65")
    entries = entries.withColumn("left_out", F.col("slot") % 65 - 1).withColumn(
        "low", (segment * 64 / segments).cast("int")).withColumn(
        "size", ((segment + 1) * 64 / segments).cast("int") - F.col("low")).where("left_out < size")
    part = F.expr("shiftrightunsigned(fingerprint, low) & shiftrightunsigned(-1L, 64 - size)")
    without = F.expr("part & ~shiftleft(1L, left_out)")
    return entries.withColumn("part", part).where(f"left_out < 0 or getbit(part, greatest(left_out, 0)) = {bit}").select(
        F.col("fingerprint").alias(name), "slot", F.when(F.col("left_out") < 0, F.col("part")).otherwise(without).alias("rest"))


def close_pairs(nodes: DataFrame, distance: int) -> DataFrame:
    """All pairs ``a``, ``b`` of distinct fingerprints in ``nodes`` that differ in at most ``distance`` bits."""
    segments = distance // 2 + 1
    # A fingerprint has over a hundred entries, which size estimates don't count: without the hint, all could be broadcast.
    entries = _variants(nodes, "b", 1, segments).hint("merge")
    pairs = _variants(nodes, "a", 0, segments).join(entries, ["slot", "rest"])
    whole = F.col("slot") % 65 == 0
    return pairs.where((F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)
                       & (~whole | (F.col("a") < F.col("b")))).select("a", "b")


def _grouped(docs: DataFrame, shingle: int, distance: int) -> tuple[DataFrame, DataFrame]:
    """Rows with their fingerprints, and for each fingerprint the first row of its group.

    Joins merge sorted rows, here and in :func:`components`: what they match grows with the documents, and broadcasts
    would build it in the driver.
    """
    rows = cut_lineage(docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row"),
                                   simhash(F.col("text"), shingle).alias("fingerprint")))
    nodes = rows.groupBy("fingerprint").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("first"))
    roots = components(close_pairs(nodes.select("fingerprint"), distance))
    nodes = nodes.join(roots.hint("merge"), nodes["fingerprint"] == roots["node"], "left").select(
        "fingerprint", F.coalesce("root", "fingerprint").alias("root"), "first")
    firsts = nodes.groupBy("root").agg(F.min("first").alias("first"))
    return rows, nodes.select("fingerprint", "root").join(firsts.hint("merge"), "root").select("fingerprint", "first")


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """``doc_id``, fingerprint (16 hex digits) and the least ``doc_id`` of its group, one row per row of ``docs``.

    A group holds all documents that are linked through fingerprints at most ``distance`` bits apart.
    Texts without words, NULL included, share fingerprint zero. A group without any id has a NULL one.
    """
    rows, groups = _grouped(docs, shingle, distance)
    return rows.join(groups.hint("merge"), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"))


def keep_one(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """One row of ``docs`` for each group, with its own columns: the one with the least ``doc_id``."""
    _, groups = _grouped(docs, shingle, distance)
    chosen = groups.select(F.col("first.row").alias("__row")).distinct()
    marked = docs.withColumn("__row", F.xxhash64("doc_id", "text"))
    return marked.join(chosen.hint("merge"), "__row", "left_semi").dropDuplicates(["__row"]).select(*docs.columns)
