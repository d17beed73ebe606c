"""Importance resampling: pick texts that resemble a target collection.

Two bag-of-n-grams models over hashed buckets, one of the target texts and
one of all texts, give each text a log-ratio of how much likelier it is under
the target. Adding Gumbel noise and taking the largest sums draws a sample
without replacement in proportion to those ratios.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekdelta.llm.sampling import sample
from weekdelta.llm.text_arrays import Texts, combine, slices, words
from weekdelta.session import cut_lineage

BUCKETS = 10_000
HISTOGRAM_BINS = 4096
SORTED_ROWS = 20_000


def grams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and word pairs (A-Z in lower case), and the text of each."""
    found = words(texts, lower=True)
    if not len(found.hash):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    pairs = np.flatnonzero(found.text[1:] == found.text[:-1])
    hashes = np.concatenate([found.hash, combine(found.hash[pairs], found.hash[pairs + 1])])
    return (hashes % np.uint64(BUCKETS)).astype(np.int64), np.concatenate([found.text, found.text[pairs]])


def gram_counts(texts: DataFrame) -> np.ndarray:
    """How often each bucket occurs in the column ``text``; every task adds up its own part first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for part in slices(batch.column(0)):
                total += np.bincount(grams(part)[0], minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    out = np.zeros(BUCKETS)
    for row in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        out[row[0]] = row[1]
    return out


def log_ratio(text: Column, target: np.ndarray, raw: np.ndarray) -> Column:
    """Log-likelihood of each whole text under the target's gram counts, less that under the raw ones.

    Both models are smoothed by one occurrence per bucket. NULL and empty texts have ratio 0.
    """
    weights = np.log((target + 1) / (target + 1).sum()) - np.log((raw + 1) / (raw + 1).sum())

    @F.arrow_udf("double")
    def ratio(texts: pa.Array) -> pa.Array:
        out = [np.zeros(0)]
        for part in slices(texts):
            bucket, owner = grams(part)
            out.append(np.bincount(owner, weights[bucket], len(part)))
        return pa.array(np.concatenate(out))

    return ratio(text)


def kth_largest(rows: DataFrame, column: str, k: int) -> float | None:
    """The exact ``k``-th largest value of a finite double column; narrowed down by histograms, never sorted whole."""
    low, high, n = rows.agg(F.min(column), F.max(column), F.count(column)).first()
    if k < 1 or n < 1:
        return None
    k = min(k, n)
    value = F.col(column)
    inside = F.lit(True)
    while n > SORTED_ROWS and low < high:
        width = (high - low) / HISTOGRAM_BINS
        number = F.least(F.floor((value - low) / width), F.lit(HISTOGRAM_BINS - 1))
        bins = rows.where(inside).groupBy(number.alias("bin")).agg(
            F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high")).collect()
        for one in sorted(bins, key=lambda b: -b.bin):
            if k <= one.n:
                break
            k -= one.n
        low, high, n = one.low, one.high, one.n
        inside = value.between(low, high)
    if low == high:
        return low
    return rows.where(inside).orderBy(value.desc()).limit(k).agg(F.min(column)).first()[0]


def resample(docs: DataFrame, target: DataFrame, share: float, seed: int = 11) -> DataFrame:
    """``doc_id``, log-ratio, noisy key and whether the row is in the sample of that ``share`` of all rows.

    ``target`` is a table with a ``text`` column. Noise depends on the id and text, so a rerun draws
    the same sample. Repeated rows are drawn together, and rows that tie with the last one drawn are drawn too.
    """
    ratio = log_ratio(F.col("text"), gram_counts(target), gram_counts(docs))
    place = (F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    keys = cut_lineage(docs.select("doc_id", ratio.alias("log_ratio"), (-F.log(-F.log(place))).alias("noise")))
    keys = keys.select("doc_id", "log_ratio", (F.col("log_ratio") + F.col("noise")).alias("key"))
    least = kth_largest(keys, "key", round(share * keys.count()))
    return keys.withColumn("kept", F.col("key") >= F.lit(least) if least is not None else F.lit(False))


def good_share(labels: DataFrame) -> float:
    """The part of all labels that says good, as an estimate for the whole corpus; 1 without any label."""
    share = labels.agg(F.avg((F.col("quality") == 1).cast("int"))).first()[0]
    return 1.0 if share is None else share


def good_texts(docs: DataFrame, labels: DataFrame, size: int = 20_000) -> DataFrame:
    """About ``size`` texts that are labelled as good, to serve as a target.

    Their ids are picked first, so only they are sent to the tasks that read the texts.
    """
    good = labels.where("quality = 1").select(F.col("doc_id").cast("string").alias("text"))
    chosen = sample(good, "text", size).select(F.col("text").cast("long").alias("doc_id"))
    return docs.join(F.broadcast(chosen), "doc_id", "left_semi").select("text")
