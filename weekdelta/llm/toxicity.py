"""Toxicity scores from confirmed toxic texts and unlabelled ones.

Labels seldom cover clean texts well, so nothing is taken as clean: the
classifier learns from confirmed toxic texts and a plain sample of all
texts. With the share of toxic texts known, the risk on clean texts is the
risk on the sample minus the toxic part of it; that estimate is kept from
falling below zero, which would be overfitting (non-negative
positive-unlabelled learning).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekdelta.llm.sampling import fold, sample
from weekdelta.llm.text_arrays import LOWER, Texts, combine, slices, span_hashes, words
from weekdelta.session import cut_lineage

BUCKETS = 1 << 18
STEMS = (5, 7)
THRESHOLD = 0.7


@dataclass(frozen=True)
class ToxicityModel:
    weights: np.ndarray
    bias: float

    def scores(self, texts: Texts) -> np.ndarray:
        """Probability of toxicity of each text."""
        feature, owner = features(texts)
        return _sigmoid(np.bincount(owner, self.weights[feature], len(texts)) + self.bias)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words and word stems (first 5 and 7 bytes) with their texts; each text has a feature once."""
    data = LOWER[texts.data]
    found = words(texts, lower=True)
    hashes, owner = [found.hash], [found.text]
    for size in STEMS:
        long = found.end - found.begin >= size
        stem = span_hashes(data, found.begin[long], found.begin[long] + size)
        hashes.append(combine(stem, np.full(len(stem), size, np.uint64)))
        owner.append(found.text[long])
    bucket = (np.concatenate(hashes) >> np.uint64(46)).astype(np.int64)
    pairs = np.unique(np.concatenate(owner) * BUCKETS + bucket)
    return pairs % BUCKETS, pairs // BUCKETS


def telling_features(held: np.ndarray, at_large: np.ndarray, sizes: tuple[int, int], min_excess: float = 4.0) -> np.ndarray:
    """Features that toxic texts hold more often than texts at large.

    ``held`` and ``at_large`` say how many of the ``sizes`` toxic and other texts hold each feature. ``min_excess`` is
    the least difference from the expected number of texts, in standard deviations.
    """
    expected = (at_large + 0.5) * sizes[0] / sizes[1]
    return np.flatnonzero(held - expected >= min_excess * np.sqrt(expected + 0.5))


def fit(toxic: list[list[int]], unlabelled: list[list[int]], used: np.ndarray, prior: float, steps: int = 300,
        rate: float = 0.05, decay: float = 2e-4) -> ToxicityModel:
    """Logistic regression under the non-negative positive-unlabelled risk, by Adam steps on all rows.

    Every row lists those of the ``used`` features that its text holds.
    """
    weights = np.zeros(BUCKETS)
    groups = [(np.searchsorted(used, np.concatenate([np.zeros(0, int), *rows]).astype(int)),
               np.repeat(np.arange(len(rows)), list(map(len, rows))), len(rows)) for rows in (toxic, unlabelled)]
    w = np.zeros(len(used) + 1)
    w[-1] = np.log(prior / (1 - prior))
    first, second = np.zeros_like(w), np.zeros_like(w)

    def gradient(group, to_label, scale):
        """Loss and gradient of scale * mean(log-loss) when all rows of the group have one label."""
        feature, owner, n = group
        p = _sigmoid(np.bincount(owner, w[feature], n) + w[-1])
        error = (p - to_label) * scale / n
        loss = -np.log(np.maximum(p if to_label else 1 - p, 1e-12)).mean() * scale
        return loss, np.append(np.bincount(feature, error[owner], len(used)), error.sum())

    for step in range(1, steps + 1):
        _, toward = gradient(groups[0], 1, prior)
        minus, away = gradient(groups[0], 0, prior)
        rest, clean = gradient(groups[1], 0, 1.0)
        # A negative risk on clean texts is walked back instead of followed.
        g = toward + clean - away if rest >= minus else away - clean
        g[:-1] += decay * w[:-1]
        first, second = 0.9 * first + 0.1 * g, 0.99 * second + 0.01 * g * g
        w -= rate * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    weights[used] = w[:-1]
    return ToxicityModel(weights.astype(np.float32), float(w[-1]))


def train(docs: DataFrame, labels: DataFrame, toxic: int = 2500, unlabelled: int = 7500) -> ToxicityModel:
    """Fit on about that many confirmed toxic texts and texts at large; only their telling features reach the driver.

    The share of toxic texts is taken from all labels. Labels without a document, and NULL ones, do not count.
    """
    marks = labels.where(F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    prior = docs.select("doc_id").join(marks, "doc_id").agg(F.avg("toxic")).first()[0] or 0.0
    if not 0 < prior < 1:
        return ToxicityModel(np.zeros(BUCKETS, np.float32), -20.0)
    confirmed = docs.select("doc_id", "text").join(marks.where("toxic = 1"), "doc_id", "left_semi").select("text")
    rows = cut_lineage(reduce(DataFrame.union, (
        sample(texts, "text", size).select(F.lit(group).alias("toxic"), held_features(F.col("text")).alias("features"))
        for group, texts, size in ((1, confirmed, toxic), (0, docs.select("text"), unlabelled)))))
    sizes = dict(rows.groupBy("toxic").count().collect())
    if len(sizes) < 2:
        return ToxicityModel(np.zeros(BUCKETS, np.float32), -20.0)
    counts = np.zeros((2, BUCKETS))
    for group, feature, n in rows.select("toxic", F.explode("features").alias("feature")).groupBy("toxic", "feature").count().collect():
        counts[group, feature] = n
    used = telling_features(counts[1], counts[0], (sizes[1], sizes[0]))
    held = rows.select("toxic", F.array_sort(F.array_intersect("features", F.lit(used.astype(np.int32)))).alias("held")).collect()
    # In a fixed order, so that a rerun adds up the same way.
    some, rest = (sorted(r.held for r in held if r.toxic == group) for group in (1, 0))
    return fit(some, rest, used, prior)


def held_features(text: Column) -> Column:
    """The different features of each whole text."""
    @F.arrow_udf("array<int>")
    def held(texts: pa.Array) -> pa.Array:
        parts = [np.zeros(0, np.int64)]
        sizes = [np.zeros(1, np.int64)]
        for part in slices(texts):
            feature, owner = features(part)
            parts.append(feature)
            sizes.append(np.bincount(owner, minlength=len(part)))
        return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(sizes)), pa.int32()),
                                        pa.array(np.concatenate(parts), pa.int32()))

    return held(text)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Probability of toxicity (0 to 1) of each whole text; NULL counts as an empty text."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *(model.scores(x) for x in slices(texts))]))

    return score(text)


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, whether the row was held out of training, its score, and 1 if that reaches 0.7, else 0.

    A third of all ids is held out. Repeated rows and NULL ids are kept.
    """
    held_out = fold(F.col("doc_id"), 3) == 1
    model = train(docs.where(~held_out), labels)
    return docs.select("doc_id", held_out.alias("held_out"), toxicity(F.col("text"), model).alias("score")) \
        .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
