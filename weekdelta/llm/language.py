"""Language identification with a string kernel.

Two stretches of text are as similar as the character n-grams (2 to 4 bytes
long, blended) that both contain, whatever their number. A sample of
stretches serves as Nyström landmarks, and kernel ridge regression learns
one score per language against the rest. The kernel is a dot product of
presence vectors, so landmarks and coefficients fold into one matrix, and
whole batches are scored by a matrix product. A long text is scored stretch by
stretch, since all its n-grams together would resemble every language.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekdelta.llm.sampling import fold, sample
from weekdelta.llm.text_arrays import LOWER, Texts, slices

STRETCH = 512
#: Stretches whose vectors are held at a time, 16 MB.
TOGETHER = 1024
GRAMS = (2, 3, 4)
BUCKETS = 4096
UNKNOWN = "und"
#: ASCII letters in lower case and all other characters' bytes; the rest reads as a space.
_FOLDED = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in LOWER], np.uint32)


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    weights: np.ndarray  # BUCKETS x languages

    def scores(self, texts: Texts) -> np.ndarray:
        """For every text the mean score of its stretches for each language, about -1 to 1."""
        offsets, owner = stretches(texts)
        total = np.zeros((len(texts), len(self.languages)))
        for first in range(0, len(owner), TOGETHER):
            some = offsets[first:first + TOGETHER + 1]
            scores = presence(Texts(texts.data[some[0]:some[-1]], some - some[0])) @ self.weights
            np.add.at(total, owner[first:first + TOGETHER], scores * np.diff(some)[:, None])
        return total / np.maximum(np.diff(texts.offsets), 1)[:, None]


def stretches(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Offsets of all stretches, end to end, and the text of each."""
    pieces = -(-np.diff(texts.offsets) // STRETCH)
    owner = np.repeat(np.arange(len(texts)), pieces)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    return np.append(texts.offsets[owner] + number * STRETCH, len(texts.data)), owner


def presence(texts: Texts) -> np.ndarray:
    """The unit presence vector of each text's n-grams; all zeros if it has none."""
    row = np.repeat(np.arange(len(texts)), np.diff(texts.offsets))
    vectors = np.zeros((len(texts), BUCKETS), np.float32)
    codes = _FOLDED[texts.data]
    for n in GRAMS:
        gram = np.full(max(len(codes) - n + 1, 0), n, np.uint32)
        for i in range(n):
            gram = gram * np.uint32(0x01000193) ^ codes[i:i + len(gram)]
        gram = (gram * np.uint32(0x9E3779B1)) >> np.uint32(20)
        inside = row[:len(gram)] == row[n - 1:]
        vectors[row[:len(gram)][inside], gram[inside]] = 1
    norm = np.sqrt(vectors.sum(1, keepdims=True))
    return vectors / np.maximum(norm, 1)


def fit(texts: list[str], languages: list[str], landmarks: int = 400, ridge: float = 0.1) -> LanguageModel:
    """Nyström features of the landmarks' kernel, then ridge regression on +1 and -1 for every language."""
    names = tuple(sorted(set(languages)))
    if not names:
        return LanguageModel((), np.zeros((BUCKETS, 0), np.float32))
    starts = pa.array([text.encode()[:STRETCH] for text in texts], pa.binary())
    x = np.concatenate([presence(part) for part in slices(starts)])
    marks = x[np.random.default_rng(7).permutation(len(x))[:landmarks]]
    values, vectors = np.linalg.eigh(marks @ marks.T)
    good = values > 1e-6
    to_features = marks.T @ (vectors[:, good] / np.sqrt(values[good]))
    features = x @ to_features
    target = np.where(np.array(languages)[:, None] == np.array(names), 1.0, -1.0)
    solved = np.linalg.solve(features.T @ features + ridge * np.eye(features.shape[1]), features.T @ target)
    return LanguageModel(names, (to_features @ solved).astype(np.float32))


def train(docs: DataFrame, per_language: int = 600) -> LanguageModel:
    """Fit on one stretch each of about ``per_language`` texts a language; rows without text or language are left out."""
    known = docs.where(F.col("lang").isNotNull() & (F.length("text") > 0)).select("text", "lang")
    start = F.pmod(F.hash("text"), F.greatest(F.lit(1), F.length("text") - STRETCH)) + 1
    rows = sample(known, "text", per_language, F.col("lang")).select(
        F.substring(F.col("text"), start, F.lit(STRETCH)).alias("text"), "lang").orderBy("lang", "text").collect()
    return fit([r.text for r in rows], [r.lang for r in rows])


def predict(text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang`` and ``score`` (0 to 1) for each whole text.

    Texts that are NULL or hold no letter, and all texts under a model without languages, are ``und`` with score 0.
    Of languages with equal scores the first by name counts.
    """
    names = np.array([*model.languages, UNKNOWN])

    @F.arrow_udf("lang string, score double")
    def best(texts: pa.Array) -> pa.Array:
        scores = np.concatenate([np.zeros((0, len(names) - 1)), *(model.scores(x) for x in slices(texts))])
        if not len(names) - 1:
            scores = np.full((len(texts), 1), -1.0)
        top = scores.argmax(1) if len(scores) else np.zeros(0, int)
        score = np.clip((scores[np.arange(len(top)), top] + 1) / 2, 0, 1)
        return pa.StructArray.from_arrays([pa.array(names[top], pa.string()), pa.array(score)], ["lang", "score"])

    nothing = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    return F.when(_has_letter(text), best(text)).otherwise(nothing)


def languages(docs: DataFrame) -> DataFrame:
    """``doc_id``, whether the row was held out of training, and its predicted language and score.

    A quarter of all ids is held out. Repeated rows and NULL ids are kept.
    """
    held_out = fold(F.col("doc_id"), 4) == 2
    model = train(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), predict(F.col("text"), model).alias("p")).select(
        "doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score")


def _has_letter(text: Column) -> Column:
    return F.coalesce(text, F.lit("")).rlike(r"\p{L}")


def keep_identified(docs: DataFrame, min_score: float = 0.4) -> DataFrame:
    """The rows of ``docs`` in a language that the model tells with some certainty, with their own columns.

    If no row names its language, there is nothing to tell by, and all rows that hold a letter are kept.
    """
    model = train(docs)
    if not model.languages:
        return docs.where(_has_letter(F.col("text")))
    guess = predict(F.col("text"), model)
    return docs.where((guess["lang"] != UNKNOWN) & (guess["score"] >= min_score))
