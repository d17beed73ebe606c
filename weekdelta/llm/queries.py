"""Jobs over the corpus tables in a folder: each takes ``(spark, root)`` and returns a DataFrame.

``root`` holds ``documents``, ``pages``, ``benchmark`` and ``labels`` as Parquet. Vocabulary files are
read from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from weekdelta.llm import (decontamination, fertility, katz, language, near_duplicates, pieces, repeats, resampling,
                           token_counts as counts, toxicity, url_filter, whitening)

URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
PIECES = "piece_bpe_32k.model"
BYTE_BPE = "byte_bpe_50k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def piece_model() -> bytes:
    return Path(counts.tokenizer_file(PIECES)).read_bytes()


def vocabularies() -> fertility.Vocabularies:
    return fertility.Vocabularies(piece_model(), Path(counts.tokenizer_file(MULTILINGUAL_RANKS)).read_bytes())


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page's URL, by :data:`URL_RULES` or else by its likeness to URLs under those rules."""
    return url_filter.verdicts(table(spark, root, "pages"), URL_RULES)


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and group of every document; fingerprints over three words link at three bits or fewer."""
    return near_duplicates.near_duplicates(table(spark, root, "documents"), shingle=3, distance=3)


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Size and token count of every document, and whether it exceeds 512 tokens."""
    tokenizer = Path(counts.tokenizer_file(BYTE_BPE)).read_text(encoding="utf-8")
    return counts.token_counts(table(spark, root, "documents"), tokenizer)


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document as vocabulary pieces, and whether they decode to the same text."""
    return pieces.encoded_documents(table(spark, root, "documents"), piece_model())


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Probability that a document is toxic, learned from toxic labels and unlabelled text."""
    return toxicity.toxicity_scores(table(spark, root, "documents"), table(spark, root, "labels"))


def languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document."""
    return language.languages(table(spark, root, "documents"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every document under word counts and under a backoff model of the corpus."""
    return katz.language_model_scores(table(spark, root, "documents"))


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Length, repetition and vocabulary fit of every document, and whether it is kept."""
    return fertility.quality_rules(table(spark, root, "documents"), vocabularies())


def resampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's likeness to texts labelled as good, and whether the weighted sample keeps it.

    The sample is as large a part of the documents as the labels call good.
    """
    docs, labels = table(spark, root, "documents"), table(spark, root, "labels")
    return resampling.resample(docs, resampling.good_texts(docs, labels), resampling.good_share(labels))


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in documents, with place and similarity."""
    return decontamination.benchmark_passages(table(spark, root, "documents"), table(spark, root, "benchmark"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding along the eight strongest components, scaled to variance 1."""
    return whitening.whitened(table(spark, root, "embeddings"))


def texts_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes or more that also start elsewhere."""
    return repeats.repeated_passages(table(spark, root, "documents")).drop("begins", "ends")
