"""From raw documents to encoded training text.

Each stage reads what the one before it kept, and its decisions take effect:
rejected, repeated and contaminated documents are gone from then on. The last
stage turns the remaining texts into vocabulary pieces.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from weekdelta.llm import decontamination, fertility, language, near_duplicates, pieces
from weekdelta.llm.queries import piece_model, table, vocabularies
from weekdelta.session import output_path


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are long and varied enough and that public vocabularies fit as usual in their language; NULL and empty texts go."""
    return fertility.keep_good(docs, vocabularies())


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is told with some certainty; texts without a letter go."""
    return language.keep_identified(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates; of repeated rows one stays, of NULL and empty texts one."""
    return near_duplicates.keep_one(docs, shingle=3, distance=3)


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage; NULL and empty texts hold none."""
    return decontamination.keep_clean(docs, table(spark, sf_dir, "benchmark"))


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every remaining document's pieces."""
    return pieces.encoded_documents(docs, piece_model())


STAGES = [
    ("quality_rules", good_quality),
    ("language", known_language),
    ("near_duplicates", one_of_each),
    ("decontamination", free_of_benchmarks),
    ("encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents`` in ``sf_dir``; each result is a Parquet table in the shared output folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = output_path(spark, sf_dir, "corpus", uuid.uuid4().hex, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
