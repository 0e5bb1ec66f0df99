"""From raw documents to packed training sequences, in stages.

Each stage takes the documents that the one before it kept.  Between stages they are
written as Parquet and read again, so that a lost executor costs a stage's work at
most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from marginscope.llm import language, packing, quality, simhash, substrings
from marginscope.llm.jobs import END_OF_DOCUMENT, vocabulary
from marginscope.session import scratch_folder


def keep_good(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Leave out documents that the quality rules reject."""
    return quality.keep_good(docs, spark.read.parquet(os.path.join(source_dir, "labels.parquet")))


def keep_known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Leave out documents that are in none of the languages seen."""
    return language.keep_known(docs, language.learn(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut out passages that also stand earlier in the corpus."""
    return substrings.cut_repeats(docs)


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Lay out what is left in sequences."""
    return packing.pack(docs, vocabulary(), END_OF_DOCUMENT)


STAGES = [
    ("quality_rules", keep_good),
    ("language_id", keep_known_languages),
    ("simhash_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``source_dir``."""
    docs = spark.read.parquet(os.path.join(source_dir, "documents.parquet"))
    work = scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        folder = os.path.join(work, name)
        stage(spark, docs, source_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
