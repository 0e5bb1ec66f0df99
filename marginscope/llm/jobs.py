"""Runnable jobs over web text: each takes a SparkSession and the folder holding
``documents``, ``labels``, ``pages``, ``embeddings`` and ``benchmark`` as Parquet, and returns a DataFrame.

Tokenizer files are read from the folder that the environment variable
``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginscope.llm import bpe, extraction, language, mixing, packing, quality, search, simhash, substrings, urls, warc, whitening
from marginscope.session import scratch_folder

# Verdicts for sites and their subdomains, by the beginning of the path.
SITE_RULES = (
    urls.SiteRule("net/", "block"),
    urls.SiteRule("example.net/en/", "allow"),
    urls.SiteRule("example.com/de/", "block"),
    urls.SiteRule("org/fr/", "allow"),
)

# Token that ends each document in a packed sequence.
END_OF_DOCUMENT = 1


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(source_dir, f"{name}.parquet"))


def vocabulary() -> dict[bytes, int]:
    """Tokens and merge ranks of the tokenizer that all jobs use."""
    return bpe.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def judge_urls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accept or reject every page's URL, by site rules and language models."""
    return urls.judge(_table(spark, source_dir, "pages"), SITE_RULES)


def pack_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lay out all documents in training sequences of 2048 tokens."""
    return packing.pack(_table(spark, source_dir, "documents"), vocabulary(), END_OF_DOCUMENT)


def tokenize_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode every document and decode its ids, with digests of both."""
    return bpe.round_trip(_table(spark, source_dir, "documents"), vocabulary(), with_ids=False)


def identify_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict every document's language; a third of the documents is held out from
    learning, so that accuracy can be measured on them."""
    docs = _table(spark, source_dir, "documents").withColumn("held_out", language.held_out(F.col("doc_id")))
    model = language.learn(docs.filter("not held_out"))
    return language.identify(docs.select("doc_id", "held_out", "text"), model).select("doc_id", "held_out", "lang_pred", "score")


def archive_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every page to WARC archives in a new folder and list what they hold."""
    folder = scratch_folder(spark, "warc")
    warc.archive(_table(spark, source_dir, "pages"), folder)
    return warc.archived_pages(spark, folder)


def judge_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure every document and judge it by risk-controlled quality rules."""
    return quality.judge(_table(spark, source_dir, "documents"), _table(spark, source_dir, "labels"))


def group_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint every document and name the group of near duplicates it is in."""
    return simhash.near_duplicates(_table(spark, source_dir, "documents"))


def remove_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove from every document the passages that also stand earlier."""
    return substrings.remove_repeats(_table(spark, source_dir, "documents")).drop("kept_text")


def extract_main_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every page."""
    return extraction.extract(_table(spark, source_dir, "pages"))


def whiten_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whitened coordinates of every embedding along the first 16 components."""
    whitened = whitening.whiten(_table(spark, source_dir, "embeddings"))
    return whitened.withColumn("deviation", F.expr("try_cast(deviation as long)"))


def find_benchmark_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return search.search(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def mix_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document go into a mix half as large again as the corpus,
    with sources weighing 3, 1 and 2 in turn and none taken more than twice."""
    return mixing.allot(_table(spark, source_dir, "documents"), weights=(3, 1, 2), share=1.5)
