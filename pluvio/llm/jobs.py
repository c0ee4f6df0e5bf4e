"""The operators bound to a folder of tables, with production parameters.

Each function takes ``(spark, data_dir)`` and reads whole tables:
``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic) and ``pages`` (page_id, url, html).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pluvio.llm import byte_bpe, extraction, language, line_dedup, packing, repetition, sharding, simhash, toxicity
from pluvio.sources.tables import table_path

SHARDS = [f"shard-{i:03d}" for i in range(256)]


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document, by its doc_id."""
    return sharding.assign_shards(_documents(spark, data_dir).select("doc_id"), ["doc_id"], SHARDS)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document goes in training sequences of 2048 tokens."""
    return packing.pack_documents(_documents(spark, data_dir))


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition counts of every document and whether it is kept."""
    return repetition.repetition_rules(_documents(spark, data_dir))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_documents(spark, data_dir))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document, and the text decoded from them, as digests."""
    return byte_bpe.round_trip(_documents(spark, data_dir))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extraction.extract_pages(spark.read.parquet(table_path(data_dir, "pages")))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a network fitted to the labelled ones."""
    return language.identify_languages(_documents(spark, data_dir))


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    return line_dedup.dedup_lines(_documents(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by its nearest labelled examples."""
    return toxicity.score_toxicity(_documents(spark, data_dir), spark.read.parquet(table_path(data_dir, "labels")))
