"""From raw documents to packed training sequences.

``STAGES`` names the stages in order. Each takes the documents that the one
before it kept and returns those that it keeps, with the same columns; the last
returns the place of every piece in the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.llm import language, line_dedup, packing, repetition, simhash
from pluvio.session import new_work_dir
from pluvio.sources.tables import table_path

# A text with this share of its words in passages of earlier documents is a copy.
MOSTLY_REPEATED = 0.8


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop very short texts and texts that repeat themselves.

    Null and empty texts go. Repeated rows are judged alike and stay. An empty table stays empty.
    """
    return repetition.keep_unrepetitive(docs)


def language_id(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts without a clear language, and fill in missing languages.

    Null texts and texts without a letter go. Without any labelled document all
    others stay. Repeated rows stay, and so does an empty table.
    """
    return language.keep_identified(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Delete passages that an earlier document has, and documents that consisted mostly of them.

    What is left of a near copy no longer resembles the whole text, so it has to
    go here. Documents that lose nothing stay as they are, null texts among them.
    Repeated rows are one document and lose the same passages. An empty table stays empty.
    """
    cut = line_dedup.dedup_lines(docs, keep=[c for c in docs.columns if c not in ("doc_id", "text")])
    words_left = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    own = words_left * MOSTLY_REPEATED > F.col("removed_words") * (1 - MOSTLY_REPEATED)
    kept = cut.where((F.col("removed_lines") == 0) | own)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest doc_id.

    All texts without words are one group. Of repeated rows one stays. An empty table stays empty.
    """
    return simhash.keep_one_of_each(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the documents in training sequences.

    A null or empty text takes the place of its separator. Repeated rows are packed each. An empty table gives an empty result.
    """
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("language ID", language_id),
    ("line dedup", remove_repeated_passages),
    ("SimHash near-dedup", near_duplicates),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is written and read again."""
    folder = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
