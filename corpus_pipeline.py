"""Prepare a corpus of documents for training: five stages, each written before the next one reads it.

1. language: drop texts without letters and texts in unknown languages;
2. near duplicates: keep one document of each group of near copies;
3. benchmark: drop documents that hold a benchmark item;
4. secrets: replace credentials in the texts;
5. tokens: encode the texts, and decode them again to prove that nothing is lost.

Every stage takes ``(spark, docs, folder of the tables)``; all but the last return the columns of documents.
Stages that pass whole rows by Python workers limit the session's Arrow batches, as the limit must still hold
when the caller writes the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import byte_bpe, decontamination, jaccard_join, language_id, secret_scan
from riskloom.llm.common import small_batches, staged, table, utf8


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    small_batches(spark)
    return language_id.in_known_language(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return jaccard_join.distinct_documents(docs)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    small_batches(spark)
    return decontamination.without_leaks(docs, table(spark, sf_dir, "benchmark"))


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts with credentials replaced; n_chars follows the new text."""
    small_batches(spark)
    clean = secret_scan.redact(docs)
    return clean.withColumn("n_chars", F.length("text").cast(dict(docs.dtypes)["n_chars"]))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id, lang, source, the token ids (little-endian unsigned 32-bit), their number, and whether they decode
    to the very text.

    The ids are written before they are decoded, so that a task runs one Python worker at a time.
    """
    small_batches(spark)
    vocabulary = byte_bpe.vocabulary()
    digest = F.sha2(utf8("text"), 256).alias("digest")
    encoded = byte_bpe.encode(docs.select("doc_id", "lang", "source", "text"), vocabulary)
    encoded = staged(encoded.select("doc_id", "lang", "source", "ids", digest), "pipeline_ids")
    exact = F.sha2("decoded", 256) == F.col("digest")
    count = F.expr("cast(length(ids) div 4 as bigint)")
    return byte_bpe.decode(encoded, vocabulary).select(
        "doc_id", "lang", "source", "ids", count.alias("n_tokens"), exact.alias("exact"))


STAGES = [
    ("language", known_language),
    ("near duplicates", near_duplicates),
    ("benchmark", benchmark_leaks),
    ("secrets", secrets),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), "pipeline_" + name.replace(" ", "_"))
    return docs
