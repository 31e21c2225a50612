"""The operators over whole tables in a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from eventlens.llm import (decontaminate, filter_audit, language_id, line_dedup, main_text, mixing, near_dedup, secret_scan, token_counts,
                           vector_dedup)
from eventlens.session import use_checkpoint_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    use_checkpoint_dir(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document under the 32k piece vocabulary in the folder that TOKENIZER_DIR names."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts.token_counts(table(spark, folder, "documents"), model)


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the lines that line deduplication leaves it."""
    return line_dedup.deduplicated_lines(table(spark, folder, "documents").select("doc_id", "text"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    return main_text.page_texts(table(spark, folder, "pages"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    return mixing.mixed_words(table(spark, folder, "documents"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    return secret_scan.secrets_report(table(spark, folder, "documents"))


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    return vector_dedup.near_vectors(table(spark, folder, "embeddings"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    return near_dedup.near_duplicates(table(spark, folder, "documents"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    return decontaminate.contamination_report(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    return language_id.predicted_languages(table(spark, folder, "documents"))


def filter_orders(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from each language's documents, in every order of the filters."""
    return filter_audit.audited_orders(table(spark, folder, "documents"), table(spark, folder, "labels"))
