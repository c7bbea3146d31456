"""From raw documents to a training mix, in five stages.

Each stage takes all documents that the one before it kept. The stages filter
documents by language, exact copies, near copies and benchmark text, and finally
put them into training order with each source at its target weight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from perkflow.llm import decontamination, exact_dedup, language_id, simhash_dedup, source_mixing
from perkflow.llm.tables import written_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told."""
    return language_id.keep_identified(docs, language_id.train(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of equal texts, keep the smallest id."""
    return exact_dedup.keep_first_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of near duplicates, keep the smallest id."""
    return simhash_dedup.keep_one_of_each_group(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items to a noticeable part."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training order of the documents, each as often as the mix takes it."""
    return source_mixing.mixed_documents(docs)


STAGES = [
    ("language", identify_language),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark text", drop_benchmark_copies),
    ("source mix", mix_by_source),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written_table(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
