"""Corpus jobs over a folder of Parquet tables, one function of ``(spark, tables_dir)`` each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perkflow.llm import (decontamination, exact_dedup, language_id, line_dedup, passage_dedup, simhash_dedup,
                          source_mixing, suffix_dedup, warc_archive)
from perkflow.llm.tables import written_table
from perkflow.session import run_folder


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays for each text, white space aside."""
    return exact_dedup.exact_duplicates(_table(spark, tables_dir, "documents")).drop("text_hash")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document stem from benchmark items, and from which."""
    hits = decontamination.benchmark_hits(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return hits.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                       F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                       decontamination.contaminated().alias("contaminated"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a weighted mix of all sources takes from each document, counted in the texts of the mix."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    words = F.least(source_mixing.word_count(F.col("text")), F.col("mix_words"))
    mix = written_table(source_mixing.mixed_documents(docs, account_col="account")
                        .select("doc_id", "account", words.alias("words"), "mix_position"), "source-mix")
    return (mix.groupBy("doc_id", "account").agg(F.sum("words").alias("taken"), F.min("mix_position").alias("first_position"))
            .select("doc_id", "account.size", "account.source_size", "account.target", "taken", "first_position"))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents after dropping the lines that at least three of them share."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    kept = line_dedup.drop_repeated_lines(docs.withColumn("n_lines", line_dedup.line_count(F.col("text"))))
    return kept.select("doc_id", "n_lines", F.col("n_dropped_lines").alias("n_dropped"),
                       F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash of each document and the group of near duplicates it belongs to."""
    groups = simhash_dedup.near_duplicates(_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents after dropping the words of passages that an earlier document has."""
    kept = passage_dedup.drop_repeated_passages(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of each document, by a model that has not seen a fixed quarter of them."""
    docs = _table(spark, tables_dir, "documents")
    name = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    held_out = F.crc32(name.cast("binary")) % 4 == 2
    model = language_id.train(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), language_id.language_of(F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to compressed web archives and list the records read back from them."""
    folder = run_folder(spark, "web-archives")
    warc_archive.write_archives(_table(spark, tables_dir, "pages"), folder)
    return warc_archive.read_archives(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def repeated_substrings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents after cutting every string of 200 bytes that occurs more than once."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return suffix_dedup.cut_repeated_strings(docs).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"), "n_removed", "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"))
