"""Corpus filters leave the other columns of a table alone, whatever their names; all rows are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from perkflow.llm import decontamination, language_id, line_dedup, passage_dedup, source_mixing
from perkflow.session import run_folder

OTHERS = ["_id", "_hash", "_tag", "_n", "_found", "_cut", "_language", "_spans", "bitmap", "doc_ID2", "tag", "spans"]
SHARED = "A line of some length that several documents share with each other\n"


@pytest.fixture(scope="module")
def docs(spark):
    lines = [SHARED * (i % 2) + f"The river runs past stone number {i} and the wind carries light to harbour {i * i}. " * (1 + i % 3) for i in range(40)]
    french = [f"Le vent du soir traverse la ville numéro {i} et les enfants rentrent à la maison avec {i * i} pommes. " for i in range(40)]
    texts = [(i, t, "en", "web") for i, t in enumerate(lines)] + [(100 + i, t, "fr", "books") for i, t in enumerate(french)]
    texts += [(200, None, None, None), (201, "", "en", None), (202, " 12 ", None, "web"), (3, lines[3], "en", "web"), (None, lines[5], None, "web")]
    rows = spark.createDataFrame(texts, "doc_id long, text string, lang string, source string")
    return rows.select("*", *[F.concat(F.lit(name), F.col("doc_id").cast("string")).alias(name) for name in OTHERS])


@pytest.mark.parametrize("apply", [
    lambda docs, bench: line_dedup.drop_repeated_lines(docs),
    lambda docs, bench: passage_dedup.drop_repeated_passages(docs),
    lambda docs, bench: decontamination.cut_hit_spans(docs, bench),
    lambda docs, bench: decontamination.drop_contaminated(docs, bench),
    lambda docs, bench: source_mixing.mixed_documents(docs),
    lambda docs, bench: source_mixing.mixed_documents(source_mixing.mixed_documents(docs)),
    lambda docs, bench: language_id.keep_identified(docs, language_id.train(docs)),
])
def test_other_columns_stay(spark, docs, apply):
    bench = spark.createDataFrame([(1, "stone number 7 and the wind")], "item_id long, text string")
    out = apply(docs, bench)
    assert out.columns[:len(docs.columns)] == docs.columns and len(set(out.columns)) == len(out.columns)
    found = out.collect()
    assert found
    for row in found:
        assert {row[name] for name in OTHERS} == ({None} if row["doc_id"] is None else {f"{name}{row['doc_id']}" for name in OTHERS})


def test_the_pipeline_keeps_one_of_each_text_and_drops_benchmark_text(spark, docs):
    folder = run_folder(spark, "corpus")
    item = "Seven quiet questions about the tides and the moon that only the test set should ever ask anyone"
    copies = docs.where("doc_id < 5").withColumn("doc_id", F.col("doc_id") + 500)
    leaked = docs.where("doc_id = 1").withColumn("doc_id", F.lit(900).cast("long")).withColumn("text", F.lit(item))
    docs.union(copies).union(leaked).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    out = corpus_pipeline.run(spark, folder)
    ids = {r.doc_id for r in out.select("doc_id").distinct().collect()}
    assert out.columns == docs.columns + ["mix_repeat", "mix_words", "mix_position"]
    assert not ids & ({200, 201, 202, 900} | set(range(500, 505)))
    assert {100, 120, 139} <= ids and len(ids) > 40


def test_an_empty_table_passes_all_stages(spark, docs):
    folder = run_folder(spark, "empty-corpus")
    docs.where("false").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
