"""Intermediate results in the shared folder of the cluster."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perkflow.session import run_folder


def written_table(rows: DataFrame, label: str) -> DataFrame:
    """``rows`` as Parquet in a new shared folder, so that later steps do not compute them again."""
    folder = run_folder(rows.sparkSession, label)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def free_name(rows: DataFrame, name: str = "_found") -> str:
    """``name``, made longer until ``rows`` has no such column."""
    while name.lower() in (c.lower() for c in rows.columns):
        name += "_"
    return name


def with_results(docs: DataFrame, joined: DataFrame, results: dict[str, Column]) -> DataFrame:
    """The columns of ``docs`` in ``joined``, with ``results`` in place of those named alike or after the others."""
    kept = [results[c].alias(c) if c in results else docs[c] for c in docs.columns]
    return joined.select(*kept, *(value.alias(c) for c, value in results.items() if c not in docs.columns))


def keep_judged(docs: DataFrame, judged: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``docs`` without the rows that ``judged`` (``doc_id, text_hash, kept``) drops.

    Rows are known by id and text, so texts that share an id, or have none, are
    judged each for itself. Of rows that share both, one stays.
    """
    rows = written_table(
        judged.groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
        .agg(F.bool_or("kept").alias("_kept"), F.count(F.lit(1)).alias("_copies"))
        .where("not _kept or _copies > 1"), "judged-rows")
    match = docs[id_col].eqNullSafe(rows["_id"]) & (F.xxhash64(docs[text_col]) == rows["_hash"])
    single = docs.join(rows, match, "left_anti")
    repeated = rows.where("_kept")
    if repeated.isEmpty():
        return single
    return single.union(docs.join(repeated, match, "left_semi").dropDuplicates([id_col, text_col]))


def row_rank(id_col: str = "doc_id") -> Column:
    """Orders documents by id, those without one last; texts that share an id by hash."""
    return F.struct(F.col(id_col).isNull().alias("absent"), F.col(id_col).alias("doc_id"), F.col("text_hash"))
