"""Continuous feed ingest: each micro-batch of landed replies goes through the daily ingest rules.

Rows kept by earlier micro-batches count as stored, so a reply landing twice
in different micro-batches adds nothing, and ids continue after the largest
id so far. A replayed micro-batch ignores its own earlier output and
rewrites it identically.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkflow.plans.ingest import ACTIVITY_COLUMNS, ingest_activities
from perkflow.sources import lake
from perkflow.streaming.sinks import run_available


def _earlier(spark, path: str, batch_id: int) -> DataFrame | None:
    if not lake.exists(spark, path):
        return None
    df = spark.read.option("mergeSchema", "true").parquet(path)
    return df.where(F.col(lake.BATCH_COLUMN) < batch_id).drop(lake.BATCH_COLUMN)


def ingest_batch(stored: DataFrame, employees: DataFrame, sports: DataFrame, out_path: str, quarantine_path: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch.isEmpty():
            return
        earlier = _earlier(spark, out_path, batch_id)
        known = stored.select(*ACTIVITY_COLUMNS)
        if earlier is not None:
            known = known.unionByName(earlier.select(*ACTIVITY_COLUMNS))
        res = ingest_activities(batch, known, employees, sports)
        try:
            lake.append_batch(res.rows.select(*ACTIVITY_COLUMNS), out_path, batch_id)
            lake.append_batch(res.rejected, quarantine_path, batch_id)
        finally:
            res.release()
    return run


def streaming_feed_ingest(feed_stream: DataFrame, stored: DataFrame, employees: DataFrame, sports: DataFrame,
                          out_path: str, quarantine_path: str, checkpoint: str,
                          timeout_seconds: float | None = None) -> None:
    run_available(feed_stream, ingest_batch(stored, employees, sports, out_path, quarantine_path), checkpoint,
                  timeout_seconds)
