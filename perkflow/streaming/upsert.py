"""Merge the change stream into a keyed lake table of current activities.

Each micro-batch appends the latest event of every id it touches, deletes
included, with its order key ``(ts_ms, msg_partition, msg_offset)``; readers take
the latest event per id. Late, repeated or replayed events therefore never win,
and a small batch writes little. Every ``compact_every`` batches the table is
replaced by its latest events in one visible step, which keeps reads short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perkflow.operators import cdc
from perkflow.sources import lake
from perkflow.streaming.sinks import run_available, writer_name

STATE_COLUMNS = ["op", "after", "ts_ms", "msg_partition", "msg_offset"]


def latest_per_id(events: DataFrame) -> DataFrame:
    order = F.struct("ts_ms", "msg_partition", "msg_offset")
    return events.groupBy("id").agg(F.max_by(F.struct(*STATE_COLUMNS), order).alias("_l")).select("id", "_l.*")


def upsert_batch(table_path: str, writer: str, compact_every: int = 50):
    """A ``foreachBatch`` function merging a batch of change messages into the table."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        lake.append_batch(cdc.latest_events(cdc.cdc_decode(batch)), table_path, batch_id, writer=writer)
        if (batch_id + 1) % compact_every == 0:
            lake.overwrite(latest_per_id(lake.read(batch.sparkSession, table_path)), table_path)
    return merge


def lake_current_upsert(changes_stream: DataFrame, table_path: str, checkpoint: str, compact_every: int = 50,
                        timeout_seconds: float | None = None) -> None:
    run_available(changes_stream, upsert_batch(table_path, writer_name(checkpoint), compact_every), checkpoint,
                  timeout_seconds)


def read_current(spark: SparkSession, table_path: str) -> DataFrame:
    """Current activities of the merged table: latest image per id, deleted ids left out."""
    state = latest_per_id(lake.read(spark, table_path))
    return state.where(F.col("op") != "d").select(*cdc.image_to_activity(F.col("after")))
