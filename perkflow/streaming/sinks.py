"""Micro-batch sinks that survive restarts and replays.

Each micro-batch is written under its batch id, replacing whatever an earlier
attempt of the same batch left, so a replayed batch is written once. Empty
batches write nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame

from perkflow.sources import lake


def idempotent_append(path: str, transform: Callable[[DataFrame], DataFrame] | None = None,
                      fmt: str = "parquet", writer: str | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each non-empty batch to ``path`` once per batch id."""
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = transform(batch) if transform else batch
        if rows.isEmpty():
            return
        lake.append_batch(rows, path, batch_id, fmt, writer)
    return write


def writer_name(checkpoint: str) -> str:
    """A name for the stream with this checkpoint, the same after every restart."""
    return hashlib.sha256(checkpoint.rstrip("/").encode()).hexdigest()[:12]


def run_available(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str,
                  timeout_seconds: float | None = None) -> None:
    """Process everything available now through ``sink`` and stop; a rerun resumes from ``checkpoint``."""
    q = (stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination(timeout_seconds)
    if q.isActive:
        q.stop()
        raise TimeoutError(f"the stream still had data after {timeout_seconds} seconds; a rerun resumes from {checkpoint}")
    if q.exception():
        raise q.exception()
