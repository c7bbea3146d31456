"""Notifier stream: change messages to congratulation texts, posted once each.

Per micro-batch: texts and rejects are built with two lookups, rejects are
written aside, texts not yet posted (by message position) are posted on the
executors and their statuses appended to the outbox log. Before posting, the
texts' keys are written down. A restart or a replayed batch finds its texts in
the log, or at least their keys, and posts nothing again; texts whose posting
was cut short are logged as interrupted, since they may have been sent.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkflow.config import NotifyPolicy
from perkflow.operators import cdc
from perkflow.plans import notifications as N
from perkflow.sources import lake
from perkflow.streaming.sinks import run_available, writer_name

INTERRUPTED = "interrupted: may have been posted"


def notify_batch(employees: DataFrame, sports: DataFrame, outbox_path: str, rejects_path: str,
                 post: Callable[[str, str, str], str], policy: NotifyPolicy, texts_path: str | None = None,
                 writer: str | None = None):
    """A ``foreachBatch`` function; streams that share an outbox need a ``writer`` name each."""
    started_path = f"{outbox_path.rstrip('/')}_started"

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch.isEmpty():
            return
        decoded = cdc.cdc_live_rows(cdc.cdc_decode(batch)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            _notify(spark, decoded, batch_id)
        finally:
            decoded.unpersist()

    def _notify(spark, decoded: DataFrame, batch_id: int) -> None:
        texts, rejects = N.activity_notifications(decoded, employees, sports, policy)
        if not rejects.isEmpty():
            lake.append_batch(rejects, rejects_path, batch_id, writer=writer)
        if texts_path:
            texts = lake.read(spark, lake.append_batch(texts, texts_path, batch_id, writer=writer))
        pending = N.outbox(texts, policy)
        if lake.exists(spark, outbox_path):
            sent = lake.read(spark, outbox_path).select(*cdc.MSG_KEY)
            pending = pending.join(sent, cdc.MSG_KEY, "left_anti")
        if pending.isEmpty():
            return
        interrupted = pending.where(F.lit(False))
        if lake.exists(spark, started_path):
            started = spark.read.parquet(started_path).distinct()
            interrupted = pending.join(started, cdc.MSG_KEY, "left_semi")
            pending = pending.join(started, cdc.MSG_KEY, "left_anti")
        # The keys are written first: whatever happens from here on, these texts are not posted again.
        pending = pending.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            pending.select(*cdc.MSG_KEY).write.mode("append").parquet(started_path)
            outcome = N.post_messages(pending, post).unionByName(interrupted.withColumn("status", F.lit(INTERRUPTED)))
            lake.append_batch(outcome, outbox_path, batch_id, writer=writer)
        finally:
            pending.unpersist()
    return run


def run_notifier(changes_stream: DataFrame, employees: DataFrame, sports: DataFrame, outbox_path: str,
                 rejects_path: str, checkpoint: str, post: Callable[[str, str, str], str] = N.outbox_poster,
                 policy: NotifyPolicy = NotifyPolicy(), timeout_seconds: float | None = None,
                 texts_path: str | None = None) -> None:
    """Run the notifier over every available message; texts are also kept under ``texts_path`` if given."""
    run_available(changes_stream, notify_batch(employees, sports, outbox_path, rejects_path, post, policy, texts_path,
                                               writer_name(checkpoint)), checkpoint, timeout_seconds)
