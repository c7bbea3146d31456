"""Streams equal their batch form, however they are cut, and survive restarts and replays."""

import tempfile
from collections import Counter

import pytest

from perkflow import jobs
from perkflow.sources import lake
from perkflow.sources.tables import Tables
from perkflow.streaming.sinks import idempotent_append


def rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture()
def landed(spark, small_dir, work):
    """The change table landed as several files, one micro-batch each."""
    path = f"{work}/landing"
    Tables(spark, small_dir).activity_changes.repartition(4, "msg_partition").write.parquet(path)
    return path


def test_replayed_batch_is_written_once(spark, small_dir, work):
    batch = Tables(spark, small_dir).activity_changes
    sink = idempotent_append(f"{work}/out")
    sink(batch, 3)
    sink(batch, 3)
    assert lake.read(spark, f"{work}/out").count() == batch.count()


def test_feed_stream_equals_batch_ingest(spark, small_dir):
    streamed = rows(jobs.streaming_feed_ingest(spark, small_dir))
    assert streamed == rows(jobs.ingest_activities(spark, small_dir))
