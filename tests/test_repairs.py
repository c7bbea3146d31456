"""Strict JSON, shared lake folders, published names and tables stored as folders; all rows are made up for the tests."""

import json

import pytest
from pyspark.sql import functions as F

from perkflow import jobs
from perkflow.config import NotifyPolicy
from perkflow.functions.strictjson import is_json
from perkflow.operators import cdc, quality
from perkflow.plans import ingest
from perkflow.session import run_folder
from perkflow.sources import feed, lake
from perkflow.sources.tables import Tables
from perkflow.streaming.lake_stream import checkpointed_append
from perkflow.streaming.notifier import INTERRUPTED, notify_batch


def test_bodies_must_be_one_strict_json_array(spark):
    bodies = ['[{"a":1},{"a":2}]', "[]", "[{'a':1}]", "[1] x", "[1][2]", "[1],[2]", "[1]]", "[1]] x", '[1],"end":1} x', "[NaN]", "[1", "{}", "null", "", None]
    rows = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string")
    got = dict(rows.select("i", F.transform(feed.body_elements(F.col("body")), lambda e: F.to_json(e))).collect())
    assert [got[i] for i in range(len(bodies))] == [['{"a":1}', '{"a":2}'], []] + [None] * 13


def test_message_kinds(spark):
    values = [b"[]", b"5", b'{"payload":null}', b"{'payload':{}}", b'{"payload":{"op":"c"}}', b'{"payload":{"op":"c"}} x', None, b'{"payload":{"op":"c"}}}',
              b'{"payload":{"op":"c"}}]']
    rows = spark.createDataFrame([(0, i, None, None, bytearray(v) if v else None) for i, v in enumerate(values)],
                                 "msg_partition int, msg_offset long, arrived_at timestamp_ntz, msg_key string, value binary")
    kinds = [r.kind for r in cdc.message_kind(rows).orderBy("msg_offset").collect()]
    assert kinds == ["no_payload", "no_payload", "no_payload", "invalid", "c", "invalid", "tombstone", "invalid", "invalid"]
    assert spark.range(1).select(is_json(F.lit('"text"'))).first()[0]


def test_comments_that_are_not_text_are_null(spark):
    body = json.dumps([{"id_employee": 1, "comment": 5}, {"id_employee": 1, "comment": "5"}, {"id_employee": 1}])
    rows = spark.createDataFrame([(1, 200, body)], "id_employee long, http_status int, body string").withColumn(
        "fetched_at", F.lit("2025-01-01 03:00:00").cast("timestamp_ntz"))
    assert [r.comment for r in feed.activity_feed_fetch(rows).orderBy("pos").collect()] == [None, "5", None]


def test_fields_of_another_type_are_null(spark):
    good = {"id_employee": 1, "id_sport": 2, "distance": 5, "start_date": "2025-01-01 08:00:00", "end_date": "2025-01-01T09:00:00"}
    elements = [good, json.dumps(good), good | {"distance": "NaN", "start_date": 5}, good | {"id_sport": "7", "end_date": {}}, [good]]
    rows = spark.createDataFrame([(i, 200, json.dumps([e])) for i, e in enumerate(elements)],
                                 "id_employee long, http_status int, body string").withColumn(
        "fetched_at", F.lit("2025-01-01 03:00:00").cast("timestamp_ntz"))
    start, end = good["start_date"], good["end_date"]
    got = feed.activity_feed_fetch(rows).orderBy("requested_id_employee").collect()
    assert [tuple(r)[3:8] for r in got] == [(1, 2, 5.0, start, end), (None,) * 5, (1, 2, None, None, end), (1, None, 5.0, start, None), (None,) * 5]
    verdicts = quality.validate_replies(rows).orderBy("id_employee").collect()
    assert [r["reason"] for r in verdicts] == [None, "date", "date", "sport", "date"]


def test_time_texts_end_with_the_time(spark):
    rows = spark.createDataFrame([("2025-01-01 08:00:00",), ("2025-01-01 08:00:00\n",)], "t string")
    assert [r[0] is None for r in rows.select(feed.parse_feed_time(F.col("t"))).collect()] == [False, True]


def test_rows_without_an_employee_are_found_again(spark):
    rows = spark.sql("SELECT CAST(null AS BIGINT) AS id_employee, TIMESTAMP_NTZ '2025-01-01 08:00:00' AS start_date")
    assert ingest.not_stored(rows, rows).isEmpty()


def test_two_streams_share_a_folder_and_names_follow(spark):
    root = run_folder(spark, "shared-lake")
    spark.range(5).write.parquet(f"{root}/in")
    for name in "ab":
        stream = spark.readStream.schema("id long").parquet(f"{root}/in")
        checkpointed_append(stream, f"{root}/table", f"{root}/checkpoints/{name}")
    assert lake.read(spark, f"{root}/table").count() == 10
    lake.publish(spark, "followed", f"{root}/table")
    lake.overwrite(spark.range(3), f"{root}/table")
    assert spark.table("followed").count() == 3
    lake.append_batch(spark.range(4).withColumn("extra", F.lit("x")), f"{root}/table", 0)
    assert spark.table("followed").count() == 7 and "extra" in spark.table("followed").columns


def test_names_show_what_others_write(spark):
    path = f"{run_folder(spark, 'published')}/rows"
    lake.append_batch(spark.range(3).selectExpr("id AS b", "1 AS a"), path, 0)
    lake.publish(spark, "seen", path, ["a", "b"])
    assert spark.table("seen").columns == ["a", "b"]
    spark.range(4).selectExpr("id AS b", "2 AS a", "'x' AS extra").write.parquet(f"{path}/{lake.BATCH_COLUMN}=other-7")
    assert spark.table("seen").count() == 7 and spark.table("seen").columns == ["a", "b", "extra"]
    assert spark.sql("SELECT count(extra) FROM seen").first()[0] == 4


def test_streams_read_tables_of_several_files(spark, small_dir):
    folder = run_folder(spark, "table-folder")
    changes = spark.read.parquet(f"{small_dir}/activity_changes.parquet")
    changes.repartition(3).write.parquet(f"{folder}/activity_changes.parquet")
    assert jobs.change_stream_source(spark, folder).count() == changes.count()


def test_texts_are_not_posted_again_after_a_crash(spark, small_dir):
    root = run_folder(spark, "crash")
    tables = Tables(spark, small_dir)
    employees = jobs.normalize_hr(spark, small_dir)
    sports = spark.range(1, 16).select(F.col("id"), F.lit("course").alias("name"))
    batch = tables.activity_changes.limit(60)
    posted = spark.sparkContext.accumulator(0)

    def post(channel, username, text):
        posted.add(1)
        return "200"

    write = lake.append_batch

    def crashing(rows, path, *args, **kwargs):
        if path.endswith("outbox"):
            rows.collect()  # the texts are posted
            raise OSError("made-up crash before the outcome is written")
        return write(rows, path, *args, **kwargs)

    run = notify_batch(employees, sports, f"{root}/outbox", f"{root}/rejects", post, NotifyPolicy())
    lake.append_batch = crashing
    try:
        with pytest.raises(OSError):
            run(batch, 0)
    finally:
        lake.append_batch = write
    once = posted.value
    run(batch, 0)
    run(batch, 0)
    assert posted.value == once > 0
    assert {r.status for r in lake.read(spark, f"{root}/outbox").collect()} == {INTERRUPTED}
