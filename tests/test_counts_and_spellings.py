"""Counts kept up to date from change messages, digests of snapshots, and merged spellings of commute modes."""

from __future__ import annotations

import unicodedata
from datetime import date, datetime

from pyspark.sql import functions as F

from perkflow import jobs, schemas
from perkflow.operators import cdc
from perkflow.plans.benefits import activity_count
from perkflow.plans.commute_modes import merge_commute_spellings, merged_modes
from perkflow.session import run_folder
from perkflow.sources import lake
from perkflow.sources.tables import Tables
from perkflow.streaming.activity_counts import count_batch, follow_activity_counts, trailing_year_counts


def _counts(rows):
    return {r.id_employee: r.n_activities for r in rows.collect()}


def test_counts_follow_the_topic_in_parts(spark, small_dir):
    root = run_folder(spark, "follow")
    changes = Tables(spark, small_dir).activity_changes
    employees = jobs._norm(spark, small_dir)[1].employees.select("id_employee").cache()
    # Messages come out of order: deletes and updates can come before the row that they change.
    for part in range(5):
        changes.where(F.pmod(F.xxhash64("msg_partition", "msg_offset"), F.lit(5)) == part).coalesce(1).write.mode("append").parquet(f"{root}/topic")
        stream = spark.readStream.schema(schemas.ACTIVITY_CHANGES).parquet(f"{root}/topic")
        follow_activity_counts(stream, f"{root}/counts", f"{root}/checkpoint", total_every=2)
    again = changes.withColumn("msg_offset", F.col("msg_offset") + 10_000_000).limit(300)
    again.coalesce(1).write.mode("append").parquet(f"{root}/topic")
    follow_activity_counts(stream, f"{root}/counts", f"{root}/checkpoint", total_every=2)

    current = cdc.current_activities(cdc.cdc_decode(changes))
    for day in (date(2025, 1, 1), date(2024, 6, 15)):
        want = _counts(activity_count(employees, current, datetime(day.year, day.month, day.day)))
        assert any(want.values()) and _counts(trailing_year_counts(employees, f"{root}/counts", day)) == want
    assert lake.batches(spark, f"{root}/counts/totals") == [1, 3, 5]


def test_a_batch_that_runs_again_counts_once(spark):
    path = run_folder(spark, "again")
    employees = spark.createDataFrame([(1,), (2,), (3,)], "id_employee long")
    steps = [spark.createDataFrame(rows, "id_employee long, day long, n long")
             for rows in ([(1, 20000, 1), (1, 20000, 1), (2, 20001, 1)], [(1, 20000, -1), (2, 20002, 1)])]
    add = count_batch(path, total_every=1)
    for batch in (0, 1, 1):
        add(steps[batch], batch)
        assert lake.batches(spark, f"{path}/totals") == list(range(batch + 1))
    assert _counts(trailing_year_counts(employees, path, date(2025, 1, 1))) == {1: 1, 2: 2, 3: 0}


def test_change_feed_joins_only_ranges_that_differ(spark):
    row = "id long, id_employee long, id_sport int, distance double, start_date timestamp_ntz, end_date timestamp_ntz, comment string"
    day = datetime(2024, 5, 1)
    old = [(i, 1, None, 2.0, day, day, None) for i in range(1000)]
    new = [r for r in old if r[0] != 5] + [(2000, 1, 1, None, day, day, "x"), (None, 1, 1, None, day, day, "y")]
    new[700] = (*new[700][:6], "changed")
    old_rows, new_rows = spark.createDataFrame(old, row), spark.createDataFrame(new, row)
    for size in (1, 10, 5000):
        got = {(r.id, r.op) for r in cdc.change_feed(old_rows, new_rows, size).collect()}
        assert got == {(5, "d"), (2000, "c"), (None, "c"), (new[700][0], "u")}
    images = [r.select((F.floor(F.col("id") / 10)).alias("range"), cdc.activity_to_image(r).alias("image")) for r in (old_rows, new_rows)]
    assert {r[0] for r in cdc.changed_ranges(*images).collect()} == {0, new[700][0] // 10, 200, None}
    assert cdc.change_feed(old_rows, old_rows).isEmpty()


def test_only_spellings_of_one_label_are_merged(spark):
    accent = "Vélo électrique"
    labels = [(1, "Marche"), (2, accent), (3, None), (4, "velo électrique"), (5, unicodedata.normalize("NFD", accent).upper()),
              (6, " MAR CHE\t"), (7, "Marche à pied"), (8, ""), (9, " ")]
    got = {r.id: (r.new_id, r.new_name) for r in merged_modes(spark.createDataFrame(labels, "id int, name string")).collect()}
    want = {i: (i, name) for i, name in labels}
    assert got == want | {5: (2, accent), 6: (1, "Marche"), 9: (8, "")}


def test_merged_employees_keep_their_benefits_rules(spark, small_dir):
    """Two labels are given second spellings, made up for the test; the flags must equal those of the benefits job."""
    t, norm = jobs._stored_hr(spark, small_dir)
    modes = norm.dimensions["movement_means"]
    names = {r.id: r.name for r in modes.collect()}
    low, high = sorted(i for i, name in names.items() if name)[0], sorted(i for i, name in names.items() if name)[-1]
    respelled = modes.withColumn("name", F.when(F.col("id") == high, F.upper(F.lit(f" {names[low]}"))).otherwise(F.col("name")))
    root = run_folder(spark, "modes")
    got = {r.id_employee: r for r in merge_commute_spellings(norm.employees, respelled, t.geocodes, t.routes, root).collect()}
    benefits = {r.id_employee: r for r in jobs.benefits_frame(spark, small_dir, keep_mode_id=True).collect()}
    assert got and {e for e, b in benefits.items() if b.id_movement_means == high} <= set(got)
    for e, r in got.items():
        assert (r.old_bonus, r.old_anomaly) == (benefits[e].bonus, benefits[e].movement_means_anomaly) and r.new_label
    stored, merged = lake.read(spark, f"{root}/employees"), lake.read(spark, f"{root}/movement_means")
    assert stored.count() == norm.employees.count() and stored.where(F.col("id_movement_means") == high).isEmpty()
    assert merge_commute_spellings(stored, merged, t.geocodes, t.routes, run_folder(spark, "twice")).isEmpty()
