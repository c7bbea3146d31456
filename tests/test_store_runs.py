"""Jobs that build on what earlier runs stored: the activity store, refreshed employees and the log of refreshes."""

import json
from collections import Counter
from datetime import timedelta

import pytest

from perkflow import jobs
from perkflow.plans.activity_store import ActivityStore, ingest, nightly_runs
from perkflow.plans.hr_tables import refresh_employees, write_hr_tables
from perkflow.schemas import HR_SHEET, SPORT_SHEET
from perkflow.session import run_folder
from perkflow.sources import lake
from perkflow.sources.tables import Tables
from perkflow.streaming.burst_log import burst_refresh_log


def test_nights_build_on_each_other_and_a_repeat_appends_nothing(spark, small_dir):
    t, norm = jobs._stored_hr(spark, small_dir)
    store = ActivityStore(t.activities, run_folder(spark, "store"))
    args = (store, t.feed_responses, norm.employees, norm.dimensions["sports"])
    nightly_runs(*args)
    rows = store.appended().orderBy("id").collect()
    last = t.activities.agg({"id": "max"}).first()[0]
    assert [r.id for r in rows] == list(range(last + 1, last + 1 + len(rows)))
    assert [r.run for r in rows] == sorted(r.run for r in rows)
    nights = {r.fetched_at.date() for r in t.feed_responses.select("fetched_at").collect()}
    assert {r.run for r in rows} == set(range(1, len(nights) + 2))
    assert {r.comment for r in rows if r.run == 1} == {"super"}
    assert len({(r.id_employee, r.start_date) for r in rows}) == len(rows)
    nightly_runs(*args)
    assert store.appended().count() == len(rows)


def test_activities_without_an_employee_are_stored_once(spark, small_dir):
    """One made-up reply whose activity names no employee."""
    t, norm = jobs._stored_hr(spark, small_dir)
    body = json.dumps([{"id_employee": None, "id_sport": 1, "distance": 5.0, "start_date": "2031-01-01 08:00:00",
                        "end_date": "2031-01-01 09:00:00", "comment": None}])
    feed = spark.sql("SELECT 1L AS id_employee, TIMESTAMP_NTZ '2031-01-02 03:00:00' AS fetched_at, 200 AS http_status, "
                     f"'{body}' AS body")
    store = ActivityStore(t.activities, run_folder(spark, "store"))
    for _ in range(2):
        ingest(store, feed, norm.employees, norm.dimensions["sports"])
    assert [r.run for r in store.appended().collect()] == [1]


def hr_rows(spark, *rows):
    """Made-up HR rows: id, business unit, income; the other columns are the same for all."""
    return spark.createDataFrame([(i, e, "N", "P", None, bu, None, income, "CDI", 25, "A", "Marche")
                                  for i, (e, bu, income) in enumerate(rows, 1)], HR_SHEET)


def sport_rows(spark, *rows):
    return spark.createDataFrame([(i, *r) for i, r in enumerate(rows, 1)], SPORT_SHEET)


def test_refreshed_employees(spark):
    root = run_folder(spark, "hr")
    write_hr_tables(hr_rows(spark, (1, "Ventes", 10), (2, None, 20), (3, "R&D", 30), (4, "R&D", 40), (5, "R&D", None)),
                    sport_rows(spark, (1, "Judo"), (2, None)), root)
    newer = (hr_rows(spark, (6, "Achats", 60), (5, "R&D", None), (3, "R&D", 31), (4, "R&D", 41), (4, "R&D", 42),
                     (1, "Ventes", 10), (None, "Ventes", 1)),
             sport_rows(spark, (6, "Golf"), (1, "Judo")))
    expected = [(1, 10, 1, 1, "same"), (2, 20, 2, 0, "left"), (3, 31, 3, None, "changed"), (4, 40, 3, None, "held"),
                (5, None, 3, None, "same"), (6, 60, 4, 2, "joined")]
    columns = ["id_employee", "income", "id_bu", "id_sport", "change"]
    assert [tuple(r) for r in refresh_employees(*newer, root).select(*columns).orderBy("id_employee").collect()] == expected
    stored = Counter(tuple(r) for r in lake.read(spark, f"{root}/employees").collect())
    again = refresh_employees(*newer, root)
    assert {r.id_employee: r.change for r in again.collect()} == {1: "same", 2: "left", 3: "same", 4: "held", 5: "same", 6: "same"}
    assert Counter(tuple(r) for r in lake.read(spark, f"{root}/employees").collect()) == stored
    reasons = lake.read(spark, f"{root}/quarantine/hr_rows").select("id_employee", "reason").collect()
    assert Counter(map(tuple, reasons)) == {(4, "repeated_id"): 2, (None, "null_id"): 1}


def year_before(moment):
    try:
        return moment.replace(year=moment.year - 1)
    except ValueError:
        return moment.replace(year=moment.year - 1, day=28)


def has_after_image(value):
    try:
        return bool(json.loads(value)["payload"]["after"])
    except (TypeError, ValueError, KeyError):
        return False
