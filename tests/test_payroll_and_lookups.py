"""Payroll corrections against a plain replay, the store of lookups, and sports that join a running stream."""

from __future__ import annotations

import json
from collections import Counter
from datetime import date, datetime, timedelta

import pandas as pd
from pyspark.sql import functions as F

from perkflow import jobs
from perkflow.config import BenefitsPolicy
from perkflow.operators import cdc
from perkflow.plans.lookup_store import CallPolicy, LookupStore, Service
from perkflow.plans.payroll import count_steps, payroll_corrections
from perkflow.session import run_folder
from perkflow.sources import lake
from perkflow.sources.tables import Tables
from perkflow.streaming.lake_stream import named_append


def replayed(messages, day: datetime) -> Counter:
    """Activities per employee within a year before ``day``, by the last change of each id."""
    last = {}
    for m in messages:
        try:
            payload = json.loads(m.value)["payload"] or {}
        except (TypeError, KeyError, ValueError):
            continue
        if payload.get("op") in ("r", "c", "u", "d"):
            row = payload["after"] or payload["before"]
            order = (payload["ts_ms"], m.msg_partition, m.msg_offset)
            if row["id"] not in last or order > last[row["id"]][0]:
                last[row["id"]] = order, payload["op"], payload["after"]
    first = day.replace(year=day.year - 1)
    live = [row for _, op, row in last.values() if op != "d"]
    return Counter(r["id_employee"] for r in live if first <= datetime(1970, 1, 1) + timedelta(microseconds=r["start_date"]) < day)


def test_payroll_corrections_equal_a_replay_per_date(spark, sf_dir):
    changes = Tables(spark, sf_dir).activity_changes
    messages = changes.collect()
    employees = jobs._norm(spark, sf_dir)[1].employees.select("id_employee").cache()
    known_ids = {r[0] for r in employees.collect()}
    dates = [date(2024, 3, 1), date(2024, 9, 1), date(2025, 1, 1)]
    policy = BenefitsPolicy(min_activities=4)  # a limit that late messages cross more often
    want = set()
    for day in dates:
        moment = datetime(day.year, day.month, day.day)
        known, final = replayed([m for m in messages if m.arrived_at < moment], moment), replayed(messages, moment)
        want |= {(e, day, known[e], final[e], 5 if final[e] >= 4 else -5) for e in known_ids if (known[e] >= 4) != (final[e] >= 4)}
    got = payroll_corrections(employees, cdc.cdc_decode(changes), dates, policy)
    assert want and {tuple(r) for r in got.collect()} == want


def test_steps_add_up_to_the_current_table(spark, sf_dir):
    decoded = cdc.cdc_decode(Tables(spark, sf_dir).activity_changes)
    key = ["id_employee", "start_date"]
    steps = count_steps(decoded).groupBy(*key).agg(F.sum("step").alias("n")).where("n <> 0")
    current = cdc.current_activities(decoded).groupBy(*key).count()
    assert {tuple(r) for r in steps.collect()} == {tuple(r) for r in current.collect()}


def test_lookups_ask_once_and_a_failed_call_costs_only_its_keys(spark):
    folder = run_folder(spark, "calls")
    store = LookupStore(spark, f"{folder}/store")
    policy = CallPolicy(size=3, callers=2, pause_seconds=0)

    def geocode(chunk: pd.DataFrame) -> pd.DataFrame:
        assert len(chunk) <= 3
        found = chunk[chunk["address"] != "nowhere"]
        return found.assign(lat=[float(len(a)) for a in found["address"]], lng=None if found.empty else 1.0)

    def failing(chunk: pd.DataFrame) -> pd.DataFrame:
        if chunk["lat"].eq(2.0).any():
            raise ConnectionError("made up for the test")
        return chunk.assign(km=chunk["lat"] * 10)

    def no_call(chunk: pd.DataFrame) -> pd.DataFrame:
        raise AssertionError(f"asked again for {chunk}")

    rows = spark.createDataFrame([(a,) for a in ["a", "b", "bb", "ccc", "a", "nowhere", None]], "address string")
    one_each = CallPolicy(size=1, callers=1, pause_seconds=0)
    store.look_up(1, rows, Service(geocode), Service(failing), one_each)
    store.look_up(2, rows, Service(geocode), Service(lambda chunk: chunk.assign(km=20.0)), policy)
    store.look_up(3, rows.where("address <> 'nowhere'"), Service(no_call), Service(no_call), policy)
    got = {r.address: tuple(r)[1:] for r in store.distances(rows).collect()}
    assert got == {"a": (1.0, 1.0, 10.0, 1, 1), "b": (1.0, 1.0, 10.0, 1, 1), "bb": (2.0, 1.0, 20.0, 1, 2),
                   "ccc": (3.0, 1.0, 30.0, 1, 1), "nowhere": (None, None, None, 2, 0)}
    assert store.asked("geocodes", "address string, answered boolean, lat double, lng double").where("run = 3").isEmpty()


def test_each_batch_sees_the_sports_stored_by_then(spark, small_dir):
    root = run_folder(spark, "sports")
    changes = Tables(spark, small_dir).activity_changes
    write = named_append(f"{root}/sports", f"{root}/lake", "w")
    lake.overwrite(spark.createDataFrame([(1, "one")], "id int, name string"), f"{root}/sports")
    write(changes, 0)
    before = lake.read(spark, f"{root}/lake").where("name is not null").count()
    lake.overwrite(spark.createDataFrame([(1, "one"), (2, "two")], "id int, name string"), f"{root}/sports")
    write(changes, 1)
    names = {r["name"]: r["count"] for r in lake.read(spark, f"{root}/lake").groupBy("name").count().collect()}
    assert names["one"] == 2 * before and names["two"] > 0
