"""Replies load one after the other, each as a unit; all replies are made up for the tests."""

from __future__ import annotations

import json
import random

import pytest
from pyspark.sql import functions as F

from perkflow.operators.quality import LOAD_CONSTRAINTS
from perkflow.plans.ingest import ingest_activities

EMPLOYEES, SPORTS = range(1, 6), range(1, 4)


def one_by_one(replies, stored, constraints):
    """Each reply in order: its new rows load together, or none does."""
    held, rows, loads = set(stored), [], {}
    for night, asked, elements in sorted(replies, key=lambda r: r[:2]):
        new, seen = [], set()
        for employee, sport, hour in elements:
            if (employee, hour) not in held | seen:
                seen.add((employee, hour))
                new.append((employee, sport, hour))
        bad = [c for c in constraints if any(
            (c == "employee" and e is not None and e not in EMPLOYEES) or (c == "sport" and s not in SPORTS) for e, s, _ in new)]
        loads[night, asked] = (not bad, 0 if bad else len(new), bad[0] if bad else None)
        if not bad:
            held |= seen
            rows += new
    return rows, loads


@pytest.mark.parametrize("constraints", [("employee",), LOAD_CONSTRAINTS])
def test_loads_equal_taking_replies_one_by_one(spark, constraints):
    rng = random.Random(len(constraints))
    # A chain: each reply repeats the row of the one before with an unknown sport and brings a good row.
    replies = [(1, i, [(1, 1 if i == 1 else 9, i), (1, 1, i + 1)]) for i in range(1, 7)]
    replies += [(2, i, [(rng.choice([1, 2, 3, 4, 5, 5, 77, None]) if rng.random() < 0.3 else i % 5 + 1, rng.choice([1, 2, 3, 3, 9]),
                         rng.randrange(8, 14)) for _ in range(rng.randrange(4))]) for i in range(1, 40)]
    stored = [(2, 8), (None, 9)]

    def start(hour: int) -> str:
        return f"2025-01-01 {hour:02}:00:00"

    feed = spark.createDataFrame([(asked, 200, json.dumps([
        {"id_employee": e, "id_sport": s, "start_date": start(h), "end_date": start(h + 1)} for e, s, h in elements]),
        f"2025-01-0{night} 20:00:00") for night, asked, elements in replies], "id_employee long, http_status int, body string, at string")
    feed = feed.select("id_employee", F.col("at").cast("timestamp_ntz").alias("fetched_at"), "http_status", "body")
    table = spark.createDataFrame([(i, e, start(h)) for i, (e, h) in enumerate(stored, 1)], "id long, id_employee long, at string").select(
        "id", "id_employee", F.col("at").cast("timestamp_ntz").alias("start_date"))
    employees = spark.createDataFrame([(e,) for e in EMPLOYEES], "id_employee long")
    sports = spark.createDataFrame([(s,) for s in SPORTS], "id int")

    result = ingest_activities(feed, table, employees, sports, constraints)
    want_rows, want_loads = one_by_one(replies, stored, constraints)
    got = result.rows.orderBy("id").collect()
    assert [(r.id_employee, r.id_sport, r.start_date.hour) for r in got] == want_rows
    assert [r.id for r in got] == list(range(3, 3 + len(want_rows)))
    assert {(r.fetched_at.day, r.id_employee): (r.loaded, r.n_loaded, r.violation) for r in result.loads.collect()} == want_loads
    result.release()
