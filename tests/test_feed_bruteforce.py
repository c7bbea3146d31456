"""Feed validation and ingest checked against a plain sequential Python reading of the rules."""

import datetime as dt
import json
import os
import re

import pyarrow.parquet as pq
import pytest

from perkflow import jobs
from perkflow.oracle_sql import EMPLOYEES_CTE
from tests.compare import duckdb_rows

TIME = re.compile(r"^(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2})$")


def parse_time(v):
    if not isinstance(v, str) or not TIME.match(v):
        return None
    try:
        return dt.datetime(*[int(x) for x in TIME.match(v).groups()])
    except ValueError:
        return None


def is_int(v):
    return isinstance(v, int) and not isinstance(v, bool)


def reply_reason(status, body):
    if status != 200:
        return "status"
    try:
        arr = json.loads(body) if body is not None else None
    except ValueError:
        return "body"
    if not isinstance(arr, list):
        return "body"
    els = [e if isinstance(e, dict) else {} for e in arr]
    if any(e.get("id_sport") is not None and not (is_int(e["id_sport"]) and 1 <= e["id_sport"] <= 15) for e in els):
        return "sport"
    for e in els:
        for f in ("start_date", "end_date"):
            if e.get(f) is None or parse_time(e.get(f)) is None:
                return "date"
    return None


def load(tables_dir, name):
    return pq.read_table(os.path.join(tables_dir, f"{name}.parquet")).to_pylist()


def sequential_ingest(tables_dir):
    feed = load(tables_dir, "feed_responses")
    stored = load(tables_dir, "activities")
    _, emp = duckdb_rows("WITH " + EMPLOYEES_CTE + " SELECT id_employee FROM employees", tables_dir)
    employees = {r[0] for r in emp}
    replies = {}
    for r in feed:
        replies.setdefault((r["fetched_at"], r["id_employee"]), r)
    seen = {(a["id_employee"], a["start_date"]) for a in stored}
    next_id = max(a["id"] for a in stored) + 1
    out, gate = [], {}
    for key in sorted(replies):
        r = replies[key]
        reason = reply_reason(r["http_status"], r["body"])
        gate[(r["id_employee"], r["fetched_at"])] = reason
        if reason:
            continue
        new, keys = [], set()
        for e in json.loads(r["body"]):
            k = (e.get("id_employee") if is_int(e.get("id_employee")) else None, parse_time(e["start_date"]))
            if k in seen or k in keys:
                continue
            keys.add(k)
            new.append((k, e))
        if any(k[0] is not None and k[0] not in employees for k, _ in new):
            continue
        for k, e in new:
            seen.add(k)
            dist = e.get("distance")
            out.append((next_id, k[0], e.get("id_sport"), float(dist) if isinstance(dist, (int, float)) else None,
                        k[1], parse_time(e["end_date"]), e.get("comment")))
            next_id += 1
    return gate, out


@pytest.fixture(scope="module")
def expected(sf_dir):
    return sequential_ingest(sf_dir)


def test_gate_matches_sequential_rules(spark, sf_dir, expected):
    gate, _ = expected
    got = {(r["id_employee"], r["fetched_at"]): r["reason"] for r in jobs.validate_and_gate(spark, sf_dir).collect()}
    assert got == gate


def test_ingest_matches_sequential_rules(spark, sf_dir, expected):
    _, rows = expected
    got = sorted(tuple(r) for r in jobs.ingest_activities(spark, sf_dir).collect())
    assert got == sorted(rows)


def test_ingest_twice_adds_nothing(spark, sf_dir):
    from perkflow.plans.ingest import ACTIVITY_COLUMNS, ingest_activities
    from perkflow.sources.tables import Tables
    t, norm = jobs._norm(spark, sf_dir)
    first = ingest_activities(t.feed_responses, t.activities, norm.employees, norm.dimensions["sports"])
    rows = first.rows.select(*ACTIVITY_COLUMNS)
    stored = t.activities.unionByName(spark.createDataFrame(rows.collect(), rows.schema))
    second = ingest_activities(Tables(spark, sf_dir).feed_responses, stored, norm.employees, norm.dimensions["sports"])
    assert second.rows.count() == 0
