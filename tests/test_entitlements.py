"""Entitlement reports against plain counts over the stored activities."""

from collections import Counter
from datetime import date, datetime

from perkflow import jobs
from perkflow.plans.entitlements import overlapping_activities
from perkflow.sources.tables import Tables


def test_overlaps_link_through_other_activities(spark):
    def at(hour):
        return datetime(2024, 5, 1, hour)

    rows = [(1, 1, at(8), at(10)), (1, 2, at(9), at(12)), (1, None, at(11), at(13)), (1, 1, at(13), at(14)),
            (2, 3, at(8), at(9)), (2, 3, at(8), at(9)), (None, 1, at(8), at(9)), (3, 1, at(9), at(8))]
    table = spark.createDataFrame(rows, "id_employee long, id_sport int, start_date timestamp_ntz, end_date timestamp_ntz")
    assert {tuple(r) for r in overlapping_activities(table).collect()} == {(1, at(8), at(13), 3, 2), (2, at(8), at(9), 2, 1)}


def test_changes_of_extra_days(spark, sf_dir):
    starts = [(r.id_employee, r.start_date) for r in Tables(spark, sf_dir).activities.select("id_employee", "start_date").collect()]
    firsts = [date(2022 + (11 + i) // 12, (11 + i) % 12 + 1, 1) for i in range(26)]
    counts = [Counter(e for e, s in starts if d.replace(year=d.year - 1) <= s.date() < d) for d in firsts]
    want = {(e, d, "gained" if now[e] >= 15 else "lost", now[e])
            for before, now, d in zip(counts, counts[1:], firsts[1:]) for e in {*before, *now} if (now[e] >= 15) != (before[e] >= 15)}
    got = {tuple(r) for r in jobs.extra_days_changes(spark, sf_dir).collect()}
    known = {r.id_employee for r in jobs.normalize_hr(spark, sf_dir).collect()}
    assert got == {r for r in want if r[0] in known} and got


def test_policy_scenarios_contain_the_present_one(spark, sf_dir):
    rows = jobs.policy_what_if(spark, sf_dir).collect()
    assert len(rows) == 108
    now = next(r for r in rows if r[:4] == (5, 15, 25, 15))
    benefits = jobs.benefits_frame(spark, sf_dir).collect()
    assert abs(now.total_bonus - sum(b.bonus or 0 for b in benefits)) < 1e-3
    assert abs(now.flagged_bonus - sum(b.bonus or 0 for b in benefits if b.movement_means_anomaly)) < 1e-3
    assert now.n_anomalies == sum(b.movement_means_anomaly for b in benefits)
    assert now.n_extra_days == sum(b.extra_days > 0 for b in benefits)
