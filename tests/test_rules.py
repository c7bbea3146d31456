"""Hand-written rows for the calendar, text, benefits, dimension and burst rules (all made up for the tests)."""

import datetime as dt

from pyspark.sql import functions as F

from perkflow.config import BenefitsPolicy
from perkflow.functions import calendar as C
from perkflow.functions import rules
from perkflow.functions import timefmt as TF
from perkflow.operators import dimensions as D
from perkflow.operators.bursts import quiet_period_bursts


def test_recurring_calendar_sizes(spark):
    refs = [dt.date(2024, 1, 1), dt.date(2024, 1, 10), dt.date(2024, 1, 31)]
    df = spark.createDataFrame([(r,) for r in refs], "d date").select("d", C.recurring_dates(F.col("d")).alias("a"))
    got = {r.d: r.a for r in df.collect()}
    assert len(got[refs[0]]) == 22 and got[refs[0]][0] == dt.date(2023, 2, 5) and got[refs[0]][-1] == dt.date(2023, 12, 17)
    assert len(got[refs[1]]) == 23 and got[refs[1]][-1] == dt.date(2024, 1, 7)
    assert len(got[refs[2]]) == 24 and got[refs[2]][-1] == dt.date(2024, 1, 21)


def test_nearest_sunday_is_within_three_days(spark):
    days = spark.range(0, 400).select(F.date_add(F.lit("2023-12-01").cast("date"), F.col("id").cast("int")).alias("d"))
    for r in days.select("d", C.nearest_sunday(F.col("d")).alias("s")).collect():
        assert r.s.weekday() == 6 and abs((r.s - r.d).days) <= 3


def test_trailing_year_cutoff_on_leap_day(spark):
    row = spark.range(1).select(C.year_before(dt.datetime(2024, 2, 29, 10, 0, 0, 500)).alias("c")).first()
    assert row.c == dt.datetime(2023, 2, 28, 10, 0, 0)


def test_duration_local_time_and_text(spark):
    start = int(dt.datetime(2024, 8, 4, 8, 0, tzinfo=dt.timezone.utc).timestamp() * 1e6)
    df = spark.createDataFrame([(start, start + 2 * 3600 * 10**6, 114 * 60 * 10**6)], "s long, e long, d long")
    r = df.select(
        TF.duration_hours(F.lit(0).cast("long"), F.col("d")).alias("h1"),
        TF.duration_hours(F.col("d"), F.lit(0).cast("long")).alias("h2"),
        TF.congratulation_text(F.lit("John"), F.lit("Doe"), TF.duration_hours(F.col("s"), F.col("e")), F.lit("Tennis"),
                               TF.french_long_date(TF.micros_to_local_time(F.col("s")))).alias("t")).first()
    assert (r.h1, r.h2) == (1, -1)
    assert r.t == "Bravo John Doe! Vous avez fait 2 heures de Tennis le dimanche 4 août 2024"


def test_paris_time_follows_daylight_saving(spark):
    def us(y, m, d, h):
        return int(dt.datetime(y, m, d, h, tzinfo=dt.timezone.utc).timestamp() * 1e6)
    df = spark.createDataFrame([(us(2024, 7, 6, 22),), (us(2024, 1, 6, 22),)], "s long")
    got = [r.t for r in df.select(TF.micros_to_local_time(F.col("s")).alias("t")).collect()]
    assert got == [dt.datetime(2024, 7, 7, 0, 0), dt.datetime(2024, 1, 6, 23, 0)]


def test_benefit_rules_table(spark):
    p = BenefitsPolicy()
    cases = [(2, 80.0, 0, 0.0, False, 0), (3, 14.999, 14, 0.0, False, 0), (3, 15.0, 15, 0.0, True, 5),
             (4, 24.999, 16, 1500.0, False, 5), (4, 25.0, 0, 1500.0, True, 0), (4, None, 0, 1500.0, False, 0),
             (5, 500.0, 0, 1500.0, False, 0)]
    df = spark.createDataFrame([c[:3] for c in cases], "m int, km double, n long")
    got = df.select(rules.commute_bonus(F.lit(30000), F.col("m"), p).alias("b"),
                    rules.commute_anomaly(F.col("m"), F.col("km"), p).alias("a"),
                    rules.extra_days(F.col("n"), p).alias("x")).collect()
    assert [(r.b, r.a, r.x) for r in got] == [c[3:] for c in cases]


def test_first_seen_ids_keep_null_as_label(spark):
    rows = spark.createDataFrame([(1, "b"), (2, None), (3, "a"), (4, "b")], "row_no long, v string")
    with_null = {r.name: r.id for r in D.label_dimension(rows, "v").collect()}
    without = {r.name: r.id for r in D.label_dimension(rows, "v", keep_null=False).collect()}
    assert with_null == {"b": 1, None: 2, "a": 3}
    assert without == {"b": 1, "a": 2}


def test_bursts_split_on_more_than_the_quiet_period(spark):
    t0 = dt.datetime(2024, 1, 1, 0, 0, 0)
    arrivals = spark.createDataFrame([(t0 + dt.timedelta(seconds=s),) for s in (0, 60, 121)], "arrived_at timestamp_ntz")
    got = sorted((r.burst_end, r.n_messages) for r in quiet_period_bursts(arrivals).collect())
    assert got == [(t0 + dt.timedelta(seconds=120), 2), (t0 + dt.timedelta(seconds=181), 1)]
