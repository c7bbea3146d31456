"""History backfill: recurring Sunday sessions for every employee who declares a sport.

The calendar is an array expression of the reference date, so each subject
expands into its sessions without a join. Sessions already stored are
removed by an anti-join against stored rows pre-filtered to the exact session
start times, which Parquet statistics can prune.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkflow.config import SeedPolicy
from perkflow.functions import calendar as C
from perkflow.operators import ids as I

ACTIVITY_COLUMNS = ["id", "id_employee", "id_sport", "distance", "start_date", "end_date", "comment"]


def declared_subjects(employees: DataFrame) -> DataFrame:
    """Employees whose ``id_sport`` is above 0 (0 = listed without sport, null = not listed)."""
    keep = [c for c in ("row_no", "id_employee", "id_sport") if c in employees.columns]
    return employees.where(F.col("id_sport") > 0).select(*keep)


def expand_schedule(subjects: DataFrame, policy: SeedPolicy = SeedPolicy()) -> DataFrame:
    """One row per subject and session date of the calendar of ``policy.date_ref``."""
    return subjects.withColumn("activity_date", F.explode(C.recurring_dates(C.date_literal(policy.date_ref))))


def default_distance(id_sport, policy: SeedPolicy = SeedPolicy()):
    return F.when(id_sport.isin(*policy.distance_sports), F.lit(policy.default_distance_m)).otherwise(F.lit(0.0))


def seeded_sessions(subjects: DataFrame, policy: SeedPolicy = SeedPolicy()) -> DataFrame:
    """Sessions with default distance and comment, before the stored check and ids."""
    ex = expand_schedule(subjects, policy)
    start, end = C.session_bounds(F.col("activity_date"), policy)
    return ex.select("*", start.alias("start_date"), end.alias("end_date"),
                     default_distance(F.col("id_sport"), policy).alias("distance"),
                     F.lit(policy.comment).alias("comment"))


def session_starts(spark, policy: SeedPolicy = SeedPolicy()) -> list:
    """The 22 to 24 session start times of the calendar, as Python values (a fixed-size list)."""
    start, _ = C.session_bounds(F.col("d"), policy)
    row = spark.range(1).select(F.explode(C.recurring_dates(C.date_literal(policy.date_ref))).alias("d")).select(
        start.alias("s"))
    return [r["s"] for r in row.collect()]


def backfill_history(employees: DataFrame, stored: DataFrame, policy: SeedPolicy = SeedPolicy()) -> DataFrame:
    """New session rows with serial ids after the largest stored id, ordered by start then sheet row."""
    spark = employees.sparkSession
    sessions = seeded_sessions(declared_subjects(employees), policy)
    starts = session_starts(spark, policy)
    known = stored.select("id_employee", "start_date").where(F.col("start_date").isin(*[C.ntz_literal(s) for s in starts]))
    new = sessions.join(known, ["id_employee", "start_date"], "left_anti")
    return I.assign_serial_ids(new, stored, ["start_date", "row_no"]).select(*ACTIVITY_COLUMNS)
