"""Calendar expressions: trailing-year cutoff, nearest Sunday, recurring session dates."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from perkflow.config import SeedPolicy


def year_before(as_of: datetime) -> Column:
    """``as_of`` cut to the second minus one calendar year, as a zone-less literal.

    Subtracting a year interval keeps the time of day and maps 29 February to 28 February.
    """
    cut = as_of.replace(microsecond=0)
    return F.lit(cut.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz") - F.expr("INTERVAL 1 YEAR")


def nearest_sunday(day: Column) -> Column:
    """The Sunday at most three days from ``day``: itself, the previous one (Mon-Wed) or the next (Thu-Sat)."""
    return F.next_day(F.date_sub(day, 4), "Sun")


def recurring_dates(date_ref: Column) -> Column:
    """Sorted distinct session dates for ``date_ref``: the Sundays nearest the 5th and 20th
    of its month and the 11 months before, kept when on or before ``date_ref``.

    An array expression, so each reference date expands without any join.
    """
    first = F.trunc(date_ref, "month")
    months = F.sequence(F.lit(0), F.lit(11))
    days = F.flatten(F.transform(months, lambda k: F.array(
        nearest_sunday(F.date_add(F.add_months(first, -k), 4)),
        nearest_sunday(F.date_add(F.add_months(first, -k), 19)),
    )))
    return F.array_sort(F.array_distinct(F.filter(days, lambda d: d <= date_ref)))


def session_bounds(activity_date: Column, policy: SeedPolicy = SeedPolicy()) -> tuple[Column, Column]:
    """Zone-less start and end of the seeded session held on ``activity_date``."""
    start = F.make_timestamp_ntz(F.year(activity_date), F.month(activity_date), F.dayofmonth(activity_date),
                                 F.lit(policy.start_hour), F.lit(0), F.lit(0))
    end = start + F.expr(f"INTERVAL {policy.duration_hours} HOURS")
    return start, end


def date_literal(d: date) -> Column:
    return F.lit(d.isoformat()).cast("date")


def ntz_literal(value: datetime) -> Column:
    """A zone-less timestamp literal of a Python ``datetime`` (read as wall-clock, whatever the zones)."""
    return F.lit(value.isoformat(" ")).cast("timestamp_ntz")
