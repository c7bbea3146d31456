"""Microsecond times, durations and French long dates for notifications."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from perkflow.config import CONGRATULATION_TEMPLATE, FRENCH_MONTHS, FRENCH_WEEKDAYS, NOTIFY_ZONE

_EPOCH = "1970-01-01 00:00:00"


def epoch_ntz() -> Column:
    return F.lit(_EPOCH).cast("timestamp_ntz")


def micros_to_wall_clock(micros: Column) -> Column:
    """Epoch microseconds of a wall-clock time as that zone-less timestamp (no zone involved)."""
    return F.timestamp_add("MICROSECOND", micros, epoch_ntz())


def wall_clock_to_micros(ts: Column) -> Column:
    """A zone-less timestamp as epoch microseconds of its wall-clock time."""
    return F.timestamp_diff("MICROSECOND", epoch_ntz(), ts)


def micros_to_local_time(micros: Column, zone: str = NOTIFY_ZONE) -> Column:
    """Read epoch microseconds as a UTC instant and show it as wall-clock time in ``zone``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), micros_to_wall_clock(micros))


def duration_hours(start_us: Column, end_us: Column) -> Column:
    """Whole hours between two microsecond values, truncated toward zero (exact integer arithmetic)."""
    hour = F.lit(3600000000)
    d = (end_us - start_us).cast("bigint")
    whole = F.abs(d) - F.abs(d) % hour
    return (F.signum(d).cast("bigint") * (whole / hour).cast("bigint")).cast("bigint")


def french_long_date(ts: Column) -> Column:
    """``dimanche 4 août 2024``: French weekday, day without leading zero, month, year, lower case."""
    weekdays = F.array(*[F.lit(w) for w in FRENCH_WEEKDAYS])
    months = F.array(*[F.lit(m) for m in FRENCH_MONTHS])
    monday_first = (F.dayofweek(ts) + F.lit(5)) % F.lit(7)
    return F.concat_ws(" ", F.get(weekdays, monday_first), F.dayofmonth(ts).cast("string"),
                       F.get(months, F.month(ts) - 1), F.year(ts).cast("string"))


def congratulation_text(first_name: Column, last_name: Column, hours: Column, sport: Column,
                        long_date: Column) -> Column:
    """The congratulation sentence; always ``heures``."""
    return F.format_string(CONGRATULATION_TEMPLATE, first_name, last_name, hours, sport, long_date)
