"""Business parameters and fixed values of the benefits rules."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date, datetime

# Office whose geocode is the origin of every commute route.
OFFICE_ADDRESS = "8 allée des Cormiers, 34990 Valsenne"

# Sport ids a feed element may carry (the fifteen sports of the sport sheet).
VALID_SPORT_IDS = tuple(range(1, 16))

# Sports whose seeded sessions get a default distance (hiking, triathlon, running).
DISTANCE_SPORT_IDS = (4, 5, 6)

# Time zone in which notifications show activity start times.
NOTIFY_ZONE = "Europe/Paris"

# French weekday names, Monday first, and month names, January first.
FRENCH_WEEKDAYS = ("lundi", "mardi", "mercredi", "jeudi", "vendredi", "samedi", "dimanche")
FRENCH_MONTHS = (
    "janvier", "février", "mars", "avril", "mai", "juin",
    "juillet", "août", "septembre", "octobre", "novembre", "décembre",
)

# Sentence posted for each new activity; fields are first name, last name,
# whole hours, sport label and long French date.
CONGRATULATION_TEMPLATE = "Bravo %s %s! Vous avez fait %s heures de %s le %s"


@dataclass(frozen=True)
class BenefitsPolicy:
    """Parameters of the benefits rules.

    ``bonus_above_id``: commute mode ids strictly above it earn the bonus.
    ``walk_id`` / ``other_id``: the mode ids checked against the walking and
    the cycling distance limits (both limits inclusive).
    """

    income_percent: int = 5
    max_walk_km: float = 15.0
    max_other_km: float = 25.0
    min_activities: int = 15
    extra_days: int = 5
    walk_id: int = 3
    other_id: int = 4
    bonus_above_id: int = 3
    office_address: str = OFFICE_ADDRESS
    as_of: datetime = datetime(2025, 1, 1, 0, 0, 0)


@dataclass(frozen=True)
class SeedPolicy:
    """Parameters of the recurring-session history backfill."""

    date_ref: date = date(2025, 1, 1)
    distance_sports: tuple = DISTANCE_SPORT_IDS
    default_distance_m: float = 10000.0
    comment: str = "super"
    start_hour: int = 8
    duration_hours: int = 2


@dataclass(frozen=True)
class NotifyPolicy:
    """Where and as whom congratulation messages are posted."""

    channel: str = "activities"
    username: str = "python messenger"
    zone: str = NOTIFY_ZONE
    weekdays: tuple = field(default=FRENCH_WEEKDAYS)
    months: tuple = field(default=FRENCH_MONTHS)
