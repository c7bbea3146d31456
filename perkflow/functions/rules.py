"""Column expressions of the benefits rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from perkflow.config import BenefitsPolicy


def commute_bonus(income: Column, means_id: Column, policy: BenefitsPolicy = BenefitsPolicy()) -> Column:
    """``income * percent / 100`` as an unrounded double for mode ids above ``bonus_above_id``, else 0."""
    earned = income.cast("double") * F.lit(float(policy.income_percent)) / F.lit(100.0)
    return F.when(means_id > F.lit(policy.bonus_above_id), earned).otherwise(F.lit(0.0))


def commute_anomaly(means_id: Column, km: Column, policy: BenefitsPolicy = BenefitsPolicy()) -> Column:
    """True for a walking commute at or past the walking limit, or a cycling one at or past its limit.

    An unknown distance is never an anomaly.
    """
    walk = (means_id == F.lit(policy.walk_id)) & (km >= F.lit(float(policy.max_walk_km)))
    other = (means_id == F.lit(policy.other_id)) & (km >= F.lit(float(policy.max_other_km)))
    return F.coalesce(walk | other, F.lit(False))


def anomaly_limit_km(means_id: Column, policy: BenefitsPolicy = BenefitsPolicy()) -> Column:
    """The distance limit that applies to a commute mode, null for modes without one."""
    return (F.when(means_id == F.lit(policy.walk_id), F.lit(float(policy.max_walk_km)))
            .when(means_id == F.lit(policy.other_id), F.lit(float(policy.max_other_km))))


def extra_days(n_activities: Column, policy: BenefitsPolicy = BenefitsPolicy()) -> Column:
    """The configured extra leave days once the trailing-year count reaches the minimum."""
    return (F.when(n_activities >= F.lit(policy.min_activities), F.lit(policy.extra_days))
            .otherwise(F.lit(0)).cast("bigint"))


def route_km(status: Column, distance_m: Column) -> Column:
    """Route distance in kilometres, null unless the route status is exactly ``OK``."""
    return F.when(status == F.lit("OK"), distance_m.cast("double") / F.lit(1000.0))
