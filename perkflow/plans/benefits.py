"""Employee benefits: commute distance, commute bonus, anomaly flag and extra leave days.

One lazy plan. Activities are counted per employee before any join, so an
employee holding a large share of activities costs one partial aggregate.
Lookups run once per distinct address and coordinate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkflow.config import BenefitsPolicy
from perkflow.functions import rules
from perkflow.functions.calendar import year_before
from perkflow.operators import geo

BENEFIT_COLUMNS = [
    "id_employee", "last_name", "first_name", "movement_means", "home_office_distance_km",
    "bonus", "movement_means_anomaly", "extra_days",
]


def employees_with_commute(employees: DataFrame, movement_means: DataFrame) -> DataFrame:
    """Employees inner-joined to their commute mode label (a null label has its own id)."""
    modes = movement_means.select(F.col("id").alias("id_movement_means"), F.col("name").alias("movement_means"))
    return (employees.join(modes, "id_movement_means", "inner")
            .select("id_employee", "last_name", "first_name", "income", "id_movement_means", "address",
                    "movement_means"))


def drop_private_columns(rows: DataFrame) -> DataFrame:
    """Only the publishable identity columns: no income, address or mode id."""
    return rows.select("id_employee", "last_name", "first_name", "movement_means")


def trailing_year(activities: DataFrame, as_of) -> DataFrame:
    """Activities starting at or after ``as_of`` minus one calendar year; no upper bound."""
    return activities.where(F.col("start_date") >= year_before(as_of))


def activity_counts(activities: DataFrame, as_of) -> DataFrame:
    """``id_employee, n`` over the trailing year; one partial aggregate before any join."""
    return (trailing_year(activities.select("id_employee", "start_date"), as_of)
            .groupBy("id_employee").agg(F.count(F.lit(1)).alias("n")))


def activity_count(employees: DataFrame, activities: DataFrame, as_of) -> DataFrame:
    """``id_employee, n_activities`` over the trailing year, 0 for employees without any."""
    return (employees.select("id_employee").join(activity_counts(activities, as_of), "id_employee", "left")
            .select("id_employee", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_activities")))


def employee_benefits(employees: DataFrame, movement_means: DataFrame, activities: DataFrame,
                      geocodes: DataFrame, routes: DataFrame, policy: BenefitsPolicy = BenefitsPolicy(),
                      keep_mode_id: bool = False, addresses: DataFrame | None = None) -> DataFrame:
    """One benefits row per employee with a commute mode.

    ``addresses`` may name a cheaper source of the employees' addresses (such
    as the HR sheet rows they come from), so the employee plan is evaluated
    once; distances are looked up per distinct address and joined back.
    """
    out = (benefit_inputs(employees, movement_means, activities, geocodes, routes, policy, addresses)
           .select("*",
                   rules.commute_bonus(F.col("income"), F.col("id_movement_means"), policy).alias("bonus"),
                   rules.commute_anomaly(F.col("id_movement_means"), F.col("home_office_distance_km"),
                                         policy).alias("movement_means_anomaly"),
                   rules.extra_days(F.col("n_activities"), policy).alias("extra_days")))
    cols = BENEFIT_COLUMNS + (["id_movement_means"] if keep_mode_id else [])
    return out.select(*cols)


def benefit_inputs(employees: DataFrame, movement_means: DataFrame, activities: DataFrame, geocodes: DataFrame,
                   routes: DataFrame, policy: BenefitsPolicy = BenefitsPolicy(), addresses: DataFrame | None = None) -> DataFrame:
    """Employees with what the benefit rules look at: income, commute mode, distance and trailing-year activities."""
    base = employees_with_commute(employees, movement_means)
    per_address = geo.address_km(addresses if addresses is not None else base, geocodes, routes,
                                 policy.office_address)
    n = activity_counts(activities, policy.as_of)
    return (base.join(per_address, "address", "left").withColumnRenamed("km", "home_office_distance_km")
            .join(n, "id_employee", "left").withColumn("n_activities", F.coalesce(F.col("n"), F.lit(0))))
