"""Dashboards and audits over the benefits, activity, feed and change tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkflow.config import BenefitsPolicy
from perkflow.functions import rules
from perkflow.functions.timefmt import micros_to_wall_clock
from perkflow.operators import cdc


def benefits_by_business_unit(benefits: DataFrame, employees: DataFrame, business_units: DataFrame) -> DataFrame:
    """Per business unit label: head count, bonus cost, anomalies, extra-day earners, mean distance."""
    units = business_units.select(F.col("id").alias("id_bu"), F.col("name").alias("bu"))
    rows = benefits.join(employees.select("id_employee", "id_bu"), "id_employee", "left").join(units, "id_bu", "left")
    return rows.groupBy("bu").agg(
        F.count(F.lit(1)).alias("n_employees"),
        F.coalesce(F.sum("bonus"), F.lit(0.0)).alias("total_bonus"),
        F.count_if(F.col("movement_means_anomaly")).alias("n_anomalies"),
        F.count_if(F.col("extra_days") > 0).alias("n_extra_days"),
        F.avg("home_office_distance_km").alias("avg_distance_km"))


def commute_anomaly_report(benefits_with_mode: DataFrame, policy: BenefitsPolicy = BenefitsPolicy()) -> DataFrame:
    """Employees flagged for a commute conflicting with their distance, with the limit reached."""
    return benefits_with_mode.where("movement_means_anomaly").select(
        "id_employee", "last_name", "first_name", "movement_means", "home_office_distance_km",
        rules.anomaly_limit_km(F.col("id_movement_means"), policy).alias("limit_km"))


def monthly_activity_by_sport(enriched: DataFrame) -> DataFrame:
    """Per calendar month and sport label: activities, distinct employees, kilometres."""
    return (enriched.select(F.trunc(F.col("start_date").cast("date"), "month").alias("month"),
                            F.col("name").alias("sport"), "id_employee", "distance")
            .groupBy("month", "sport").agg(
                F.count(F.lit(1)).alias("n_activities"),
                F.countDistinct("id_employee").alias("n_employees"),
                F.coalesce(F.sum(F.col("distance") / 1000.0), F.lit(0.0)).alias("total_km")))


def active_employees_approx(activities: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Per month, an estimate of distinct employees with an activity (HyperLogLog++ sketch).

    The sketch is merged map-side, so a month or an employee holding a large
    share of rows costs no shuffle of raw ids.
    """
    return (activities.select(F.trunc(F.col("start_date").cast("date"), "month").alias("month"), "id_employee")
            .groupBy("month").agg(F.approx_count_distinct("id_employee", rsd).alias("n_employees")))


def feed_rejection_report(gate: DataFrame) -> DataFrame:
    """Replies per fetch day and outcome (the rejection reason, or ``accepted``)."""
    return (gate.select(F.col("fetched_at").cast("date").alias("fetch_date"),
                        F.coalesce(F.col("reason"), F.lit("accepted")).alias("outcome"))
            .groupBy("fetch_date", "outcome").agg(F.count(F.lit(1)).alias("n_replies")))


def duplicate_activity_audit(activities: DataFrame) -> DataFrame:
    """Groups of activities sharing employee and start time, with whether they agree in every column but id."""
    others = F.struct("id_sport", "distance", "end_date", "comment")
    g = (activities.where(F.col("id_employee").isNotNull())
         .groupBy("id_employee", "start_date").agg(
             F.count(F.lit(1)).alias("n_rows"), F.min("id").alias("min_id"), F.max("id").alias("max_id"),
             F.min(others).alias("_lo"), F.max(others).alias("_hi")))
    return g.where(F.col("n_rows") > 1).select(
        "id_employee", "start_date", "n_rows", "min_id", "max_id", F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical"))


def change_log_daily_stats(changes: DataFrame) -> DataFrame:
    """Messages per arrival day and kind (tombstone, invalid, no_payload or op)."""
    return (cdc.message_kind(changes).select(F.col("arrived_at").cast("date").alias("arrival_date"), "kind")
            .groupBy("arrival_date", "kind").agg(F.count(F.lit(1)).alias("n_messages")))


def late_declarations(decoded: DataFrame, late_after_us: int = 7 * 24 * 3600 * 1000000) -> DataFrame:
    """Per UTC month of capture, inserts and those declared more than a week after they started.

    Redelivered inserts of one id count once: the copy with the smallest ``ts_ms``.
    """
    ins = decoded.where((F.col("op") == "c") & F.col("after.id").isNotNull())
    first = ins.groupBy(F.col("after.id").alias("id")).agg(
        F.min_by(F.struct("ts_ms", F.col("after.start_date").alias("start_us")), F.col("ts_ms")).alias("_f"))
    captured_us = F.col("_f.ts_ms") * F.lit(1000)
    month = F.trunc(micros_to_wall_clock(captured_us).cast("date"), "month")
    late = F.col("_f.start_us") < captured_us - F.lit(late_after_us)
    return (first.select(month.alias("month"), late.alias("_late"))
            .groupBy("month").agg(F.count(F.lit(1)).alias("n_inserts"), F.count_if(F.col("_late")).alias("n_late")))
