"""Reports on who is entitled to benefits, and why that changes."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from perkflow.config import BenefitsPolicy
from perkflow.functions import rules


def overlapping_activities(activities: DataFrame) -> DataFrame:
    """Groups of activities that one employee claims to have done at the same time.

    An activity opens a new group when it starts no earlier than all activities
    before it have ended.
    """
    rows = activities.where("id_employee IS NOT NULL AND end_date > start_date").select(
        "id_employee", "id_sport", "start_date", "end_date")
    order = Window.partitionBy("id_employee").orderBy("start_date", "end_date", "id_sport")
    ended = F.max("end_date").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = (ended.isNull() | (F.col("start_date") >= ended)).cast("int")
    group = F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (rows.withColumn("opens", opens).withColumn("group", group).groupBy("id_employee", "group")
            .agg(F.min("start_date").alias("group_start"), F.max("end_date").alias("group_end"),
                 F.count(F.lit(1)).alias("n_activities"), F.size(F.collect_set("id_sport")).cast("bigint").alias("n_sports"))
            .where("n_activities > 1").drop("group"))


def extra_days_changes(employees: DataFrame, activities: DataFrame, first: date, last: date, min_activities: int = 15) -> DataFrame:
    """Employees who gained or lost their extra leave days at the first of a month, from ``first`` to ``last``.

    A month's activities count at the twelve month beginnings after it. Each
    such count is set against the next month as the one before, so gains and
    losses come from sums alone.
    """
    monthly = (activities.where(F.col("start_date") >= F.add_months(F.lit(first), -13)).where(F.col("start_date") < F.lit(last))
               .groupBy("id_employee", F.trunc("start_date", "month").alias("done")).agg(F.count(F.lit(1)).alias("n")))
    counted = monthly.select("id_employee", "n", F.explode(F.transform(
        F.sequence(F.lit(1), F.lit(12)), lambda k: F.add_months("done", k))).alias("month"))
    both = counted.select("id_employee", F.explode(F.array(
        F.struct("month", F.col("n").alias("now"), F.lit(0).cast("bigint").alias("before")),
        F.struct(F.add_months("month", 1).alias("month"), F.lit(0).cast("bigint").alias("now"), F.col("n").alias("before")))).alias("c"))
    totals = (both.select("id_employee", "c.*").where(F.col("month").between(F.lit(first), F.lit(last)))
              .groupBy("id_employee", "month").agg(F.sum("now").alias("n_activities"), F.sum("before").alias("before")))
    entitled, was = F.col("n_activities") >= min_activities, F.col("before") >= min_activities
    return (totals.where(entitled != was).join(employees.select("id_employee"), "id_employee", "left_semi")
            .select("id_employee", "month", F.when(entitled, "gained").otherwise("lost").alias("change"), "n_activities"))


def policy_what_if(inputs: DataFrame, policy: BenefitsPolicy = BenefitsPolicy(), income_percents=(3, 5, 10),
                   walk_limits=(10, 15, 20), other_limits=(15, 25, 35), minimums=(10, 15, 25, 50)) -> DataFrame:
    """Cost and reach of the benefits under every combination of the settings.

    ``inputs`` has a row per employee (see ``benefits.benefit_inputs``). All
    totals come from one pass, which gives one row; that row is laid out as one
    row per combination.
    """
    mode, km = F.col("id_movement_means"), F.col("home_office_distance_km")
    bonus = {p: rules.commute_bonus(F.col("income"), mode, replace(policy, income_percent=p)) for p in income_percents}
    flagged = {(w, o): rules.commute_anomaly(mode, km, replace(policy, max_walk_km=w, max_other_km=o))
               for w, o in product(walk_limits, other_limits)}
    totals = [F.coalesce(F.sum(b), F.lit(0.0)).alias(f"bonus_{p}") for p, b in bonus.items()]
    totals += [F.count_if(f).alias(f"flagged_{w}_{o}") for (w, o), f in flagged.items()]
    totals += [F.coalesce(F.sum(F.when(f, b)), F.lit(0.0)).alias(f"flagged_bonus_{p}_{w}_{o}")
               for (w, o), f in flagged.items() for p, b in bonus.items()]
    totals += [F.count_if(rules.extra_days(F.col("n_activities"), replace(policy, min_activities=m)) > 0).alias(f"extra_{m}")
               for m in minimums]
    rows = [F.struct(F.lit(p).alias("income_percent"), F.lit(w).alias("max_walk_km"), F.lit(o).alias("max_other_km"),
                     F.lit(m).alias("min_activities"), F.col(f"bonus_{p}").alias("total_bonus"),
                     F.col(f"flagged_bonus_{p}_{w}_{o}").alias("flagged_bonus"), F.col(f"flagged_{w}_{o}").alias("n_anomalies"),
                     F.col(f"extra_{m}").alias("n_extra_days"))
            for p, w, o, m in product(income_percents, walk_limits, other_limits, minimums)]
    return inputs.agg(*totals).select(F.explode(F.array(*rows)).alias("r")).select("r.*")
