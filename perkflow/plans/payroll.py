"""What was known about activities at past payroll dates, and what it did to extra leave days.

A change message says something new only if no later change of its activity has
arrived before it. Such a message takes back the row that stood until then and
puts the new one in its place, so an employee's count at any moment is a sum of
steps of one up or down. Messages delivered again take back and put the same row.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from perkflow.config import BenefitsPolicy
from perkflow.functions.timefmt import micros_to_wall_clock
from perkflow.operators.cdc import OPS


def count_steps(decoded: DataFrame) -> DataFrame:
    """``arrived_at, id_employee, start_date, step``: rows that came (1) and went (-1) as messages arrived."""
    alive = (F.col("op") != "d") & F.col("after").isNotNull()
    state = F.struct("ts_ms", "msg_partition", "msg_offset", alive.alias("alive"),
                     F.col("after.id_employee").alias("id_employee"), F.col("after.start_date").alias("start_us"))
    events = decoded.where(F.col("op").isin(*OPS)).select(
        F.coalesce("after.id", "before.id").alias("id"), "arrived_at", "msg_partition", "msg_offset", state.alias("state")).where("id is not null")
    arrival = Window.partitionBy("id").orderBy("arrived_at", "msg_partition", "msg_offset")
    earlier = F.max("state").over(arrival.rowsBetween(Window.unboundedPreceding, -1))
    steps = F.array(F.struct("state", F.lit(1).alias("step")), F.struct(F.col("earlier").alias("state"), F.lit(-1).alias("step")))
    return (events.withColumn("earlier", earlier).where("earlier is null or state > earlier")
            .select("arrived_at", F.explode(steps).alias("_s")).where("_s.state.alive")
            .select("arrived_at", F.col("_s.state.id_employee").alias("id_employee"),
                    micros_to_wall_clock(F.col("_s.state.start_us")).alias("start_date"), F.col("_s.step").alias("step")))


def payroll_corrections(employees: DataFrame, decoded: DataFrame, dates: list[date],
                        policy: BenefitsPolicy = BenefitsPolicy()) -> DataFrame:
    """Employees whose entitlement at a payroll date looks different now that all messages have arrived.

    A step counts at the few payroll dates within a year of its start, so it is summed once for each of them.
    """
    asked = F.array(*[F.lit(d.isoformat()).cast("date") for d in dates])

    def counts_at(day):
        moment = day.cast("timestamp_ntz")
        return (F.col("start_date") < moment) & (F.col("start_date") >= moment - F.expr("INTERVAL 1 YEAR"))

    steps = count_steps(decoded).select("*", F.explode(F.filter(asked, counts_at)).alias("payroll_date"))
    in_time = F.col("arrived_at") < F.col("payroll_date").cast("timestamp_ntz")
    counts = steps.groupBy("id_employee", "payroll_date").agg(
        F.coalesce(F.sum(F.when(in_time, F.col("step"))), F.lit(0)).cast("long").alias("n_known"), F.sum("step").alias("n_final"))
    known, final = F.col("n_known") >= policy.min_activities, F.col("n_final") >= policy.min_activities
    return (counts.where(known != final).join(employees.select("id_employee"), "id_employee", "left_semi")
            .select("id_employee", "payroll_date", "n_known", "n_final",
                    F.when(final, policy.extra_days).otherwise(-policy.extra_days).alias("days_owed")))
