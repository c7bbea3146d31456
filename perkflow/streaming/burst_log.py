"""Log of benefits refreshes: one per burst of change messages, with what each refresh found.

Each micro-batch appends its lake rows and a summary of its arrivals per minute.
When the stream has caught up, the bursts are read off all summaries, so neither
the size nor the order of micro-batches changes the log, and a replayed batch
replaces its own summary.

A refresh differs from the one before it only in its time. The refreshes of all
bursts are therefore answered by one pass over the activities: an employee earns
extra days as long as the latest start but N - 1 lies in the trailing year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from perkflow.config import BenefitsPolicy
from perkflow.functions.timefmt import micros_to_wall_clock, wall_clock_to_micros
from perkflow.operators import bursts as BU
from perkflow.operators import cdc
from perkflow.sources import lake
from perkflow.streaming.lake_stream import lake_rows
from perkflow.streaming.sinks import run_available, writer_name

SECOND = 1000000
DAY_SECONDS = 86400


def append_batch(sports: DataFrame, root: str, writer: str, quiet_seconds: int = 60):
    """A ``foreachBatch`` function appending the lake rows of a batch, then the summary of its arrivals."""
    def write(batch: DataFrame, batch_id: int) -> None:
        lake.append_batch(lake_rows(batch, sports), f"{root}/activities", batch_id, writer=writer)
        messages = cdc.cdc_decode(batch).withColumn("n_lake_rows", F.col("after").isNotNull().cast("long"))
        arrivals = BU.arrival_buckets(messages, quiet_seconds=quiet_seconds, sums=["n_lake_rows"])
        lake.append_batch(arrivals.withColumn("topic", F.lit("activities")), f"{root}/arrivals", batch_id, writer=writer)
    return write


def numbered_bursts(arrivals: DataFrame, quiet_seconds: int = 60) -> DataFrame:
    """``refresh_no, burst_start, burst_end, n_messages`` and the lake rows present at each burst's end."""
    merged = arrivals.groupBy("bucket").agg(F.min("first_us").alias("first_us"), F.max("last_us").alias("last_us"),
                                            F.sum("n").alias("n"), F.sum("n_lake_rows").alias("n_lake_rows"))
    found = BU.bursts_from_buckets(merged, quiet_seconds, sums=["n_lake_rows"])
    in_time = Window.orderBy("burst_start_us")
    return found.select(
        F.row_number().over(in_time).cast("long").alias("refresh_no"),
        micros_to_wall_clock(F.col("burst_start_us")).alias("burst_start"),
        micros_to_wall_clock(F.col("last_us") + F.lit(quiet_seconds * SECOND)).alias("burst_end"), "n_messages",
        F.sum("n_lake_rows").over(in_time.rowsBetween(Window.unboundedPreceding, 0)).alias("n_lake_rows"))


def entitled_employees(moments: DataFrame, employees: DataFrame, activities: DataFrame,
                       policy: BenefitsPolicy = BenefitsPolicy()) -> DataFrame:
    """``refresh_no, n_extra_days``: employees earning extra days at each ``burst_end`` of ``moments``.

    Counting goes day by day: within a day over its seconds, and over the totals of later days.
    """
    latest = Window.partitionBy("id_employee").orderBy(F.col("start_date").desc())
    deciding = (activities.select("id_employee", "start_date").withColumn("_k", F.row_number().over(latest))
                .where(F.col("_k") == policy.min_activities)
                .join(employees.select("id_employee"), "id_employee", "left_semi"))
    second = F.floor(wall_clock_to_micros(F.col("start_date")) / SECOND)
    starts = deciding.groupBy(second.alias("second")).agg(F.count(F.lit(1)).alias("n"))
    whole = micros_to_wall_clock(F.floor(wall_clock_to_micros(F.col("burst_end")) / SECOND) * SECOND)
    since = F.floor(wall_clock_to_micros(whole - F.expr("INTERVAL 1 YEAR")) / SECOND)
    asked = moments.select(since.alias("second"), F.lit(0).cast("long").alias("n"), "refresh_no")
    points = (starts.withColumn("refresh_no", F.lit(None).cast("long")).unionByName(asked)
              .withColumn("day", F.floor(F.col("second") / DAY_SECONDS)))
    later_days = Window.orderBy(F.col("day").desc()).rowsBetween(Window.unboundedPreceding, -1)
    days = points.groupBy("day").agg(F.sum("n").alias("_n")).select(
        "day", F.coalesce(F.sum("_n").over(later_days), F.lit(0)).alias("later"))
    same_day = Window.partitionBy("day").orderBy(F.col("second").desc()).rangeBetween(Window.unboundedPreceding, 0)
    return (points.withColumn("today", F.sum("n").over(same_day)).where(F.col("refresh_no").isNotNull())
            .join(days, "day").select("refresh_no", (F.col("today") + F.col("later")).alias("n_extra_days")))


def burst_refresh_log(changes_stream: DataFrame, sports: DataFrame, employees: DataFrame, activities: DataFrame,
                      root: str, checkpoint: str, policy: BenefitsPolicy = BenefitsPolicy(),
                      quiet_seconds: int = 60) -> DataFrame:
    """Run the lake stream until it has caught up, then write the log as a table under ``root`` and return it."""
    spark = changes_stream.sparkSession
    run_available(changes_stream, append_batch(sports, root, writer_name(checkpoint), quiet_seconds), checkpoint)
    log = f"{root}/refresh_log"
    bursts = f"{root}/bursts"
    lake.overwrite(numbered_bursts(lake.read(spark, f"{root}/arrivals"), quiet_seconds), bursts)
    found = lake.read(spark, bursts)
    lake.overwrite(found.join(entitled_employees(found, employees, activities, policy), "refresh_no"), log)
    return lake.read(spark, log)
