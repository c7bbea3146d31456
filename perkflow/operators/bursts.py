"""Bursts of arrivals separated by quiet periods, without a global sort of the messages.

A message joins the current burst when it arrives at most ``quiet`` after the
previous one. Messages are first counted per ``quiet``-wide time bucket (a
partial aggregate): two arrivals in one bucket are less than ``quiet`` apart,
so a burst can only break between buckets. The ordered pass then runs over
the bucket table, whose size is bounded by the time span covered, not by the
number of messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from perkflow.functions.timefmt import micros_to_wall_clock, wall_clock_to_micros


def arrival_buckets(arrivals: DataFrame, ts_col: str = "arrived_at", quiet_seconds: int = 60,
                    sums: list[str] = ()) -> DataFrame:
    """``bucket, first_us, last_us, n`` and the ``sums`` columns per quiet-wide bucket of arrival time."""
    width = quiet_seconds * 1000000
    us = wall_clock_to_micros(F.col(ts_col))
    return (arrivals.select(us.alias("_us"), *sums).where(F.col("_us").isNotNull())
            .groupBy(F.floor(F.col("_us") / F.lit(width)).alias("bucket"))
            .agg(F.min("_us").alias("first_us"), F.max("_us").alias("last_us"), F.count(F.lit(1)).alias("n"),
                 *[F.sum(c).alias(c) for c in sums]))


def bursts_from_buckets(buckets: DataFrame, quiet_seconds: int = 60, sums: list[str] = ()) -> DataFrame:
    """``burst_start_us, last_us, n_messages`` and the ``sums`` columns from bucket aggregates."""
    quiet = quiet_seconds * 1000000
    w = Window.orderBy("bucket")
    starts = buckets.withColumn("_new", (F.lag("last_us").over(w).isNull()
                                         | ((F.col("first_us") - F.lag("last_us").over(w)) > F.lit(quiet))).cast("int"))
    numbered = starts.withColumn("_burst", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("_burst").agg(F.min("first_us").alias("burst_start_us"), F.max("last_us").alias("last_us"),
                                          F.sum("n").alias("n_messages"), *[F.sum(c).alias(c) for c in sums])


def quiet_period_bursts(arrivals: DataFrame, ts_col: str = "arrived_at", quiet_seconds: int = 60) -> DataFrame:
    """One row per burst: ``burst_start``, ``burst_end`` (last arrival plus the quiet period), ``n_messages``."""
    b = bursts_from_buckets(arrival_buckets(arrivals, ts_col, quiet_seconds), quiet_seconds)
    return b.select(micros_to_wall_clock(F.col("burst_start_us")).alias("burst_start"),
                    micros_to_wall_clock(F.col("last_us") + F.lit(quiet_seconds * 1000000)).alias("burst_end"),
                    F.col("n_messages").cast("bigint").alias("n_messages"))
