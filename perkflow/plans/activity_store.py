"""A lasting store of activities that every backfill and ingest run builds on.

The store reads the table it started from where it lies and keeps what each run
appended in a folder of its own, numbered 1, 2, ... A run counts once its folder
is complete; one that was cut off leaves nothing behind, and its number is used again.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from perkflow import schemas
from perkflow.config import SeedPolicy
from perkflow.functions.calendar import date_literal
from perkflow.plans.backfill import backfill_history
from perkflow.plans.ingest import ACTIVITY_COLUMNS, ingest_activities
from perkflow.sources import lake

_APPENDED = T.StructType([*schemas.ACTIVITIES.fields, T.StructField(lake.BATCH_COLUMN, T.IntegerType())])


@dataclass(frozen=True)
class ActivityStore:
    """``base`` holds the activities the store starts with; ``path`` is the folder of later runs."""

    base: DataFrame
    path: str

    def appended(self) -> DataFrame:
        """``run`` and the columns of every row that a run appended."""
        spark, folder = self.base.sparkSession, f"{self.path}/activities"
        if lake.last_batch(spark, folder) == 0:
            rows = spark.createDataFrame([], _APPENDED)
        else:
            rows = spark.read.schema(_APPENDED).parquet(folder)
        return rows.select(F.col(lake.BATCH_COLUMN).alias("run"), *ACTIVITY_COLUMNS)

    def rows(self) -> DataFrame:
        """All stored activities."""
        return self.base.select(*ACTIVITY_COLUMNS).unionByName(self.appended().drop("run"))

    def append(self, rows: DataFrame, rejected: DataFrame | None = None) -> int:
        """Append the rows of one run, its rejected replies first; returns the number of the run."""
        run = lake.last_batch(rows.sparkSession, f"{self.path}/activities") + 1
        if rejected is not None:
            lake.append_batch(rejected, f"{self.path}/rejected_replies", run)
        lake.append_batch(rows.select(*ACTIVITY_COLUMNS), f"{self.path}/activities", run)
        return run


def backfill(store: ActivityStore, employees: DataFrame, policy: SeedPolicy = SeedPolicy()) -> int:
    """Append the recurring sessions that the store lacks."""
    return store.append(backfill_history(employees, store.rows(), policy))


def ingest(store: ActivityStore, feed: DataFrame, employees: DataFrame, sports: DataFrame) -> int:
    """Append the activities of ``feed`` that the store lacks and quarantine the rejected replies."""
    result = ingest_activities(feed, store.rows(), employees, sports)
    try:
        return store.append(result.rows, result.rejected)
    finally:
        result.release()


def nightly_runs(store: ActivityStore, feed: DataFrame, employees: DataFrame, sports: DataFrame,
                 policy: SeedPolicy = SeedPolicy()) -> None:
    """The backfill, one ingest per day on which replies were fetched, and a closing ingest of all replies.

    The closing run picks up what a failed night left out; after complete nights it appends nothing.
    """
    backfill(store, employees, policy)
    nights = feed.select(F.col("fetched_at").cast("date").alias("night")).distinct().orderBy("night").collect()
    for night in (row["night"] for row in nights):
        start, end = (date_literal(day).cast("timestamp_ntz") for day in (night, night + timedelta(days=1)))
        ingest(store, feed.where((F.col("fetched_at") >= start) & (F.col("fetched_at") < end)), employees, sports)
    ingest(store, feed, employees, sports)
