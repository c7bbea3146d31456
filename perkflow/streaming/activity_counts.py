"""Activity counts per employee, kept up to date from change messages alone.

The stream keeps in its state, for each activity, what its latest change counted: an employee and a
start day. A newer change takes that back and counts its own row instead; an older one, or
one that is delivered again, changes nothing. So messages may come late, repeated or in any
order, and a refresh reads neither the stored activities nor earlier messages again.

Each micro-batch appends its sums per employee and start day. Every ``total_every``
batches the sums so far are written as one table, which keeps reads short.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from perkflow.functions.timefmt import micros_to_wall_clock
from perkflow.operators import cdc
from perkflow.sources import lake
from perkflow.streaming.sinks import run_available

SUMS = "id_employee long, start_day date, n long"
# The latest change of an activity: its place in the order of changes, whether it counts, and for whom and when.
LATEST = ["id", "ts_ms", "msg_partition", "msg_offset", "counts", "id_employee", "day"]
# Neighbouring ids share one entry of state, so that a backlog is settled in arrays and not id by id.
IDS_PER_STATE = 256


def _settle(key: tuple, changes: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """What the new changes of a range of activities take back and add."""
    known = np.frombuffer(state.get[0] if state.exists else b"", np.int64).reshape(-1, len(LATEST))
    rows = np.concatenate([known, *(frame[LATEST].to_numpy(np.int64) for frame in changes)])
    rows = rows[np.lexsort(rows[:, 3::-1].T)]
    latest = rows[np.append(rows[1:, 0] != rows[:-1, 0], True)]
    state.update((latest.tobytes(),))
    steps = pd.concat(pd.DataFrame(of[of[:, 4] == 1, 5:], columns=LATEST[5:]).assign(n=n) for of, n in ((known, -1), (latest, 1)))
    sums = steps.groupby(LATEST[5:], as_index=False)["n"].sum()
    yield sums[sums["n"] != 0]


def count_steps(changes_stream: DataFrame) -> DataFrame:
    """A stream of ``id_employee, day, n``: how many activities came or went (negative), by start day since 1970."""
    after, last = F.col("after"), F.lit(-(2 ** 62))  # a change without a time is older than all others
    day = F.unix_date(micros_to_wall_clock(after["start_date"]).cast("date"))
    counts = (F.col("op") != "d") & after["id_employee"].isNotNull() & day.isNotNull()
    changes = (cdc.cdc_decode(changes_stream).where(F.col("op").isin(*cdc.OPS))
               .select(F.coalesce("after.id", "before.id").alias("id"), F.coalesce("ts_ms", last).alias("ts_ms"),
                       F.col("msg_partition").cast("long"), F.col("msg_offset").cast("long"),
                       F.coalesce(counts, F.lit(False)).cast("long").alias("counts"),
                       F.coalesce(after["id_employee"], F.lit(0)).cast("long").alias("id_employee"),
                       F.coalesce(day, F.lit(0)).cast("long").alias("day"))
               .where("id is not null"))
    return changes.withColumn("ids", F.floor(F.col("id") / IDS_PER_STATE)).groupBy("ids").applyInPandasWithState(
        _settle, "id_employee long, day long, n long", "latest binary", "append", GroupStateTimeout.NoTimeout)


def _summed(sums: DataFrame) -> DataFrame:
    return sums.groupBy("id_employee", "start_day").agg(F.sum("n").alias("n")).where("n <> 0")


def _sums(spark: SparkSession, path: str, before_batch: int | None = None) -> DataFrame:
    """The last total and the batches after it; only those ahead of ``before_batch`` if one is given."""
    totals, batches = (lake.batches(spark, f"{path}/{kind}", before_batch) for kind in ("totals", "batches"))
    last = totals[-1] if totals else -1
    folders = [f"{path}/totals/{lake.BATCH_COLUMN}={last}"] if totals else []
    folders += [f"{path}/batches/{lake.BATCH_COLUMN}={n}" for n in batches if n > last]
    return spark.read.schema(SUMS).parquet(*folders) if folders else spark.createDataFrame([], SUMS)


def count_batch(path: str, total_every: int = 50):
    """A ``foreachBatch`` function that adds a batch of steps to the counts under ``path``.

    A batch that runs again replaces its own sums and total, so it counts once.
    """
    def add(steps: DataFrame, batch_id: int) -> None:
        by_day = steps.select("id_employee", F.date_from_unix_date(F.col("day").cast("int")).alias("start_day"), "n")
        lake.append_batch(_summed(by_day), f"{path}/batches", batch_id)
        if (batch_id + 1) % total_every == 0:
            spark = steps.sparkSession
            batch = spark.read.schema(SUMS).parquet(f"{path}/batches/{lake.BATCH_COLUMN}={batch_id}")
            lake.append_batch(_summed(_sums(spark, path, batch_id).unionByName(batch)), f"{path}/totals", batch_id)
    return add


def follow_activity_counts(changes_stream: DataFrame, path: str, checkpoint: str, total_every: int = 50,
                           timeout_seconds: float | None = None) -> None:
    """Add all messages that are new since the last call to the counts under ``path``."""
    run_available(count_steps(changes_stream), count_batch(path, total_every), checkpoint, timeout_seconds)


def trailing_year_counts(employees: DataFrame, path: str, as_of: date) -> DataFrame:
    """``id_employee, n_activities`` of every employee: activities since a year before ``as_of``, later ones included."""
    counts = (_sums(employees.sparkSession, path).where(F.col("start_day") >= F.add_months(F.lit(as_of), -12))
              .groupBy("id_employee").agg(F.sum("n").alias("n")))
    return (employees.select("id_employee").join(counts, "id_employee", "left")
            .select("id_employee", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_activities")))
