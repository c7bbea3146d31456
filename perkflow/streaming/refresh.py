"""Lake stream that refreshes the benefits once change messages have been quiet for a while.

Two streams work one behind the other. The first appends the rows of each
micro-batch to the lake and then a summary of its arrivals per minute. The second
reads these summaries, so it never sees a message whose rows are not in the lake
yet, and joins them into session windows. The watermark is its timer: a burst ends
when an arrival, or the clock, is more than the quiet period past its last message.
The burst that is still open lies in the state of the stream and survives a restart.

Every ended burst starts one refresh, one at a time and in order, and is logged.
A refresh that was cut off runs again, and its burst is logged once.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perkflow.functions.calendar import ntz_literal
from perkflow.functions.timefmt import micros_to_wall_clock, wall_clock_to_micros
from perkflow.sources import lake
from perkflow.streaming.burst_log import append_batch
from perkflow.streaming.sinks import run_available, writer_name

ARRIVALS = "topic string, first_us long, last_us long, n long"
REFRESHES = "burst_start timestamp_ntz, burst_end timestamp_ntz, n_messages long"


def ended_bursts(arrivals: DataFrame, quiet_seconds: int = 60) -> DataFrame:
    """A stream of ``topic, first_us, last_us, n_messages`` per burst, each once it has ended.

    A summary without messages only tells the time: its window is empty and belongs to no burst.
    """
    length = F.when(F.col("n") > 0, F.col("last_us") - F.col("first_us") + quiet_seconds * 1_000_000).otherwise(0)
    window = F.session_window("at", F.concat(length.cast("string"), F.lit(" microseconds")))
    return (arrivals.withColumn("at", F.timestamp_micros("first_us")).withWatermark("at", "0 seconds")
            .groupBy("topic", window.alias("burst"))
            .agg(F.min("first_us").alias("first_us"), F.max("last_us").alias("last_us"), F.sum("n").alias("n_messages"))
            .drop("burst"))


def refresh_each(refresh: Callable[[], None], log_path: str, writer: str, quiet_seconds: int = 60):
    """A ``foreachBatch`` function that runs ``refresh`` once for every burst of the batch and logs them."""
    def run(bursts: DataFrame, batch_id: int) -> None:
        ended = bursts.persist()
        try:
            n_ended = ended.count()
            for _ in range(n_ended):
                refresh()
            if n_ended:
                end = F.col("last_us") + quiet_seconds * 1_000_000
                lake.append_batch(ended.select(micros_to_wall_clock(F.col("first_us")).alias("burst_start"),
                                               micros_to_wall_clock(end).alias("burst_end"), "n_messages"),
                                  log_path, batch_id, writer=writer)
        finally:
            ended.unpersist()
    return run


def refreshes(spark: SparkSession, root: str) -> DataFrame:
    """The log: one row for each refresh, with the burst that it followed (none for one after an idle start)."""
    path = f"{root}/refreshes"
    if not lake.exists(spark, path):
        return spark.createDataFrame([], REFRESHES)
    return lake.read(spark, path)


def lake_stream_with_refresh(changes_stream: DataFrame, sports: DataFrame, root: str, checkpoint: str,
                             refresh: Callable[[], None], now: datetime | None = None, quiet_seconds: int = 60) -> None:
    """Append all available messages to ``{root}/activities`` and refresh after each burst that has ended.

    ``now`` is the broker's clock: it ends a burst that no later message has ended, and if
    nothing has ever arrived by then, one refresh runs all the same. Call this at
    intervals to follow a live topic; each call goes on where the last one stopped.
    """
    spark = changes_stream.sparkSession
    arrivals, writer = f"{root}/arrivals", writer_name(checkpoint)
    run_available(changes_stream, append_batch(sports, root, writer, quiet_seconds), f"{checkpoint}/lake")
    if now is not None:
        time = wall_clock_to_micros(ntz_literal(now))
        clock = spark.range(1).select(F.lit("activities").alias("topic"), time.alias("first_us"), time.alias("last_us"),
                                      F.lit(0).cast("long").alias("n"))
        lake.append_batch(clock, arrivals, int(now.timestamp()), writer=f"{writer}-clock")
    if not lake.exists(spark, arrivals):
        return
    summaries = spark.readStream.schema(ARRIVALS).parquet(arrivals)
    run_available(ended_bursts(summaries, quiet_seconds), refresh_each(refresh, f"{root}/refreshes", writer, quiet_seconds),
                  f"{checkpoint}/bursts")
    if now is not None and refreshes(spark, root).isEmpty() and lake.read(spark, arrivals).where("n > 0").isEmpty():
        refresh()
        lake.append_batch(spark.createDataFrame([(None, None, 0)], REFRESHES), f"{root}/refreshes", 0, writer=f"{writer}-start")


def when_changed(spark: SparkSession, inputs: list[str], recompute: Callable[[], None]) -> Callable[[], None]:
    """A refresh that leaves the last result in place while none of its ``inputs`` (files or folders) has changed.

    When a backlog is replayed, thousands of bursts end at once over the same stored tables.
    """
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    paths = [spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path) for path in inputs]
    stores = [path.getFileSystem(conf) for path in paths]
    last: list = [None]

    def refresh() -> None:
        # A folder's time changes with every file that is added to it or taken away.
        found = [store.getFileStatus(path).getModificationTime() for store, path in zip(stores, paths)]
        if found != last[0]:
            recompute()
            last[0] = found
    return refresh
