"""Change stream to lake: decode, keep after images, add the sport name, append per micro-batch.

Every step is stateless per message, so the lake holds the same rows however
the stream is cut into micro-batches; late messages are appended like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkflow.operators import cdc
from perkflow.sources import lake
from perkflow.sources import lake
from perkflow.streaming.sinks import idempotent_append, run_available, writer_name

LAKE_COLUMNS = ["id", "id_employee", "name", "distance", "start_date", "end_date", "comment"]


def lake_rows(changes: DataFrame, sports: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Lake activities rows of a batch or stream of change messages.

    With ``keep_empty`` messages without an after image give all-null rows, as
    a plain after-image flattening would; by default they are skipped.
    """
    decoded = cdc.cdc_decode(changes)
    if not keep_empty:
        decoded = cdc.cdc_live_rows(decoded)
    images = cdc.cdc_after_image(decoded)
    labels = sports.select(F.col("id").alias("_s"), "name")
    return images.join(labels, images["id_sport"] == labels["_s"], "left").select(*LAKE_COLUMNS)


def activities_to_lake(changes_stream: DataFrame, sports: DataFrame, lake_path: str, checkpoint: str,
                       timeout_seconds: float | None = None) -> None:
    """Append every available change message to the lake; a restart resumes from the checkpoint."""
    run_available(lake_rows(changes_stream, sports), idempotent_append(lake_path, writer=writer_name(checkpoint)), checkpoint, timeout_seconds)


def named_append(sports_path: str, lake_path: str, writer: str):
    """A ``foreachBatch`` function that names the sports of each batch by the stored table as it is then.

    Sports that are added while the stream runs are known from the next batch on; rows written before keep what they have.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = lake_rows(batch, lake.read(batch.sparkSession, sports_path))
        lake.append_batch(rows, lake_path, batch_id, writer=writer)
    return write


def checkpointed_append(stream: DataFrame, path: str, checkpoint: str, timeout_seconds: float | None = None) -> None:
    """Append a stream unchanged to ``path`` in micro-batches, once per batch id."""
    run_available(stream, idempotent_append(path, writer=writer_name(checkpoint)), checkpoint, timeout_seconds)
