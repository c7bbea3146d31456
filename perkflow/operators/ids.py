"""Order-dependent numbering without a global window.

Rows are range-partitioned and sorted on the order key, numbered within each
partition, and shifted by the row counts of the partitions before them. Only
the per-partition counts (one row per partition) are combined, so the work
stays distributed however many rows there are. The sorted rows are
checkpointed to the shared folder first, so numbering and counting see the
same partitions even when a task is recomputed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from perkflow.session import ensure_checkpoint_dir

_LOCAL_BITS = 33


def ordered_positions(rows: DataFrame, order_by: list, name: str = "position", start=0,
                      checkpoint: bool = True) -> DataFrame:
    """Add ``name`` = ``start`` + 1-based rank of each row in the total order ``order_by``.

    ``order_by`` must not tie, so the numbering is the same however the work is
    split. ``start`` may be a number or a one-value column expression.
    """
    spark = rows.sparkSession
    tagged = rows.orderBy(*order_by).withColumn("_mid", F.monotonically_increasing_id())
    if checkpoint:
        ensure_checkpoint_dir(spark)
        tagged = tagged.checkpoint(eager=True)
    tagged = tagged.withColumn("_pid", F.shiftright(F.col("_mid"), _LOCAL_BITS))
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    start_col = start if not isinstance(start, (int, float)) else F.lit(start)
    return (tagged.join(F.broadcast(offsets), "_pid", "inner")
            .withColumn(name, (start_col + F.col("_off") + local + 1).cast("bigint"))
            .drop("_pid", "_mid", "_off"))


def max_id(table: DataFrame, column: str = "id") -> int:
    """Largest stored id, 0 for an empty table (one number to the driver)."""
    return table.agg(F.max(column)).first()[0] or 0


def assign_serial_ids(rows: DataFrame, stored: DataFrame, order_by: list, column: str = "id") -> DataFrame:
    """Serial ids continuing after the largest stored id, in the order ``order_by``, without gaps."""
    return ordered_positions(rows, order_by, column, start=max_id(stored, column))
