"""Tables of whole-number vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def of_one_length(rows: DataFrame, vector_col: str = "vector") -> DataFrame:
    """Rows with a complete vector of the length that most have (the longest of several)."""
    complete = rows.withColumn(vector_col, F.col(vector_col).cast("array<long>")).where(
        F.col(vector_col).isNotNull() & F.forall(vector_col, lambda entry: entry.isNotNull()))
    usual = complete.groupBy(F.size(vector_col).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return complete.where(F.size(vector_col) == (usual["size"] if usual else 0))
