"""Relational store access through Spark's JDBC source.

Reads are split into key ranges read in parallel; the bounds only shape the
ranges (rows outside them land in the first and last range), so every row is
read once. Appends match columns by name.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def jdbc_scan(spark: SparkSession, url: str, table: str, key: str = "id", num_partitions: int = 8,
              properties: dict | None = None, wait_seconds: float = 60.0, retry_every: float = 1.0) -> DataFrame:
    """Read a whole table in ``num_partitions`` key ranges, waiting a bounded time for it to exist.

    The key bounds are read first with one small query; a missing table is
    retried every ``retry_every`` seconds up to ``wait_seconds``, then the
    error is raised.
    """
    props = dict(properties or {})
    deadline = time.monotonic() + wait_seconds
    while True:
        try:
            bounds = (spark.read.format("jdbc").options(url=url, **props)
                      .option("query", f"SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}").load().first())
            break
        except Exception:
            if time.monotonic() >= deadline:
                raise
            time.sleep(retry_every)
    lo, hi = bounds[0], bounds[1]
    reader = spark.read.format("jdbc").options(url=url, dbtable=table, **props)
    if lo is None or hi is None or lo == hi:
        return reader.load()
    return (reader.option("partitionColumn", key).option("lowerBound", str(lo)).option("upperBound", str(hi))
            .option("numPartitions", str(num_partitions)).load())


def jdbc_query_scan(spark: SparkSession, url: str, sql: str, properties: dict | None = None) -> DataFrame:
    """Rows of a query run inside the store (join and filter pushed to the database)."""
    return spark.read.format("jdbc").options(url=url, **dict(properties or {})).option("query", sql).load()


EMPLOYEES_WITH_COMMUTE_SQL = (
    "SELECT e.id_employee, e.last_name, e.first_name, e.income, e.id_movement_means, e.address, "
    "m.name AS movement_means FROM employees e JOIN movement_means m ON e.id_movement_means = m.id"
)


def jdbc_append(rows: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Append ``rows`` to ``table``, each value going to the column of the same name.

    The target's column order is read first and the rows are selected in that
    order, since the JDBC writer inserts by position. Each partition commits in
    one transaction.
    """
    spark = rows.sparkSession
    props = dict(properties or {})
    try:
        target = spark.read.format("jdbc").options(url=url, dbtable=table, **props).load().columns
    except AnalysisException:
        target = rows.columns
    lookup = {c.lower(): c for c in rows.columns}
    if unknown := sorted(set(lookup) - {c.lower() for c in target}):
        raise ValueError(f"{table} has no columns {', '.join(unknown)}")
    ordered = rows.select(*[F.col(lookup[c.lower()]).alias(c) for c in target if c.lower() in lookup])
    ordered.write.format("jdbc").options(url=url, dbtable=table, **props).mode("append").save()
