"""First-run entry point: create the store, load HR dimensions and employees, seed history.

Tables that already hold rows are not loaded again and seeding skips stored
sessions, so running it twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perkflow import schemas
from perkflow.plans.backfill import backfill_history
from perkflow.plans.normalize import normalize_hr
from perkflow.sources import lake

DIMENSION_TABLES = ("business_units", "movement_means", "contract_types", "sports")


def _is_empty(spark: SparkSession, root: str, name: str) -> bool:
    return lake.read_table(spark, root, name, schemas.STORE_TABLES[name]).isEmpty()


def bootstrap_store(hr: DataFrame, sport_sheet: DataFrame, root: str) -> DataFrame:
    """Run the first load into the store at ``root``; returns ``table_name, row_count`` afterwards."""
    spark = hr.sparkSession
    lake.create_tables(spark, root, schemas.STORE_TABLES)
    norm = normalize_hr(hr, sport_sheet)
    for name in DIMENSION_TABLES:
        if _is_empty(spark, root, name):
            norm.dimension_table(name).write.mode("append").parquet(f"{root}/{name}")
    if _is_empty(spark, root, "employees"):
        norm.employees_table().write.mode("append").parquet(f"{root}/employees")
        norm.quarantine.write.mode("overwrite").parquet(f"{root}/_quarantine/employees")
    stored = lake.read_table(spark, root, "activities", schemas.ACTIVITIES)
    employees = lake.read_table(spark, root, "employees", schemas.EMPLOYEES)
    with_rows = employees.join(norm.employees.select("id_employee", "row_no"), "id_employee", "inner")
    seeded = backfill_history(with_rows, stored)
    if not seeded.isEmpty():
        seeded.write.mode("append").parquet(f"{root}/activities")
    return store_counts(spark, root)


def store_counts(spark: SparkSession, root: str) -> DataFrame:
    parts = [lake.read_table(spark, root, name, schema).select(F.lit(name).alias("table_name"),
                                                                F.lit(1).alias("_one"))
             for name, schema in schemas.STORE_TABLES.items()]
    names = spark.createDataFrame([(n,) for n in schemas.STORE_TABLES], "table_name string")
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    counts = rows.groupBy("table_name").agg(F.count("_one").alias("row_count"))
    return names.join(counts, "table_name", "left").select(
        "table_name", F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"))
