"""Reading the input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from perkflow import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table of ``tables_dir`` with its declared schema, never an inferred one."""
    return spark.read.schema(schemas.INPUTS[name]).parquet(table_path(tables_dir, name))


class Tables:
    """Lazy accessors for the input tables of one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.INPUTS:
            return read_table(self.spark, self.tables_dir, name)
        raise AttributeError(name)


def stream_location(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str]:
    """Folder and file pattern that stream the files of a table, be it one file or a folder of part files."""
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if store.getFileStatus(hadoop_path).isDirectory():
        return path, "*.parquet"
    return tables_dir, f"{name}.parquet"
