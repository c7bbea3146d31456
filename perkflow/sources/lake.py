"""Lake folders: append by micro-batch, replace by version, read back, publish by name.

Appends go to one ``batch_id=N`` folder per batch, overwritten as a unit, so a
replayed batch replaces its own files instead of adding them twice. Replacing
writes a new ``version=N`` folder next to the old ones; readers take the
newest complete version, so they see the old or the new rows, never a mix.
The format is a parameter (Parquet by default; a transactional format such as
Delta can be passed when its connector is installed).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BATCH_COLUMN = "batch_id"
VERSION_PREFIX = "version="
#: The first batch of a replaced table; later batches are appended beside it.
REPLACEMENT = -1
_published: dict[str, dict] = {}


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def _numbered(spark: SparkSession, path: str, prefix: str, marker: str | None) -> list[int]:
    """Numbers N of the folders ``<prefix>N`` in ``path`` that hold the file ``marker`` (any if none is given)."""
    fs, p, jvm = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix) and name[len(prefix):].lstrip("-").isdigit():
            if marker is None or fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), marker)):
                out.append(int(name[len(prefix):]))
    return sorted(out)


def _versions(spark: SparkSession, path: str) -> list[int]:
    return _numbered(spark, path, VERSION_PREFIX, f"{BATCH_COLUMN}={REPLACEMENT}/_SUCCESS")


def batches(spark: SparkSession, path: str, before: int | None = None) -> list[int]:
    """Numbers of the complete batches of ``path`` in order; only those below ``before`` if it is given."""
    return [n for n in _numbered(spark, path, f"{BATCH_COLUMN}=", "_SUCCESS") if before is None or n < before]


def last_batch(spark: SparkSession, path: str) -> int:
    """Largest number of a complete batch appended to ``path``, 0 if there is none."""
    return max([0, *batches(spark, path)])


def current_path(spark: SparkSession, path: str) -> str:
    """Folder holding the current contents of a replaced table (the path itself if never versioned)."""
    versions = _versions(spark, path)
    return f"{path.rstrip('/')}/{VERSION_PREFIX}{versions[-1]}" if versions else path


def overwrite(rows: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Replace the table's rows and schema in one visible step; returns the new version folder."""
    spark = rows.sparkSession
    if fmt != "parquet":
        rows.write.format(fmt).mode("overwrite").option("overwriteSchema", "true").save(path)
        return path
    # A version that was cut off is never read; its number is passed over.
    taken = _numbered(spark, path, VERSION_PREFIX, None)
    target = f"{path.rstrip('/')}/{VERSION_PREFIX}{max([0, *taken]) + 1}"
    rows.write.format(fmt).mode("errorifexists").save(f"{target}/{BATCH_COLUMN}={REPLACEMENT}")
    _refresh_names(path)
    return target


def append_batch(rows: DataFrame, path: str, batch_id: int, fmt: str = "parquet", writer: str | None = None) -> str:
    """Write one micro-batch as its own folder, which is returned; writing the same batch id again replaces it.

    Batch ids count from 0 in every stream, so streams that share a folder need
    a ``writer`` name each. Batches are added to the table's newest version.
    """
    batch = f"{writer}-{int(batch_id)}" if writer else int(batch_id)
    current = current_path(rows.sparkSession, path).rstrip("/")
    folder = f"{current}/{BATCH_COLUMN}={batch}"
    rows.write.format(fmt).mode("overwrite").save(folder)
    _refresh_names(path)
    return folder


def read(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Current contents of a lake folder, merging the schemas of its batches."""
    if fmt != "parquet":
        return spark.read.format(fmt).load(path)
    src = current_path(spark, path)
    df = spark.read.option("mergeSchema", "true").parquet(src)
    return df.drop(BATCH_COLUMN) if BATCH_COLUMN in df.columns else df


def exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def create_tables(spark: SparkSession, root: str, tables: dict) -> list[str]:
    """Create each missing table of ``tables`` (name -> schema) under ``root``; existing ones are left alone."""
    created = []
    for name, schema in tables.items():
        path = f"{root.rstrip('/')}/{name}"
        if not exists(spark, path):
            spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
            created.append(name)
    return created


def read_table(spark: SparkSession, root: str, name: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/{name}")


def publish(spark: SparkSession, name: str, path: str, columns: list[str] | None = None) -> None:
    """Make a lake folder queryable as ``name``, its ``columns`` first and any others after them.

    The name of an appended table stands for a query over the folder, which looks for
    files and columns anew each time, so it shows every write, whoever made it. The name
    of a replaced table points to its newest version and follows the writes of this module.
    """
    _published.setdefault(path.rstrip("/"), {})[name] = (spark, columns)
    rows = read(spark, path)
    first = [c for c in columns or () if c in rows.columns]
    if _versions(spark, path):
        rows.select(*first, *(c for c in rows.columns if c not in first)).createOrReplaceTempView(name)
        return
    hidden = first + [c for c in spark.read.parquet(path).columns if c == BATCH_COLUMN]
    others = f"* EXCEPT ({', '.join(f'`{c}`' for c in hidden)})" if hidden else "*"
    shown = ", ".join([*(f"`{c}`" for c in first), others])
    spark.catalog.dropTempView(name)
    spark.sql(f"CREATE OR REPLACE VIEW `{name}` WITH SCHEMA EVOLUTION AS SELECT {shown} FROM parquet.`{path}` WITH (mergeSchema = true)")


def _refresh_names(path: str) -> None:
    for name, (spark, columns) in _published.get(path.rstrip("/"), {}).items():
        publish(spark, name, path, columns)
