"""Token counts of documents in flat token files.

A file is a bare sequence of token ids of fixed width, in which an end-of-document
id follows each document; there is no index. Files are read in blocks, each by
one task, which finds all separators of its block at once. A prefix scan over the
blocks' small summaries (how many separators, where the last one is) then tells
each block which document it starts in and where that document began.

Defined results: a document without tokens counts 0. Tokens after the last
separator of a file are a document of their own, marked as not ended. An empty
file has no documents. A file that does not hold whole tokens is an error.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from perkflow.llm.tables import written_table


def file_blocks(spark: SparkSession, folder: str, pattern: str, block_bytes: int) -> DataFrame:
    """The blocks to read: ``path, block, start, bytes, file_bytes``; no file is opened for this."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
             .where("length > 0").select("path", F.col("length").alias("file_bytes")))
    last = F.floor((F.col("file_bytes") - 1) / block_bytes)
    return (files.withColumn("block", F.explode(F.sequence(F.lit(0).cast("bigint"), last)))
            .withColumn("start", F.col("block") * block_bytes)
            .withColumn("bytes", F.least(F.lit(block_bytes), F.col("file_bytes") - F.col("start"))))


def separators(blocks: DataFrame, separator: int, token_bytes: int) -> DataFrame:
    """Per block: ``path, block, file_tokens, ends``, the places of its separators in the file."""
    kind = np.dtype(f"<u{token_bytes}")

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, block, start, size, file_bytes in (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns))):
            if file_bytes % token_bytes:
                raise ValueError(f"{path} does not hold whole tokens of {token_bytes} bytes")
            store, name = fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path))
            with store.open_input_file(name) as file:
                tokens = np.frombuffer(file.read_at(size, start), kind)
            ends = np.flatnonzero(tokens == separator) + start // token_bytes
            yield pa.RecordBatch.from_arrays(
                [pa.array([path]), pa.array([block]), pa.array([file_bytes // token_bytes]), pa.array([ends], pa.list_(pa.int64()))],
                names=["path", "block", "file_tokens", "ends"])

    return (blocks.select("path", "block", "start", "bytes", "file_bytes").repartition("path", "block")
            .mapInArrow(found, "path string, block long, file_tokens long, ends array<long>"))


def document_lengths(spark: SparkSession, folder: str, separator: int, token_bytes: int = 2, pattern: str = "*.tokens",
                     block_bytes: int = 8 << 20) -> DataFrame:
    """Per document: ``path, document`` (from 0 in its file), ``start`` (its first token), ``n_tokens, ended``."""
    if block_bytes % token_bytes:
        raise ValueError("blocks must hold whole tokens")
    found = written_table(separators(file_blocks(spark, folder, pattern, block_bytes), separator, token_bytes), "separators")
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = found.select("path", "block", F.size("ends").alias("n"), F.array_max("ends").alias("last"))
    carried = carried.select("path", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("documents_before"),
                             F.coalesce(F.max("last").over(before), F.lit(-1)).alias("end_before"))
    final = F.max("block").over(Window.partitionBy("path")) == F.col("block")
    stitched = found.join(carried.withColumn("final", final), ["path", "block"])
    # The file's last block closes a document that has no separator.
    open_end = F.coalesce(F.array_max("ends"), F.col("end_before")) < F.col("file_tokens") - 1
    ends = F.when(F.col("final") & open_end, F.concat("ends", F.array("file_tokens"))).otherwise(F.col("ends"))
    starts = F.concat(F.array(F.col("end_before") + 1), F.transform("ends", lambda e: e + 1))
    spans = F.zip_with(F.slice(starts, F.lit(1), F.size(ends)), ends, lambda start, end: F.struct(start.alias("start"), end.alias("end")))
    return (stitched.select("path", "documents_before", "file_tokens", F.posexplode(spans).alias("nth", "span"))
            .select("path", (F.col("documents_before") + F.col("nth")).alias("document"), "span.start",
                    (F.col("span.end") - F.col("span.start")).alias("n_tokens"), (F.col("span.end") < F.col("file_tokens")).alias("ended")))
