"""Deduplication of lines that many documents share.

A line is known by its key: the line without ASCII white space at its ends, A-Z
lower-cased. A key of at least ``min_chars`` characters that occurs in at least
``min_docs`` documents stays in the one with the largest id, and goes from all
others. Short keys always stay.

Only 128-bit hashes of the keys are moved. They are range-partitioned and sorted
by hash, then document (largest first), then position, so a task streams over
its range and sees the staying occurrence first. A hot key's range is split over
several tasks; such keys stand at the edge of a task's range, and are settled by
a small aggregate. The result is a compressed bitmap per document, not text.

Defined results: a null text is one empty line. A document without an id keeps
all its lines and does not count. Rows that share id and text count once. An
empty table gives an empty result. Columns other than id and text are not read.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from perkflow.llm.tables import free_name, with_results, written_table

KEY = ["high", "low"]


def line_keys(docs: DataFrame, id_col: str, text_col: str, min_chars: int) -> DataFrame:
    """One row per line that is long enough: ``high, low, doc_id, text_hash, line``."""
    source = docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).cast("binary").alias("text"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, rows, lines = [], [], []
            for row, text in enumerate(batch.column("text")):
                found = [(i, key) for i, line in enumerate(text.as_py().lower().split(b"\n"))
                         if len(key := line.strip()) >= min_chars and (key.isascii() or len(key.decode()) >= min_chars)]
                digests += [xxhash.xxh3_128_digest(key) for _, key in found]
                lines += [i for i, _ in found]
                rows += [row] * len(found)
            halves = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2)
            taken = batch.select(["doc_id", "text_hash"]).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(halves[:, 0]), pa.array(halves[:, 1]), *taken.columns, pa.array(lines, pa.int32())],
                names=[*KEY, "doc_id", "text_hash", "line"])

    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(hashed, f"high long, low long, doc_id {kind}, text_hash long, line int")


def _numbers(column: pa.Array) -> np.ndarray:
    """Equal values as equal numbers, whatever the column's type."""
    return column.to_numpy() if pa.types.is_integer(column.type) else column.dictionary_encode().indices.to_numpy()


def _settle(batches: Iterator[pa.RecordBatch], min_docs: int) -> Iterator[pa.RecordBatch]:
    """Rows that go, and, marked open, all rows of the first and last key of each batch.

    The rows come sorted, so within a batch every other key is complete and its
    first document is the one that keeps the line.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        high, low, doc = (_numbers(batch.column(c)) for c in (*KEY, "doc_id"))
        new_key = np.r_[True, (high[1:] != high[:-1]) | (low[1:] != low[:-1])]
        nth = np.cumsum(new_key | np.r_[True, doc[1:] != doc[:-1]])
        key = np.cumsum(new_key) - 1
        nth -= nth[new_key][key]
        docs = np.maximum.reduceat(nth, np.flatnonzero(new_key)) + 1
        edge = (key == 0) | (key == key[-1])
        out = pa.array(edge | ((nth > 0) & (docs[key] >= min_docs)))
        yield batch.append_column("open", pa.array(edge)).filter(out)


def dropped_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 20,
                  min_docs: int = 3) -> DataFrame:
    """The lines that go: ``doc_id, text_hash, line`` (from 0)."""
    keys = line_keys(docs, id_col, text_col, min_chars)
    order = [*KEY, F.desc("doc_id"), "text_hash", "line"]
    ranges = keys.repartitionByRange(*order).sortWithinPartitions(*order)
    kind = keys.schema["doc_id"].dataType.simpleString()
    settled = written_table(ranges.mapInArrow(
        lambda batches: _settle(batches, min_docs),
        f"high long, low long, doc_id {kind}, text_hash long, line int, open boolean"), "line-keys")
    # Written first, so that the join stands apart from the aggregation and a very common line can be split.
    edges = written_table(settled.where("open").groupBy(*KEY)
                          .agg(F.max("doc_id").alias("last_doc"), F.count_distinct("doc_id").alias("docs"))
                          .where(F.col("docs") >= min_docs), "common-lines")
    found = ["doc_id", "text_hash", "line"]
    return (settled.where("not open").select(*found)
            .union(settled.where("open").join(edges, KEY).where("doc_id < last_doc").select(*found)))


@F.arrow_udf(BinaryType())
def _bitmap(lines: pa.Array) -> pa.Array:
    """Bit i is 1 if line i stays; the bitmap ends soon after the last line that goes."""
    out = []
    for dropped in lines:
        keep = np.ones(-8 * (-(max(gone := dropped.as_py()) + 1) // 8), np.uint8)  # whole bytes
        keep[gone] = 0
        out.append(zlib.compress(np.packbits(keep).tobytes(), 1))
    return pa.array(out, pa.binary())


def keep_bitmaps(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 20,
                 min_docs: int = 3) -> DataFrame:
    """Per document that loses lines: ``doc_id, text_hash, n_dropped, bitmap``.

    ``bitmap`` is deflated, one bit per line in order, 1 for a line that stays;
    lines beyond its end stay too.
    """
    return (dropped_lines(docs, id_col, text_col, min_chars, min_docs).groupBy("doc_id", "text_hash")
            .agg(F.collect_set("line").alias("lines"))
            .select("doc_id", "text_hash", F.size("lines").cast("bigint").alias("n_dropped"), _bitmap("lines").alias("bitmap")))


@F.arrow_udf(StringType())
def _kept_lines(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
    out = []
    for text, bitmap in zip(texts, bitmaps):
        text = text.as_py()
        if bitmap.is_valid:
            lines = text.split("\n")
            keep = np.unpackbits(np.frombuffer(zlib.decompress(bitmap.as_py()), np.uint8))[:len(lines)].tolist()
            text = "\n".join([line for line, bit in zip(lines, keep) if bit] + lines[len(keep):])
        out.append(text)
    return pa.array(out, pa.string())


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 20,
                        min_docs: int = 3) -> DataFrame:
    """``docs`` with the shared lines cut from their texts, and ``n_dropped_lines`` added."""
    found = free_name(docs)
    bitmaps = keep_bitmaps(docs, id_col, text_col, min_chars, min_docs).select(F.struct("*").alias(found))
    same = (docs[id_col] == bitmaps[found]["doc_id"]) & (F.xxhash64(docs[text_col]) == bitmaps[found]["text_hash"])
    return with_results(docs, docs.join(bitmaps, same, "left"), {
        text_col: _kept_lines(docs[text_col], F.col(found)["bitmap"]),
        "n_dropped_lines": F.coalesce(F.col(found)["n_dropped"], F.lit(0))})


def line_count(text: Column) -> Column:
    """Number of lines of a text; 1 for null."""
    return (F.coalesce(F.regexp_count(text, F.lit("\n")), F.lit(0)) + 1).cast("bigint")
