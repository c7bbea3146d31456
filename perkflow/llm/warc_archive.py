"""Web archives (WARC 1.1) with dictionary-compressed records.

Every page becomes one record. Of pages with equal payloads, the one with the
largest id is stored as a response and the others as revisits that refer to it.
Each archive file starts with a skippable Zstandard frame that holds a
dictionary built from the file's own first records; each record is a frame of
its own, compressed with that dictionary.

A task writes under a name of its own attempt and renames the finished file, and
rows are in order of id, payload digest and URL, so a repeated task replaces its
files by the same ones. Files are closed at ``archive_bytes``, so that a reader
can take one at a time.

Defined results: null html is an empty payload, a null URL is written as the
record's own id. A null id counts as smaller than any other and reads back as
null. Rows that share an id are records of their own; the payload digest of a
revisit tells which of them it refers to. An empty table gives no archives and
no rows. Other columns are not read.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perkflow.llm.tables import written_table

DICTIONARY_FRAME = b"\x5D\x2A\x4D\x18"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
SUFFIX = ".warc.zst"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _urn(page: str | None) -> str:
    return "<urn:page:>" if page is None else f"<urn:page:={quote(page, safe='')}>"


def _page(urn: str) -> str | None:
    value = urn.removeprefix("<urn:page:").removesuffix(">")
    return unquote(value[1:]) if value else None


def warc_record(page: str | None, url: str | None, payload: bytes, refers_to: str | None, revisit: bool, date: str) -> bytes:
    """One record; a revisit has the HTTP header of its payload but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    target = quote(url, safe="%/:=&?~#+!$,;'@()*[]") if url else _urn(page)[1:-1]
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {_urn(page)}",
            f"WARC-Date: {date}", f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha1:{payload_digest(payload)}"]
    if revisit:
        head += [f"WARC-Profile: {SAME_PAYLOAD}", f"WARC-Refers-To: {_urn(refers_to)}"]
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _dictionary(samples: list[bytes], size: int) -> zstandard.ZstdCompressionDict | None:
    """None where the samples are too few or too small to build one from."""
    try:
        return zstandard.train_dictionary(size, samples)
    except zstandard.ZstdError:
        return None


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   min_revisit_bytes: int = 0, date: str = "2025-01-01T00:00:00Z", archive_bytes: int = 32 << 20,
                   sample_bytes: int = 2 << 20, dictionary_bytes: int = 64 << 10) -> int:
    """Write the archives into ``folder`` and return the number of records written.

    Payloads below ``min_revisit_bytes`` are always stored whole.
    """
    page, payload = F.col(id_col), F.coalesce(F.col(html_col).cast("binary"), F.lit(b""))
    digests = pages.select(page.alias("page"), F.sha1(payload).alias("digest")).where(F.length(payload) >= min_revisit_bytes)
    # Written first, so that the join stands apart from the aggregation and a payload of very many pages can be split.
    holders = written_table(digests.groupBy("digest").agg(F.max("page").alias("holder"), F.count(F.lit(1)).alias("pages"))
                            .where("pages > 1"), "payload-holders")
    # Ids can be null or repeated, so only id and payload together tell which rows are revisits.
    revisits = (digests.join(holders, "digest").where(~F.col("page").eqNullSafe(F.col("holder")))
                .select(F.col("page").alias("again"), F.col("digest").alias("copied"), "holder").distinct())
    records = pages.select(page.alias("page"), F.col(url_col).cast("string").alias("url"), payload.alias("payload"),
                           F.sha1(payload).alias("digest"))
    records = (records.join(revisits, F.col("page").eqNullSafe(F.col("again")) & (F.col("digest") == F.col("copied")), "left")
               .sortWithinPartitions("page", "digest", "url")
               .select(F.col("page").cast("string"), "url", "payload", F.col("holder").cast("string").alias("refers_to"),
                       F.col("holder").isNotNull().alias("revisit")))

    def archived(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        task = TaskContext.get()
        source = (warc_record(*row, date) for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        number = written = 0
        ahead = next(source, None)
        while ahead is not None:
            first, size = [], 0
            while ahead is not None and size < sample_bytes:
                first.append(ahead)
                size += len(ahead)
                ahead = next(source, None)
            shared = _dictionary(first, dictionary_bytes)
            compressor = zstandard.ZstdCompressor(3, dict_data=shared)
            name = f"{root}/part-{task.partitionId():06d}-{number:04d}"
            unfinished = f"{name}.{task.taskAttemptId()}.open"
            with store.open_output_stream(unfinished) as out:
                if shared:
                    out.write(DICTIONARY_FRAME + len(shared.as_bytes()).to_bytes(4, "little") + shared.as_bytes())
                for record in first:
                    out.write(compressor.compress(record))
                written += len(first)
                while ahead is not None and out.tell() < archive_bytes:
                    out.write(compressor.compress(ahead))
                    written += 1
                    ahead = next(source, None)
            store.move(unfinished, name + SUFFIX)
            number += 1
        yield pa.RecordBatch.from_arrays([pa.array([written], pa.int64())], names=["records"])

    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    return records.mapInArrow(archived, "records long").agg(F.sum("records")).first()[0] or 0


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """WARC headers and block of each record of one archive file."""
    shared, start = None, 0
    if archive[:4] == DICTIONARY_FRAME:
        start = 8 + int.from_bytes(archive[4:8], "little")
        shared = zstandard.ZstdCompressionDict(archive[8:start])
    plain = zstandard.ZstdDecompressor(dict_data=shared).stream_reader(memoryview(archive)[start:], read_across_frames=True)
    with io.BufferedReader(plain, 1 << 20) as records:
        while (line := records.readline()):
            if line.strip() != b"WARC/1.1":
                raise ValueError(f"not the start of a WARC record: {line[:40]!r}")
            head = {}
            while (line := records.readline().decode().strip()):
                name, _, value = line.partition(": ")
                head[name] = value
            block = records.read(int(head["Content-Length"]))
            records.read(4)
            yield head, block


def read_archives(spark: SparkSession, folder: str, id_type: str = "bigint") -> DataFrame:
    """Per record: ``page_id, url, payload_bytes, payload_digest, record_type, refers_to, payload``.

    Length and digest are those of the full payload; a revisit has no ``payload``.
    A response whose payload does not have the recorded digest is an error.
    """
    names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
    kinds = pa.schema(list(zip(names, [pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.binary()])))

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive in (x for batch in batches for x in batch.column("content")):
            rows, size = [], 0
            for head, block in parse_records(archive.as_py()):
                http, _, payload = block.partition(b"\r\n\r\n")
                revisit, digest = head["WARC-Type"] == "revisit", head["WARC-Payload-Digest"].removeprefix("sha1:")
                if not revisit and payload_digest(payload) != digest:
                    raise ValueError(f"damaged payload in record {head['WARC-Record-ID']}")
                length = int(re.search(rb"Content-Length: (\d+)", http)[1])
                rows.append((_page(head["WARC-Record-ID"]), head["WARC-Target-URI"], length, digest, head["WARC-Type"],
                             _page(head["WARC-Refers-To"]) if revisit else None, None if revisit else payload))
                size += len(block)
                if size > 8 << 20:
                    yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema=kinds)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema=kinds)

    files = (spark.read.format("binaryFile").schema("path string, modificationTime timestamp, length long, content binary")
             .option("pathGlobFilter", f"*{SUFFIX}").load(folder).select("content"))
    read = files.mapInArrow(parsed, "page_id string, url string, payload_bytes long, payload_digest string, "
                                    "record_type string, refers_to string, payload binary")
    return read.withColumn("page_id", F.col("page_id").cast(id_type)).withColumn("refers_to", F.col("refers_to").cast(id_type))
