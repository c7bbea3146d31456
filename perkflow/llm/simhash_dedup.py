"""Near-duplicate documents by SimHash.

A document's fingerprint has a bit set where more than half of the hashes of its
three-word shingles have it set. Two fingerprints are linked when they differ in
at most three bits, and linked documents form groups, also over several links.

Each distinct fingerprint is compared once, whatever the number of its copies.
The 64 bits are split into five blocks; fingerprints at most three bits apart
agree in two blocks at least, so they meet under one of the ten pairs of blocks.
Rows that meet are compared by bit planes: word k of plane j holds bit j of 64
fingerprints, and the distances of a fingerprint to 64 others are counted at
once, in carry-save counters that are planes too. A block of comparisons is left
as soon as all its distances exceed the radius. Of the links found, a spanning
star per local group is passed on, never all pairs.

Defined results: A-Z counts as a-z. A text of one or two words has one shingle;
a text without words, or null, has fingerprint zero and is linked like any
other. A null id never names a group that has another id. Of texts that share the
smallest id of their group, one stays, and so does one of rows that share both id
and text. An empty table gives an empty result. Columns other than id and text are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from perkflow.llm.components import smallest_reachable
from perkflow.llm.tables import keep_judged, row_rank, written_table

SHINGLE_WORDS, RADIUS, SEED = 3, 3, 42
ONES = np.uint64(0xFFFFFFFFFFFFFFFF)


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of one text, as a signed 64-bit number."""
    words = text.lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    votes = np.zeros(64, np.int64)
    for start in range(0, n, 1 << 16):  # bounds the memory for very long texts
        part = words[start:start + (1 << 16) + shingle_words - 1]
        shingles = zip(*(part[i:] for i in range(shingle_words))) if n > 1 or len(words) == shingle_words else [part]
        digests = b"".join([xxhash.xxh64_digest(b" ".join(s), SEED) for s in shingles])
        votes += np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1).sum(0, np.int64)
    return int.from_bytes(np.packbits(2 * votes > n).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Per document: ``doc_id, text_hash, fingerprint``."""

    @F.arrow_udf(LongType())
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(t.as_py() or b"", shingle_words) for t in texts], pa.int64())

    return docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash"),
                       fingerprint(F.col(text_col).cast("binary")).alias("fingerprint"))


def near_pairs(prints: np.ndarray, last: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions ``i < j`` of fingerprints at most ``radius`` bits apart, for ``j`` up to at least ``last[i]``.

    Queries stand in tiles of 64; a step compares the queries of many tiles
    with 64 candidates each.
    """
    n = len(prints)
    tiles = -(-n // 64)
    bits = np.zeros((tiles * 64, 64), np.uint8)
    bits[:n] = np.unpackbits(prints.astype(">u8").view(np.uint8).reshape(n, 8), axis=1)
    planes = np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view("<u8")
    queries = np.ascontiguousarray(bits.T).reshape(64, tiles, 64)
    counters = max(1, int(radius).bit_length())
    spare = 2 ** counters - 1 - radius  # counting from here, a counter overflows beyond the radius
    later = np.array([(0xFFFFFFFFFFFFFFFF << (i + 1)) & 0xFFFFFFFFFFFFFFFF for i in range(64)], np.uint64)
    real = np.full(tiles, ONES)
    if n % 64:
        real[-1] = np.uint64((1 << n % 64) - 1)
    ends = np.zeros(tiles * 64, np.int64)
    ends[:n] = last // 64
    reach = ends.reshape(tiles, 64).max(1)
    for ahead in range(int((reach - np.arange(tiles)).max()) + 1):
        due = np.flatnonzero(np.arange(tiles) + ahead <= reach)
        for part in np.array_split(due, -(-len(due) // 512)) if len(due) else ():
            tile, over = part, np.repeat(~real[part + ahead][:, None], 64, axis=1)
            if not ahead:
                over |= ~later
            count = [np.full(over.shape, ONES if spare >> k & 1 else 0, np.uint64) for k in range(counters)]
            for j in range(64):
                carry = planes[j][tile + ahead][:, None] ^ (np.uint64(0) - queries[j][tile].astype(np.uint64))
                for c in count:
                    c ^= carry
                    carry &= ~c
                over |= carry
                if j % 8 == 7:
                    near = (over != ONES).any(1)
                    if not near.all():
                        tile, over, count = tile[near], over[near], [c[near] for c in count]
                    if not len(tile):
                        break
            row, query = np.nonzero(over != ONES)
            hit, bit = np.nonzero(np.unpackbits((~over[row, query]).astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
            yield tile[row][hit] * 64 + query[hit], (tile[row][hit] + ahead) * 64 + bit


def _stars(prints: np.ndarray, last: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Each fingerprint with a near or indirectly near one of lower position, if there is any."""
    root = np.arange(len(prints))
    for a, b in near_pairs(prints, last, radius):
        while (apart := root[a] != root[b]).any():
            a, b = a[apart], b[apart]
            np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
            while (root[root] != root).any():
                root = root[root]
    member = np.flatnonzero(root != np.arange(len(prints)))
    return prints[member], prints[root[member]]


def near_links(prints: DataFrame, radius: int = RADIUS, rows_at_once: int = 1 << 16) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints (``fingerprint``, distinct) within the radius."""
    blocks = radius + 2
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [sum(((1 << edges[i + 1]) - 1) ^ ((1 << edges[i]) - 1) for i in pair) for pair in combinations(range(blocks), 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*(F.struct(F.lit(i).alias("table"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("shared"))
                     for i, m in enumerate(signed)))
    met = (prints.select("fingerprint", F.explode(keys).alias("key")).select("fingerprint", "key.*")
           .repartition("table", "shared").sortWithinPartitions("table", "shared"))

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((3, 0), np.int64)
        ended = False
        source = iter(batches)
        while not ended:
            batch = next(source, None)
            ended = batch is None
            if not ended:
                held = np.hstack([held, np.stack([batch.column(c).to_numpy().astype(np.int64) for c in ("table", "shared", "fingerprint")])])
            if not held.shape[1] or not ended and held.shape[1] < rows_at_once:
                continue
            changes = np.flatnonzero((held[:2, 1:] != held[:2, :-1]).any(0)) + 1
            whole = held.shape[1] if ended else changes[-1] if len(changes) else 0  # the last key may go on
            if not whole:
                continue
            ends = np.r_[changes[changes < whole], whole]
            last = np.repeat(ends - 1, np.diff(np.r_[0, ends]))
            a, b = _stars(held[2, :whole].view(np.uint64), last, radius)
            held = held[:, whole:]
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

    return met.mapInArrow(linked, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """Per document: ``doc_id, fingerprint, component_id, kept, text_hash``.

    ``component_id`` is the smallest id of the document's group, and the document
    that has it is ``kept``. ``text_hash`` tells rows apart that share an id.
    """
    marked = written_table(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    prints = marked.groupBy("fingerprint").agg(F.min(row_rank()).alias("first"))
    roots = smallest_reachable(near_links(prints.select("fingerprint"), radius))
    rooted = (prints.join(roots, prints["fingerprint"] == roots["node"], "left")
              .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")))
    groups = rooted.groupBy("root").agg(F.min("first").alias("kept_row"))
    # Written first, so that the join stands apart from the aggregation and a fingerprint of many documents can be split.
    judged = written_table(rooted.join(groups, "root").select("fingerprint", "kept_row"), "near-groups")
    return (marked.join(judged, "fingerprint")
            .select("doc_id", "fingerprint", F.col("kept_row.doc_id").alias("component_id"),
                    (row_rank() == F.col("kept_row")).alias("kept"), "text_hash"))


def keep_one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with only the smallest id of each group of near duplicates."""
    return keep_judged(docs, near_duplicates(docs, id_col, text_col, **options), id_col, text_col)
