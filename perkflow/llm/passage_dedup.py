"""Removing passages that repeat an earlier document, found through super-k-mers.

A window is 13 consecutive words. A word goes if any window over it also starts
in a document with a smaller id; windows are judged on the input texts.

Equal windows must meet. Each window goes to the bucket of its minimiser, the
smallest hash among its word triples, and since neighbouring windows mostly share
their minimiser, they travel together: a run of them is one packed string (a
super-k-mer) of barely more words than one window. In its bucket, the windows are
hashed (128 bits) and sorted, and each group of equals shows its smallest id.

Before anything is moved, repeats within the same slice of documents are settled
in place and only the smallest id's window travels, so a passage that a third of
all documents share reaches its bucket once per slice, not once per document.

A minimiser can also be frequent because many documents have the same few words in
different surroundings. These windows differ, so none is settled in place, and one
bucket would get them all. Frequent minimisers are therefore found beforehand, and
their windows go to buckets by the hash of the whole window, as hashes only.

Defined results: words are runs of anything but ASCII white space. A null or
short text has no windows and stays. Ids are whole numbers; a document without
one stays whole and does not count. Rows that share an id never remove words
from each other. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from perkflow.llm.tables import free_name, with_results

WINDOW, TRIPLE = 13, 3
SLICE_BYTES = 4 << 20
MOST_STRINGS = 1 << 13  # with one minimiser in one bucket, about
KNOWN, STRINGS, HASHES = range(3)  # what a packed row holds
_random = np.random.default_rng(20)
BYTES = _random.integers(1, 2**64, 256, np.uint64)
BYTES[[10, 32]] = 0  # the separators of packed text
STEP = np.uint64(0x9E3779B97F4A7C15)
BASES = np.array([[0xD6E8FEB86659FD93], [0xA0761D6478BD642F]], np.uint64)  # arrays wrap around silently


def mixed(h: np.ndarray) -> np.ndarray:
    """The hashes with their high bits spread to all."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xE9846AF9B1A615D)
    return h ^ (h >> np.uint64(29))


def word_hashes(text: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hash of each word of a packed text (bytes); ``starts`` has the words' first places."""
    out = np.empty(len(starts), np.uint64)
    lo = 0
    while lo < len(starts):  # slices keep the temporary arrays small
        hi = max(lo + 1, int(np.searchsorted(starts, starts[lo] + (1 << 18))))
        end = int(starts[hi]) if hi < len(starts) else len(text)
        own = (starts[lo:hi] - starts[lo]).astype(np.int32)
        sizes = np.diff(own, append=end - starts[lo])
        place = np.arange(end - starts[lo], dtype=np.int32) - np.repeat(own, sizes)
        weights = mixed(np.arange(1, sizes.max() + 1, dtype=np.uint64) * STEP) | np.uint64(1)
        out[lo:hi] = np.add.reduceat(BYTES[text[starts[lo]:end]] * weights[place], own)
        lo = hi
    return mixed(out)


def rolled(hashes: np.ndarray, length: int, base: np.ndarray) -> np.ndarray:
    """Hash of every run of ``length`` hashes, by doubling."""
    n = len(hashes) - length + 1
    out, done, block, size, power = np.zeros(max(n, 0), np.uint64), 0, hashes, 1, base
    while n > 0 and done < length:
        if length & size:
            out = out * power + block[done:done + n]
            done += size
        block, power, size = block[:-size] * power + block[size:] if len(block) > size else block[:0], power * power, 2 * size
    return mixed(out)


def rolling_least(values: np.ndarray, length: int) -> np.ndarray:
    """The least of every ``length`` neighbours, by doubling."""
    size = 1
    while 2 * size <= length:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    rest = length - size
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


class Pieces:
    """Word sequences packed into one text: words joined by spaces, pieces by line ends."""

    def __init__(self, packed: bytes, window: int) -> None:
        self.bytes = np.frombuffer(packed, np.uint8)
        gaps = np.flatnonzero(self.bytes <= 32)
        gaps = gaps[(self.bytes[gaps] == 32) | (self.bytes[gaps] == 10)]
        self.starts = np.r_[0, gaps + 1]
        self.ends = np.r_[gaps, len(self.bytes)]
        self.piece = np.r_[0, np.cumsum(self.bytes[gaps] == 10)]
        self.first = np.r_[0, np.flatnonzero(np.diff(self.piece)) + 1]  # the first word of each piece
        self.hashes = word_hashes(self.bytes, self.starts)
        whole = self.piece[window - 1:] == self.piece[:len(self.piece) - window + 1]
        self.windows = np.flatnonzero(whole)  # the first word of each window
        self.window = window

    def repeats(self, docs: np.ndarray) -> np.ndarray:
        """Of each window, whether a piece of a smaller document has it; ``docs`` has the pieces' ids."""
        gone = np.zeros(len(self.windows), bool)
        keys = rolled(self.hashes, self.window, BASES[0])[self.windows]
        order = np.argsort(keys)
        same = np.diff(keys[order]) == 0
        some = order[np.r_[False, same] | np.r_[same, False]]
        if len(some):
            check = rolled(self.hashes, self.window, BASES[1])[self.windows[some]]
            doc = docs[self.piece[self.windows[some]]]
            ranked = np.lexsort((doc, check, keys[some]))
            some, check, doc = some[ranked], check[ranked], doc[ranked]
            new = np.r_[True, (np.diff(keys[some]) != 0) | (np.diff(check) != 0)]
            gone[some] = doc > doc[new][np.cumsum(new) - 1]
        return gone


def runs(chosen: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end places in ``chosen`` of the runs of consecutive numbers with one key."""
    if not len(chosen):
        return np.empty(0, int), np.empty(0, int)
    cuts = np.flatnonzero((np.diff(chosen) != 1) | (np.diff(keys) != 0)) + 1
    return np.r_[0, cuts], np.r_[cuts, len(chosen)]


def _pack(numbers: list[np.ndarray], text: bytes = b"") -> bytes:
    # Neighbouring numbers are close, so their differences compress well.
    table = np.stack([np.diff(n, prepend=0) for n in numbers]).astype("<i8")
    return zstandard.ZstdCompressor(2).compress(table.shape[1].to_bytes(8, "little") + table.tobytes() + text)


def _unpack(packed: bytes, columns: int) -> tuple[np.ndarray, bytes]:
    data = zstandard.ZstdDecompressor().decompress(packed)
    n = int.from_bytes(data[:8], "little")
    return np.frombuffer(data, "<i8", columns * n, 8).reshape(columns, n).cumsum(1), data[8 + 8 * columns * n:]


def frequent_keys(texts: DataFrame, keyed: Callable[[bytes], tuple[np.ndarray, np.ndarray]], most: int) -> np.ndarray:
    """Keys that more than about ``most`` different strings have; ``keyed`` gives the keys and hashes of a text's strings.

    They are estimated from a sample of the texts, of long ones from a sample of
    their parts. They only decide how windows travel, never which ones are found.
    """
    share = min(1.0, 128 / most)
    long, part = 1 << 20, 1 << 16

    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(TaskContext.get().partitionId())
        for text in (x.as_py() for batch in batches for x in batch.column(0)):
            parts = [text]
            if len(text) > long:
                parts = [text[lo:lo + part] for lo in range(0, len(text), part) if rng.random() < share]
            for keys, strings in map(keyed, parts):
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(strings.view(np.int64))], names=["key", "string"])

    some = texts.where((F.octet_length("text") > long) | (F.rand(7) < share)).select("text")
    counts = some.mapInArrow(sampled, "key long, string long").distinct().groupBy("key").count()
    return np.sort(np.array([r["key"] for r in counts.where(F.col("count") > most * share).collect()], np.int64).view(np.uint64))


def _keyed_strings(text: bytes, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Minimiser and hash of each run of windows."""
    words = text.split()
    if len(words) < window:
        return np.empty(0, np.uint64), np.empty(0, np.uint64)
    p = Pieces(b" ".join(words), window)
    least = rolling_least(rolled(p.hashes, TRIPLE, BASES[1]), window - TRIPLE + 1)
    a, b = runs(p.windows, least)
    whole = rolled(p.hashes, window, BASES[0])
    return least[a], mixed(whole[a]) + whole[b - 1]


def by_bucket(bucket: np.ndarray, columns: list[np.ndarray]) -> Iterator[tuple[int, bytes]]:
    """The columns packed for each bucket."""
    order = np.argsort(bucket, kind="stable")
    bucket, columns = bucket[order], [c[order] for c in columns]
    cuts = np.r_[0, np.flatnonzero(np.diff(bucket)) + 1, len(bucket)]
    for i, j in zip(cuts[:-1], cuts[1:]):
        yield int(bucket[i]), _pack([c[i:j] for c in columns])


def _slices(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[tuple[list[bytes], list[int], list[int]]]:
    """Pieces of documents, about ``SLICE_BYTES`` at a time: packed words, document id, place of the first word."""
    pieces, docs, places, size = [], [], [], 0
    for batch in batches:
        for doc, tag, text in zip(*(batch.column(c) for c in ("doc_id", "tag", "text"))):
            words = text.as_py().split()
            for lo in range(0, len(words) - window + 1, 1 << 18):  # very long texts in pieces that overlap
                pieces.append(b" ".join(words[lo:lo + (1 << 18) + window - 1]))
                docs.append(doc.as_py())
                places.append(tag.as_py() + lo)
                size += len(pieces[-1])
                if size > SLICE_BYTES:
                    yield pieces, docs, places
                    pieces, docs, places, size = [], [], [], 0
    if pieces:
        yield pieces, docs, places


def _super_kmers(batches: Iterator[pa.RecordBatch], window: int, buckets: int, frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Packed strings by bucket, and what is already known to go."""
    for texts, docs, places in _slices(batches, window):
        docs, places = np.array(docs, np.int64), np.array(places, np.int64)
        p = Pieces(b"\n".join(texts), window)
        least = rolling_least(rolled(p.hashes, TRIPLE, BASES[1]), window - TRIPLE + 1)[p.windows]
        gone = p.repeats(docs)
        where = places[p.piece[p.windows]] + p.windows - p.first[p.piece[p.windows]]
        found, packed = [], []
        if gone.any():
            at = p.windows[gone]
            a, b = runs(at, p.piece[at])
            found.append(int(docs[0] % buckets))
            packed.append((KNOWN, _pack([docs[p.piece[at[a]]], where[gone][a], b - a + window - 1])))
        at, least, where = p.windows[~gone], least[~gone], where[~gone]
        a, b = runs(at, least)
        often = np.isin(least[a], frequent)
        if often.any():
            apart = np.repeat(often, b - a)
            keys, checks = (rolled(p.hashes, window, base)[at[apart]] for base in BASES)
            i, j = runs(at[apart], keys)  # a word repeated many times gives many equal neighbours
            for number, hashes in by_bucket((keys[i] % np.uint64(buckets)).astype(np.int64), [
                    keys[i].view(np.int64), checks[i].view(np.int64), docs[p.piece[at[apart][i]]], where[apart][i], j - i]):
                found.append(number)
                packed.append((HASHES, hashes))
            a, b = a[~often], b[~often]
        bucket = (least[a] % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        a, b, bucket = a[order], b[order], bucket[order]
        lo, hi = p.starts[at[a]].tolist(), p.ends[at[b - 1] + window - 1].tolist()
        doc, where = docs[p.piece[at[a]]], where[a]
        text = p.bytes.tobytes()
        cuts = np.r_[0, np.flatnonzero(np.diff(bucket)) + 1, len(bucket)] if len(bucket) else [0]
        for i, j in zip(cuts[:-1], cuts[1:]):
            found.append(int(bucket[i]))
            packed.append((STRINGS, _pack([doc[i:j], where[i:j]], b"\n".join([text[x:y] for x, y in zip(lo[i:j], hi[i:j])]))))
        yield pa.RecordBatch.from_arrays(
            [pa.array(found, pa.int32()), pa.array([k for k, _ in packed], pa.int32()), pa.array([x for _, x in packed], pa.binary())],
            names=["bucket", "kind", "packed"])


def _judge(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Spans of words that go, one bucket at a time; the rows come sorted by bucket and kind."""
    def spans(numbers: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(n) for n in numbers], names=["doc_id", "place", "words"])

    def judged_hashes(bucket: list[bytes]) -> Iterator[pa.RecordBatch]:
        keys, checks, docs, places, count = np.hstack([_unpack(x, 5)[0] for x in bucket])
        order = np.lexsort((docs, checks, keys))
        new = np.r_[True, (np.diff(keys[order]) != 0) | (np.diff(checks[order]) != 0)]
        gone = order[docs[order] > docs[order][new][np.cumsum(new) - 1]]
        if len(gone):
            yield spans(np.stack([docs[gone], places[gone], count[gone] + window - 1]))

    def judged(bucket: list[bytes]) -> Iterator[pa.RecordBatch]:
        parts = [_unpack(x, 2) for x in bucket]
        docs, places = np.hstack([n for n, _ in parts])
        p = Pieces(b"\n".join([t for _, t in parts]), window)
        at = p.windows[p.repeats(docs)]
        if len(at):
            a, b = runs(at, p.piece[at])
            piece = p.piece[at[a]]
            yield spans(np.stack([docs[piece], places[piece] + at[a] - p.first[piece], b - a + window - 1]))

    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    for (_, kind), group in groupby(rows, lambda row: row[:2]):
        if kind == KNOWN:
            yield from (spans(_unpack(packed, 3)[0]) for *_, packed in group)
        else:
            yield from (judged if kind == STRINGS else judged_hashes)([packed for *_, packed in group])


def packed_windows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW,
                   buckets: int | None = None, most: int = MOST_STRINGS) -> DataFrame:
    """Windows on their way to their buckets: ``bucket, kind, packed``."""
    buckets = buckets or 8 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("doc_id"), text_tag(F.col(text_col)).alias("tag"), F.col(text_col).cast("binary").alias("text"))
    frequent = frequent_keys(texts, lambda text: _keyed_strings(text, window), most)
    return texts.mapInArrow(lambda b: _super_kmers(b, window, buckets, frequent), "bucket int, kind int, packed binary")


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW,
                   buckets: int | None = None, most: int = MOST_STRINGS) -> DataFrame:
    """Spans of words that go: ``doc_id, place, words``.

    ``place`` is the span's first word (from 0) plus a tag of the text in its
    upper bits, which tells rows apart that share an id.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (packed_windows(docs, id_col, text_col, window, buckets, most)
            .repartition(partitions, "bucket").sortWithinPartitions("bucket", "kind")
            .mapInArrow(lambda b: _judge(b, window), "doc_id long, place long, words long"))


def text_tag(text):
    """A number that differs between different texts, in the bits above a word's place."""
    return F.shiftleft(F.xxhash64(text).bitwiseAND(F.lit((1 << 23) - 1)), 40)


@F.arrow_udf(StructType([StructField("text", StringType()), StructField("n_words", LongType()), StructField("n_removed", LongType())]))
def _without_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    out = []
    for text, found in zip(texts, spans):
        words = (text.as_py() or b"").split()
        n = len(words)
        if found.is_valid:
            gone = np.zeros(n, bool)
            for span in found.as_py():
                gone[span["start"]:span["start"] + span["words"]] = True
            words = [words[i] for i in np.flatnonzero(~gone)]
        out.append({"text": b" ".join(words).decode(), "n_words": n, "n_removed": n - len(words)})
    return pa.array(out, pa.struct([("text", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64())]))


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW,
                           buckets: int | None = None, most: int = MOST_STRINGS) -> DataFrame:
    """``docs`` with the repeated words cut, the others joined by single spaces, and ``n_words`` and ``n_removed`` added."""
    below = (1 << 40) - 1
    found, cut = free_name(docs), free_name(docs, "_cut")
    spans = (repeated_spans(docs, id_col, text_col, window, buckets, most)
             .groupBy("doc_id", F.col("place").bitwiseAND(F.lit(~below)).alias("tag"))
             .agg(F.collect_list(F.struct(F.col("place").bitwiseAND(F.lit(below)).alias("start"), "words")).alias("spans"))
             .select(F.struct("*").alias(found)))
    same = (docs[id_col].cast("long") == spans[found]["doc_id"]) & (text_tag(docs[text_col]) == spans[found]["tag"])
    joined = docs.join(spans, same, "left").withColumn(cut, _without_spans(docs[text_col].cast("binary"), F.col(found)["spans"]))
    return with_results(docs, joined, {text_col: F.col(cut)["text"], "n_words": F.col(cut)["n_words"], "n_removed": F.col(cut)["n_removed"]})
