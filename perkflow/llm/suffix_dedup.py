"""Removing long byte strings that occur more than once, by suffix arrays.

A byte goes if a string of 200 bytes over it also starts anywhere else, in the
same document or another. Strings are judged on the input texts, as UTF-8.

Step 1 finds candidates: every 200-byte window has an anchor, the 32-byte gram in
it with the smallest hash, and windows whose anchor is unique in the corpus are
unique themselves. Step 2 sends the remaining windows to buckets by anchor, runs
of neighbours packed as one string; repeats within a slice of documents are
settled in place and travel once. Step 3 works within a bucket: strings are cut
into 25-byte blocks counted from their anchors, so equal windows have equal block
borders. A suffix array over the blocks orders them, and windows are equal when
their seven whole blocks start suffixes that agree that far and the bytes left
and right of them agree as well.

Where very many documents have one line in different surroundings, the windows over
it differ but share their anchor, and one bucket would get them all. Such frequent
anchors are found beforehand. Their windows go to buckets by the hash of the whole
window, as 128-bit hashes only, and those with equal hashes are equal.

Defined results: null and short texts have no windows and stay. Ids are whole
numbers; a document without one stays whole and does not count. Rows that share
id and text repeat each other. An empty table gives an empty result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from perkflow.llm.passage_dedup import (BASES, HASHES, KNOWN, MOST_STRINGS, STEP, STRINGS, _pack, _unpack, by_bucket, frequent_keys,
                                        mixed, rolled, rolling_least, runs, text_tag)
from perkflow.llm.suffix_array import suffix_array

LENGTH, GRAM, BLOCK = 200, 32, 25
CORE = LENGTH // BLOCK - 1  # whole blocks in every window
SLICE_BYTES, PIECE_BYTES = 2 << 20, 1 << 20
BYTES = np.random.default_rng(25).integers(1, 2**64, 256, np.uint64)


class Texts:
    """Byte strings side by side, with all windows that lie within one of them."""

    def __init__(self, texts: list[bytes]) -> None:
        self.joined = b"".join(texts)
        sizes = np.array([len(t) for t in texts])
        self.ends = np.cumsum(sizes)
        self.first = self.ends - sizes
        self.hashes = BYTES[np.frombuffer(self.joined, np.uint8)]
        owner = np.repeat(np.arange(len(texts), dtype=np.int32), sizes)[:max(0, len(self.joined) - LENGTH + 1)]
        self.windows = np.flatnonzero(np.arange(len(owner)) + LENGTH <= self.ends[owner])
        self.owner = owner[self.windows]

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Place of each window's anchor, and the anchors' hashes by place."""
        grams = rolled(self.hashes, GRAM, BASES[0])
        low = np.uint64((1 << 24) - 1)  # ties go to the first gram, so the choice depends on the window alone
        least = rolling_least((grams & ~low) | np.arange(len(grams), dtype=np.uint64), LENGTH - GRAM + 1)
        return (least[self.windows] & low).astype(np.int64), grams


def _slices(rows, size: int) -> Iterator[tuple[list[bytes], np.ndarray, np.ndarray]]:
    """Texts, ids and places from ``rows``, about ``size`` bytes at a time; very long texts come in overlapping pieces."""
    texts, docs, places, held = [], [], [], 0
    for doc, place, text in rows:
        for lo in range(0, len(text) - LENGTH + 1, PIECE_BYTES):
            texts.append(text[lo:lo + PIECE_BYTES + LENGTH - 1])
            docs.append(doc)
            places.append(place + lo)
            held += len(texts[-1])
            if held > size:
                yield texts, np.array(docs, np.int64), np.array(places, np.int64)
                texts, docs, places, held = [], [], [], 0
    if texts:
        yield texts, np.array(docs, np.int64), np.array(places, np.int64)


def _values(batches: Iterator[pa.RecordBatch]):
    for batch in batches:
        for row in zip(*batch.columns):
            yield tuple(x.as_py() for x in row)


def _record(names: list[str], columns: list[np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)


def _anchored_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of windows with one anchor; runs whose anchor repeats within the slice are known candidates but for one."""
    for texts, docs, places in _slices(_values(batches), SLICE_BYTES):
        t = Texts(texts)
        anchor, grams = t.anchors()
        a, b = runs(t.windows, anchor)
        gram = grams[anchor[a]]
        order = np.argsort(gram, kind="stable")
        new = np.r_[True, np.diff(gram[order]) != 0]
        copies = np.diff(np.r_[np.flatnonzero(new), len(order)])
        known, several = np.zeros(len(gram), bool), np.zeros(len(gram), bool)
        known[order] = ~new
        several[order] = np.repeat(copies > 1, copies)
        owner = t.owner[a]
        key = gram.view(np.int64)
        # Known candidates need not meet their copies, so they are spread evenly.
        key = np.where(known, mixed((docs[owner] + t.windows[a]).astype(np.uint64) * STEP).view(np.int64), key)
        yield _record(["key", "known", "several", "doc_id", "place", "windows"],
                      [key, known, several, docs[owner], places[owner] + t.windows[a] - t.first[owner], (b - a).astype(np.int32)])


def candidate_runs(texts: DataFrame) -> DataFrame:
    """Runs of windows whose anchor is not unique: ``doc_id, place, windows``; ``texts`` has ``doc_id, tag, text``."""
    found = texts.mapInArrow(_anchored_runs, "key long, known boolean, several boolean, doc_id long, place long, windows int")
    met = F.count(F.lit(1)).over(Window.partitionBy("key"))
    return (found.withColumn("met", met).where("known or several or met > 1").select("doc_id", "place", "windows"))


def _candidate_texts(batches: Iterator[pa.RecordBatch]):
    """The stretches of text that candidate windows cover, one by one."""
    for doc, tag, text, found in _values(batches):
        start = end = None
        for run in sorted(found, key=lambda r: r["start"]):
            if end is not None and run["start"] > end:
                yield doc, tag + start, text[start:end + LENGTH - 1]
                start = None
            start = run["start"] if start is None else start
            end = max(end or 0, run["start"] + run["windows"])
        yield doc, tag + start, text[start:end + LENGTH - 1]


def _keyed_strings(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Anchor and hash of each run of windows."""
    if len(text) < LENGTH:
        return np.empty(0, np.uint64), np.empty(0, np.uint64)
    t = Texts([text])
    anchor, grams = t.anchors()
    a, b = runs(t.windows, anchor)
    whole = rolled(t.hashes, LENGTH, BASES[0])
    return grams[anchor[a]], mixed(whole[a]) + whole[b - 1]


def _packed_strings(batches: Iterator[pa.RecordBatch], buckets: int, frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Strings of neighbouring windows by bucket, and what is already known to go."""
    for texts, docs, places in _slices(_candidate_texts(batches), SLICE_BYTES):
        t = Texts(texts)
        anchor, grams = t.anchors()
        keys = rolled(t.hashes, LENGTH, BASES[0])[t.windows]
        order = np.argsort(keys, kind="stable")
        new = np.r_[True, np.diff(keys[order]) != 0]
        copies = np.diff(np.r_[np.flatnonzero(new), len(order)])
        gone, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
        gone[order] = np.repeat(copies > 1, copies)
        later[order] = ~new
        where = places[t.owner] + t.windows - t.first[t.owner]
        found, packed = [], []
        if gone.any():
            a, b = runs(t.windows[gone], t.owner[gone])
            found.append(int(docs[0] % buckets))
            packed.append((KNOWN, _pack([docs[t.owner[gone][a]], where[gone][a], b - a + LENGTH - 1])))
        left = np.flatnonzero(~later)
        a, b = runs(t.windows[left], anchor[left])
        often = np.isin(grams[anchor[left[a]]], frequent)
        if often.any():
            apart = left[np.repeat(often, b - a)]
            checks = rolled(t.hashes, LENGTH, BASES[1])[t.windows[apart]]
            for number, hashes in by_bucket((keys[apart] % np.uint64(buckets)).astype(np.int64), [
                    keys[apart].view(np.int64), checks.view(np.int64), docs[t.owner[apart]], where[apart]]):
                found.append(number)
                packed.append((HASHES, hashes))
            a, b = a[~often], b[~often]
        a, b = left[a], left[b - 1]
        bucket = (grams[anchor[a]] % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        a, b, bucket = a[order], b[order], bucket[order]
        lo, hi = t.windows[a], t.windows[b] + LENGTH
        numbers = [docs[t.owner[a]], where[a], anchor[a] - lo, hi - lo]
        cuts = np.r_[0, np.flatnonzero(np.diff(bucket)) + 1, len(bucket)] if len(bucket) else [0]
        for i, j in zip(cuts[:-1], cuts[1:]):
            found.append(int(bucket[i]))
            packed.append((STRINGS, _pack([x[i:j] for x in numbers],
                                        b"".join([t.joined[x:y] for x, y in zip(lo[i:j].tolist(), hi[i:j].tolist())]))))
        yield pa.RecordBatch.from_arrays(
            [pa.array(found, pa.int32()), pa.array([k for k, _ in packed], pa.int32()), pa.array([x for _, x in packed], pa.binary())],
            names=["bucket", "kind", "packed"])


def repeated_windows(strings: list[bytes], anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """String and start of each window that another of the given windows equals.

    The strings are distinct; windows can only be equal if they lie alike to
    their strings' anchors.
    """
    sizes = np.array([len(s) for s in strings])
    before = -anchors % BLOCK
    blocks = -(-(before + sizes) // BLOCK)
    first = np.cumsum(blocks) - blocks
    data = np.zeros((int(blocks.sum()), BLOCK), np.uint8)
    within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    data.reshape(-1)[np.repeat(first * BLOCK + before, sizes) + within] = np.frombuffer(b"".join(strings), np.uint8)

    # Hashes of the first r and of the last r bytes of each block.
    coded = BYTES[data]
    heads, tails = np.zeros((2, len(data), BLOCK + 1), np.uint64)
    for r in range(1, BLOCK + 1):
        heads[:, r] = heads[:, r - 1] * BASES[0] + coded[:, r - 1]
        tails[:, r] = tails[:, r - 1] * BASES[1] + coded[:, BLOCK - r]

    # One text of block symbols, with a 0 after each string.
    symbols = np.zeros(len(data) + len(strings), np.int64)
    owner = np.repeat(np.arange(len(strings)), blocks)
    symbols[np.arange(len(data)) + owner] = np.unique(heads[:, BLOCK], return_inverse=True)[1] + 1
    order = np.array(suffix_array(symbols.tolist()))
    ahead = np.r_[symbols, np.zeros(CORE, np.int64)]
    alike = np.ones(len(order) - 1, bool)
    for k in range(CORE):
        alike &= ahead[order[1:] + k] == ahead[order[:-1] + k]
    core = np.empty(len(order), np.uint64)
    core[order] = np.cumsum(np.r_[0, ~alike])

    count = sizes - LENGTH + 1
    string = np.repeat(np.arange(len(strings)), count)
    start = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    byte = before[string] + start
    block = -(-byte // BLOCK)
    rest = BLOCK - (block * BLOCK - byte)  # bytes after the whole blocks; the others are before them
    at = first[string] + block
    keys = (mixed(core[at + string] * STEP) + mixed(heads[at + CORE, rest] + rest.astype(np.uint64)) * BASES[0]
            + mixed(tails[np.maximum(at - 1, 0), BLOCK - rest]) * BASES[1])
    order = np.argsort(keys)
    same = np.diff(keys[order]) == 0
    again = order[np.r_[False, same] | np.r_[same, False]]
    again.sort()
    return string[again], start[again]


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of bytes that go, one bucket at a time; the rows come sorted by bucket and kind."""
    names = ["doc_id", "place", "bytes"]

    def judged_hashes(bucket: list[bytes]) -> Iterator[pa.RecordBatch]:
        keys, checks, docs, places = np.hstack([_unpack(x, 4)[0] for x in bucket])
        order = np.lexsort((checks, keys))
        same = (np.diff(keys[order]) == 0) & (np.diff(checks[order]) == 0)
        again = order[np.r_[False, same] | np.r_[same, False]]
        if len(again):
            yield _record(names, [docs[again], places[again], np.full(len(again), LENGTH)])

    def judged(bucket: list[bytes]) -> Iterator[pa.RecordBatch]:
        numbers, strings = [], []
        for x in bucket:
            table, text = _unpack(x, 4)
            ends = np.cumsum(table[3])
            numbers.append(table)
            strings += [text[i:j] for i, j in zip((ends - table[3]).tolist(), ends.tolist())]
        docs, places, anchors, sizes = np.hstack(numbers)
        copies = Counter(strings)
        whole = np.array([copies[s] > 1 for s in strings])
        if whole.any():
            yield _record(names, [docs[whole], places[whole], sizes[whole]])
        # Strings that share their anchor with another one may share windows; those with copies are only compared with.
        grams = [s[a:a + GRAM] for s, a in zip(strings, anchors.tolist())]
        first = {s: i for i, s in reversed(list(enumerate(strings)))}
        kinds = Counter(grams[i] for i in first.values())
        some = np.array(sorted(i for i in first.values() if kinds[grams[i]] > 1), np.int64)
        if len(some):
            string, start = repeated_windows([strings[i] for i in some], anchors[some])
            a, b = runs(start, string)
            row = some[string[a]] if len(a) else some[:0]
            if len(row):
                yield _record(names, [docs[row], places[row] + start[a], b - a + LENGTH - 1])

    for (_, kind), group in groupby(_values(batches), lambda row: row[:2]):
        if kind == KNOWN:
            yield from (_record(names, list(_unpack(packed, 3)[0])) for *_, packed in group)
        else:
            yield from (judged if kind == STRINGS else judged_hashes)([packed for *_, packed in group])


def _spans_by_text(spans: DataFrame, size: str) -> DataFrame:
    """The spans of each text as one list, with the text's tag taken off the places."""
    below = (1 << 40) - 1
    return (spans.groupBy(F.col("doc_id").alias("_id"), F.col("place").bitwiseAND(F.lit(~below)).alias("_tag"))
            .agg(F.collect_list(F.struct(F.col("place").bitwiseAND(F.lit(below)).alias("start"), size)).alias("_spans")))


def packed_windows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", buckets: int | None = None,
                   most: int = MOST_STRINGS) -> DataFrame:
    """Candidate windows on their way to their buckets: ``bucket, kind, packed``."""
    buckets = buckets or 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    text = F.col(text_col)
    texts = (docs.where(F.col(id_col).isNotNull() & (F.octet_length(text) >= LENGTH))
             .select(F.col(id_col).cast("long").alias("doc_id"), text_tag(text).alias("tag"), text.cast("binary").alias("text")))
    frequent = frequent_keys(texts, _keyed_strings, most)
    runs_found = _spans_by_text(candidate_runs(texts), "windows")
    candidates = (texts.join(runs_found, (F.col("doc_id") == F.col("_id")) & (F.col("tag") == F.col("_tag")))
                  .select("doc_id", "tag", "text", "_spans"))
    return candidates.mapInArrow(lambda b: _packed_strings(b, buckets, frequent), "bucket int, kind int, packed binary")


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", buckets: int | None = None,
                   most: int = MOST_STRINGS) -> DataFrame:
    """Spans of bytes that go, which may overlap: ``doc_id, place, bytes``; ``place`` has a tag of the text in its upper bits."""
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (packed_windows(docs, id_col, text_col, buckets, most)
            .repartition(partitions, "bucket").sortWithinPartitions("bucket", "kind")
            .mapInArrow(_judge, "doc_id long, place long, bytes long"))


@F.arrow_udf(StructType([StructField("kept", BinaryType()), StructField("n_removed", LongType()), StructField("n_spans", LongType())]))
def _without_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    kept, removed, n_spans = [], [], []
    for text, found in zip(texts, spans):
        text, out, end, runs_gone = text.as_py() or b"", [], 0, 0
        last = None
        for span in sorted(found.as_py() or (), key=lambda s: s["start"]):
            if last is None or span["start"] > last:
                out.append(text[end:span["start"]])
                runs_gone += 1
                last = span["start"]
            end = last = max(last, span["start"] + span["bytes"])
        out.append(text[end:])
        kept.append(b"".join(out))
        removed.append(len(text) - len(kept[-1]))
        n_spans.append(runs_gone)
    return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(n_spans, pa.int64())],
                                      names=["kept", "n_removed", "n_spans"])


def cut_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", buckets: int | None = None,
                         most: int = MOST_STRINGS) -> DataFrame:
    """``docs`` with ``kept``, ``n_removed`` and ``n_spans`` added.

    ``kept`` has the bytes that remain. A cut may split a character, so they need
    not be valid UTF-8.
    """
    spans = _spans_by_text(repeated_spans(docs, id_col, text_col, buckets, most), "bytes")
    joined = docs.join(spans, (docs[id_col].cast("long") == spans["_id"]) & (text_tag(docs[text_col]) == spans["_tag"]), "left")
    return (joined.withColumn("_cut", _without_spans(F.col(text_col).cast("binary"), "_spans"))
            .select(*(docs[c] for c in docs.columns), "_cut.*"))
