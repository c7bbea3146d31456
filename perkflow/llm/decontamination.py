"""Removing benchmark text from training documents.

Words are runs of ASCII letters and digits and of any non-ASCII characters,
with A-Z read as a-z. A benchmark item is represented by its windows of 13
consecutive words; an item of fewer words is one window. The distinct windows
form a hash set that is sent to every executor while it stays below a checked
size, and is joined by shuffle beyond it. Documents are scanned window by
window; a hash hit counts only when the words are equal.

Defined results: a null text has no words and no hits. Rows that share id and
text count as one document. A null benchmark item id still marks words, but is
not listed. Empty tables give no rows, or no hits. Other columns are not read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perkflow.llm.tables import free_name, with_results

WINDOW = 13
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_SEPARATORS = r"\x00-\x2F\x3A-\x60\x7B-\x7F"
_RAW_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"


def words_of(text: Column) -> Column:
    """The words of a text, A-Z lower-cased; none for null."""
    lowered = F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER)
    return F.array_remove(F.split(lowered, f"[{_SEPARATORS}]+"), "")


def benchmark_windows(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text",
                      window: int = WINDOW) -> DataFrame:
    """Distinct windows of the benchmark: ``length, hash, window`` and the ``items`` that hold them."""
    items = (benchmark.select(F.col(id_col).cast("string").alias("item"), words_of(F.col(text_col)).alias("words"))
             .where(F.size("words") > 0)
             .withColumn("length", F.least(F.size("words"), F.lit(window))))
    starts = F.sequence(F.lit(1), F.size("words") - F.col("length") + 1)
    return (items.select("item", "length", "words", F.explode(starts).alias("start"))
            .select("item", "length", F.slice("words", F.col("start"), F.col("length")).alias("window"))
            .groupBy("length", F.xxhash64("window").alias("hash"), "window")
            .agg(F.collect_set("item").alias("items")))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW,
                   max_broadcast_windows: int = 500_000) -> DataFrame:
    """Per document: ``doc_id, text_hash, n_words, n_hit, items, spans``.

    ``spans`` lists each hit window as its first word (from 0) and its length;
    ``n_hit`` counts the words that any of them covers; ``items`` are the sorted
    ids of the benchmark items whose windows occur.
    """
    windows = benchmark_windows(benchmark, item_col, item_text_col, window)
    sizes = {r["length"]: r["count"] for r in windows.groupBy("length").count().collect()}
    lengths = sorted(sizes) or [window]
    if sum(sizes.values()) <= max_broadcast_windows:
        windows = F.broadcast(windows)
    scanned = (docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash"),
                           words_of(F.col(text_col)).alias("words"))
               .withColumn("n_words", F.size("words"))
               .withColumn("start", F.explode(F.sequence(F.lit(0), F.greatest(F.lit(0), F.col("n_words") - lengths[0])))))
    if len(lengths) > 1:
        scanned = scanned.withColumn("length", F.explode(F.array(*map(F.lit, lengths))))
    else:
        scanned = scanned.withColumn("length", F.lit(lengths[0]))
    # Rows carry their window, never the whole text. The join sees the hash alone,
    # one number; the words are compared for its few hits.
    found = (scanned.select("doc_id", "text_hash", "n_words", "start", "length",
                            F.slice("words", F.col("start") + 1, F.col("length")).alias("here"))
             .withColumn("here_hash", F.xxhash64("here"))
             .join(windows.drop("length"), F.col("here_hash") == F.col("hash"), "left")
             # Near the end of a document a window is cut short, and is none.
             .withColumn("hit", F.coalesce((F.col("start") + F.col("length") <= F.col("n_words"))
                                           & (F.col("here") == F.col("window")), F.lit(False)))
             .where(F.col("hit") | (F.col("start") == 0)))
    span = F.when(F.col("hit"), F.struct("start", "length"))
    items = F.when(F.col("hit"), F.col("items"))
    covered = F.aggregate(
        F.col("spans"), F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, s: F.struct((a["n"] + F.greatest(F.lit(0), s["start"] + s["length"] - F.greatest(s["start"], a["end"]))).alias("n"),
                              F.greatest(a["end"], s["start"] + s["length"]).alias("end")),
        lambda a: a["n"])
    return (found.groupBy("doc_id", "text_hash")
            .agg(F.max("n_words").cast("bigint").alias("n_words"), F.sort_array(F.collect_set(span)).alias("spans"),
                 F.sort_array(F.array_distinct(F.flatten(F.collect_set(items)))).alias("items"))
            .select("doc_id", "text_hash", "n_words", covered.cast("bigint").alias("n_hit"), "items", "spans"))


def contaminated(hits: int | Column = None, words: int | Column = None) -> Column:
    """Whether at least a twentieth of a document's words, and at least one, are hit."""
    hits = F.col("n_hit") if hits is None else hits
    words = F.col("n_words") if words is None else words
    return (hits > 0) & (20 * hits >= words)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      **options) -> DataFrame:
    """``docs`` without its contaminated documents."""
    bad = (benchmark_hits(docs, benchmark, id_col, text_col, **options).where(contaminated())
           .select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")))
    return docs.join(bad, docs[id_col].eqNullSafe(bad["_id"]) & (F.xxhash64(docs[text_col]) == bad["_hash"]), "left_anti")


def cut_hit_spans(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  **options) -> DataFrame:
    """``docs`` with every hit word removed from its text, together with the separators that follow it."""
    found = free_name(docs)
    hits = (benchmark_hits(docs, benchmark, id_col, text_col, **options).where("n_hit > 0")
            .select(F.struct("doc_id", "text_hash", "spans").alias(found)))
    pieces = F.regexp_extract_all(docs[text_col], F.lit(f"[^{_RAW_SEPARATORS}]+[{_RAW_SEPARATORS}]*"), F.lit(0))
    lead = F.regexp_extract(docs[text_col], f"^[{_RAW_SEPARATORS}]*", 0)
    spans = F.col(found)["spans"]
    kept = F.filter(pieces, lambda p, i: ~F.exists(spans, lambda s: (i >= s["start"]) & (i < s["start"] + s["length"])))
    same = docs[id_col].eqNullSafe(hits[found]["doc_id"]) & (F.xxhash64(docs[text_col]) == hits[found]["text_hash"])
    return with_results(docs, docs.join(hits, same, "left"), {
        text_col: F.when(spans.isNull(), docs[text_col]).otherwise(F.concat(lead, F.array_join(kept, "")))})
