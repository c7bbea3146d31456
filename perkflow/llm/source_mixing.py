"""Mixing document sources to target weights along a curriculum.

Each source has a weight that changes linearly over the training run. The
integral of that schedule is the source's share of all words; a share beyond
``max_repeats`` times what the source holds is passed on to the other sources
by weight. Within a source, documents queue in a fixed pseudo-random order, and
the source's demand is served from that queue, pass after pass. The document at
a given place of the queue is due when the integrated schedule reaches that
place; inverting the integral gives its training position between 0 and 1.

The running word count of a queue is a two-level sum: within about sqrt(rows)
hash buckets a source, then over the buckets. No source, however large, is
handled in one task.

Defined results: a null text has no words; a null source is a source of its own,
the last one. A source without words gets none. Rows repeated with the same id
queue as separate documents. An empty table gives an empty result. The order
depends only on ids and sizes, so reruns agree.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perkflow.session import ensure_checkpoint_dir

# Start and end weight of the first, second and third source, repeating; the means are 5, 2 and 1.
CURRICULUM = ((6.0, 4.0), (2.0, 2.0), (0.5, 1.5))


def word_count(text: Column) -> Column:
    """Number of runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, curriculum=CURRICULUM, max_repeats: int = 3) -> DataFrame:
    """Per source: ``key, source_size, ramp, target, demand`` (words) from ``sizes`` (``key, size``).

    Shares are filled like vessels from one level: a source takes ``level * weight``
    words or its limit, whichever is less. With sources in order of limit by
    weight, the level is the largest of the levels at which each would be the
    first one below its limit. Only the per-source totals are ordered here.
    """
    slot = (F.row_number().over(Window.orderBy("key")) - 1) % len(curriculum) + 1
    starts, ends = (F.array(*(F.lit(float(w[i])) for w in curriculum)) for i in (0, 1))
    before = Window.orderBy("fill", "key").rowsBetween(Window.unboundedPreceding, -1)
    onwards = Window.orderBy("fill", "key").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    target = F.least(F.col("limit").cast("double"), F.col("level") * F.col("weight"))
    return (sizes.groupBy("key").agg(F.sum("size").alias("source_size"))
            .withColumn("slot", slot)
            .withColumn("first", F.element_at(starts, F.col("slot")))
            .withColumn("last", F.element_at(ends, F.col("slot")))
            .withColumn("weight", (F.col("first") + F.col("last")) / 2)
            .withColumn("ramp", (F.col("last") - F.col("first")) / (F.col("last") + F.col("first")))
            .withColumn("limit", F.col("source_size") * max_repeats)
            .withColumn("fill", F.col("limit") / F.col("weight"))
            .withColumn("left", F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0)))
            .withColumn("level", F.max(F.col("left") / F.sum("weight").over(onwards)).over(everything))
            .select("key", "source_size", "ramp", target.alias("target"),
                    F.round(target).cast("bigint").alias("demand")))


def position_of(place: Column, ramp: Column) -> Column:
    """Training position at which a linear schedule has served the fraction ``place`` of its demand.

    The integral of the schedule up to t is (1 - ramp) t + ramp t^2.
    """
    return 2 * place / ((1 - ramp) + F.sqrt((1 - ramp) * (1 - ramp) + 4 * ramp * place))


def described(id_col: str, text_col: str, source_col: str) -> list[Column]:
    """What a queue needs to know of a document: ``doc_id, text_hash, size, key``."""
    source = F.col(source_col).cast("string")
    return [F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash"), word_count(F.col(text_col)).alias("size"),
            F.struct(source.isNull().alias("absent"), F.coalesce(source, F.lit("")).alias("name")).alias("key")]


def queued(rows: DataFrame, sized: DataFrame, curriculum=CURRICULUM, max_repeats: int = 3) -> DataFrame:
    """``rows`` with their place in the queue of their source and the words ``taken`` from each.

    Both tables hold the described columns of all documents; ``rows`` may have more.
    """
    buckets = max(1, math.isqrt(sized.count()))
    shuffled = F.xxhash64("doc_id", "size")
    # Known to be never null: a filter on null buckets would count the words of each text once more.
    bucket = F.coalesce(F.pmod(shuffled, F.lit(buckets)), F.lit(0))
    earlier = Window.partitionBy("key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (sized.groupBy("key", bucket.alias("bucket")).agg(F.sum("size").alias("words"))
               .withColumn("bucket_start", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
               .join(source_targets(sized, curriculum, max_repeats), "key").drop("words"))
    queue = Window.partitionBy("key", "bucket").orderBy("shuffled", "doc_id", "size", "text_hash")
    ahead = F.sum("size").over(queue.rowsBetween(Window.unboundedPreceding, -1))
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("demand") / F.col("source_size"))).otherwise(0)
    rest = F.col("demand") - F.col("passes") * F.col("source_size") - F.col("queue_start")
    return (rows.withColumns({"shuffled": shuffled, "bucket": bucket})
            .withColumns({"ahead": F.coalesce(ahead, F.lit(0)), "number": F.row_number().over(queue)})
            .join(offsets, ["key", "bucket"])
            .withColumns({"queue_start": F.col("bucket_start") + F.col("ahead"), "passes": passes.cast("bigint")})
            .withColumn("taken", (F.col("passes") * F.col("size") + F.greatest(F.lit(0), F.least("size", rest))).cast("bigint")))


def mix_sources(docs: DataFrame, curriculum=CURRICULUM, max_repeats: int = 3, id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Per document: ``doc_id, text_hash, size, source_size, target, taken, queue_start, demand, ramp``.

    ``taken`` counts the words the mix takes from the document, repeats
    included; the document at which a source's demand ends is taken in part.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sized = docs.select(*described(id_col, text_col, source_col)).checkpoint()
    return queued(sized, sized, curriculum, max_repeats).select(
        "doc_id", "text_hash", "size", "source_size", "target", "taken", "queue_start", "demand", "ramp")


def training_order(mixed: DataFrame) -> DataFrame:
    """``mixed`` with a row per time the mix takes a document, and its ``repeat, words, position``.

    A document that is not taken keeps one row, without repeat and position.
    """
    times = F.ceil(F.col("taken") / F.col("size")).cast("int")
    start = F.col("repeat") * F.col("source_size") + F.col("queue_start")
    words = F.least("size", F.col("taken") - F.col("repeat") * F.col("size"))
    return (mixed.select("*", F.explode_outer(F.when(F.col("taken") > 0, F.sequence(F.lit(0), times - 1))).alias("repeat"))
            .withColumns({"words": F.when(F.col("repeat").isNull(), 0).otherwise(words),
                          "position": F.when(F.col("repeat").isNotNull(), position_of(start / F.col("demand"), F.col("ramp")))}))


def mixed_documents(docs: DataFrame, curriculum=CURRICULUM, max_repeats: int = 3, id_col: str = "doc_id",
                    text_col: str = "text", source_col: str = "source", account_col: str | None = None) -> DataFrame:
    """``docs`` in training order, with ``mix_repeat``, ``mix_words`` and ``mix_position`` added.

    A document that the mix takes several times has a row for each; ``mix_words``
    is how many of its words that row contributes. ``docs`` is read twice and must
    give the same rows each time.

    With ``account_col``, documents that the mix leaves out follow at the end with
    no words, and a struct of that name tells the document's ``size``, the
    ``source_size`` and ``target`` of its source, and its place in the queue, which
    no other row shares.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    about = described(id_col, text_col, source_col)
    rows = docs.select(F.struct("*").alias("doc"), *about)
    order = training_order(queued(rows, docs.select(*about).checkpoint(), curriculum, max_repeats))
    results = {"mix_repeat": F.col("repeat"), "mix_words": F.col("words"), "mix_position": F.col("position")}
    if account_col:
        results[account_col] = F.struct("size", "source_size", "target", "key", "bucket", "number")
    else:
        order = order.where("taken > 0")
    return (order.orderBy(F.col("position").asc_nulls_last(), "doc_id", "repeat")
            .select(*(results.get(c, F.col("doc")[c]).alias(c) for c in docs.columns),
                    *(value.alias(c) for c, value in results.items() if c not in docs.columns)))
