"""Change messages of ``activities``: decoding, row images, replay and snapshot diff.

A message value is a UTF-8 JSON envelope ``{schema, payload: {before, after,
op, ts_ms}}``; only ``payload`` is read. Tombstones (null values), cut values
and heartbeats without payload decode to nulls and are kept as rows until a
step filters them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perkflow import schemas
from perkflow.functions.strictjson import read_json, with_computed
from perkflow.functions.timefmt import micros_to_wall_clock, wall_clock_to_micros

MSG_KEY = ["msg_partition", "msg_offset"]
IMAGE_FIELDS = [f.name for f in schemas.ROW_IMAGE.fields]
OPS = ("r", "c", "u", "d")


def _parsed(changes: DataFrame) -> DataFrame:
    """Messages with ``_json``, the envelope that their value holds and whether it is JSON at all."""
    return with_computed(changes, "_json", read_json(F.col("value").cast("string"), schemas.ENVELOPE))


def cdc_decode(changes: DataFrame) -> DataFrame:
    """``msg_partition, msg_offset, arrived_at, op, ts_ms, before, after`` for every message."""
    payload = F.col("_json.value.payload")
    return _parsed(changes).select(*MSG_KEY, "arrived_at", *[payload[f].alias(f) for f in ("op", "ts_ms", "before", "after")])


def cdc_after_image(decoded: DataFrame) -> DataFrame:
    """The seven ``after`` fields of every message, all null when there is no after image."""
    return decoded.select(*MSG_KEY, *[F.col("after")[f].alias(f) for f in IMAGE_FIELDS])


def cdc_live_rows(decoded: DataFrame) -> DataFrame:
    """Messages carrying an after image (inserts, updates, snapshot reads), whatever ``op`` says."""
    return decoded.where(F.col("after").isNotNull())


def message_kind(changes: DataFrame) -> DataFrame:
    """Each message with ``kind``: tombstone, invalid, no_payload or the payload's op."""
    payload = F.col("_json.value.payload")
    kind = (F.when(F.col("value").isNull(), F.lit("tombstone"))
            .when(~F.col("_json.valid"), F.lit("invalid"))
            .when(payload.isNull(), F.lit("no_payload"))
            .otherwise(payload["op"]))
    return _parsed(changes).select(*MSG_KEY, "arrived_at", kind.alias("kind"))


def image_to_activity(image: Column) -> list[Column]:
    """Activity columns of a row image, dates as zone-less timestamps of the same wall-clock micros."""
    return [image["id"].alias("id"), image["id_employee"].alias("id_employee"), image["id_sport"].alias("id_sport"),
            image["distance"].alias("distance"),
            micros_to_wall_clock(image["start_date"]).alias("start_date"),
            micros_to_wall_clock(image["end_date"]).alias("end_date"),
            image["comment"].alias("comment")]


def activity_to_image(rows: DataFrame) -> Column:
    """A row image struct of an activities row (dates as epoch microseconds)."""
    return F.struct(F.col("id").cast("bigint").alias("id"), F.col("id_employee").cast("bigint").alias("id_employee"),
                    F.col("id_sport").cast("int").alias("id_sport"), F.col("distance").cast("double").alias("distance"),
                    wall_clock_to_micros(F.col("start_date")).alias("start_date"),
                    wall_clock_to_micros(F.col("end_date")).alias("end_date"),
                    F.col("comment").cast("string").alias("comment"))


def latest_events(decoded: DataFrame) -> DataFrame:
    """Per activity id, the last event by ``(ts_ms, msg_partition, msg_offset)``: ``id, op, after, ts_ms, ...``.

    One partial aggregate (``max_by``), so an id with many events, or an
    employee with many ids, is combined map-side. Redelivered copies carry
    the same image and so never change the result.
    """
    ev = decoded.where(F.col("op").isin(*OPS)).withColumn(
        "_id", F.coalesce(F.col("after.id"), F.col("before.id"))).where(F.col("_id").isNotNull())
    order = F.struct("ts_ms", "msg_partition", "msg_offset")
    last = F.max_by(F.struct("op", "after", "ts_ms", "msg_partition", "msg_offset"), order)
    return ev.groupBy(F.col("_id").alias("id")).agg(last.alias("_l")).select(
        "id", "_l.op", "_l.after", "_l.ts_ms", "_l.msg_partition", "_l.msg_offset")


def current_activities(decoded: DataFrame) -> DataFrame:
    """The live table rebuilt from the log: the latest image per id, deleted ids dropped."""
    last = latest_events(decoded).where(F.col("op") != "d")
    return last.select(*image_to_activity(F.col("after")))


def changed_ranges(old: DataFrame, new: DataFrame) -> DataFrame:
    """The ranges of ids whose rows (``range, image``) are not the same in both tables.

    Both tables are summed into one digest per range, the old one with the opposite
    sign. Equal rows cancel out, so a range whose rows are equal ends at zero.
    """
    low = F.lit(0xFFFFFFFF).cast("long")
    hashes = [F.xxhash64("image"), F.xxhash64(F.lit(1), "image")]
    halves = [half for h in hashes for half in (h.bitwiseAND(low), F.shiftright(h, 32))]
    names = [f"h{i}" for i in range(len(halves))]

    def signed(rows: DataFrame, sign: int) -> DataFrame:
        return rows.select("range", F.lit(sign).cast("long").alias("rows"), *[(h * sign).alias(n) for h, n in zip(halves, names)])

    digests = signed(old, -1).unionByName(signed(new, 1)).groupBy("range").agg(*[F.sum(c).alias(c) for c in ["rows", *names]])
    return digests.where(" or ".join(f"{c} <> 0" for c in ["rows", *names])).select("range")


def change_feed(old: DataFrame, new: DataFrame, ids_per_range: int = 256) -> DataFrame:
    """Change events between two activity snapshots keyed by ``id``: ``id, op, before, after``.

    ``c`` only in new, ``d`` only in old, ``u`` when any column differs (null equals null).
    Digests of ``ids_per_range`` neighbouring ids are compared first, so rows are only
    moved and joined where something has changed. Both snapshots are read twice and should be stored.
    """
    def images(rows: DataFrame) -> DataFrame:
        # Rows without an id share a range of their own.
        group = F.coalesce(F.floor(F.col("id") / ids_per_range), F.lit(-(2 ** 62)))
        return rows.select(F.col("id").cast("bigint").alias("id"), group.alias("range"), activity_to_image(rows).alias("image"))

    o, n = images(old), images(new)
    changed = changed_ranges(o, n)
    o = o.join(changed, "range", "left_semi").select(F.col("id").alias("_oid"), F.col("image").alias("before"))
    n = n.join(changed, "range", "left_semi").select(F.col("id").alias("_nid"), F.col("image").alias("after"))
    j = o.join(n, o["_oid"] == n["_nid"], "full_outer")
    op = (F.when(F.col("before").isNull(), F.lit("c")).when(F.col("after").isNull(), F.lit("d"))
          .when(~F.col("before").eqNullSafe(F.col("after")), F.lit("u")))
    return (j.select(F.coalesce("_nid", "_oid").alias("id"), op.alias("op"), "before", "after")
            .where(F.col("op").isNotNull()))


def to_envelope(events: DataFrame, ts_ms: Column) -> DataFrame:
    """Change events as topic messages: ``msg_key`` ``{"id":N}`` and a JSON envelope ``value``."""
    payload = F.struct(F.col("before"), F.col("after"), F.col("op"), ts_ms.alias("ts_ms"))
    return events.select(
        F.to_json(F.struct(F.col("id").alias("id"))).alias("msg_key"),
        F.to_json(F.struct(F.lit(None).cast("string").alias("schema"), payload.alias("payload"))).cast("binary")
        .alias("value"))
