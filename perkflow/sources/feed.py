"""Activity feed replies: one JSON array per employee and fetch, made into rows.

A body is parsed once, into values that keep their JSON types. An element field of
another type than expected (``"7"`` for a sport id) reads as null, and its type
tells it from a missing value.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perkflow.config import VALID_SPORT_IDS
from perkflow.functions.strictjson import strict_variant

REPLY_KEY = ["id_employee", "fetched_at"]

_TIME_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2})\z"


def body_elements(body: Column) -> Column:
    """Elements of a JSON array body as variants; null when the body is null, not strict JSON, or not an array."""
    return F.try_variant_get(strict_variant(body), "$", "array<variant>")


def read_element(element: Column) -> Column:
    """The fields of one element, each null unless it has the expected JSON type.

    ``has_sport`` is true for a sport id of any type. An element that is not an
    object has no fields.
    """
    def field(name: str, json_type: str, kind: str) -> Column:
        value = F.try_variant_get(element, f"$.{name}", "variant")
        return F.when(F.schema_of_variant(value).rlike(json_type), F.try_variant_get(element, f"$.{name}", kind)).alias(name)

    sport_type = F.schema_of_variant(F.try_variant_get(element, "$.id_sport", "variant"))
    return F.struct(
        field("id_employee", "^BIGINT", "long"), field("id_sport", "^BIGINT", "int"),
        field("distance", "^(BIGINT|DECIMAL|DOUBLE)", "double"), field("start_date", "^STRING", "string"),
        field("end_date", "^STRING", "string"), field("comment", "^STRING", "string"),
        F.coalesce(sport_type != "VOID", F.lit(False)).alias("has_sport"))


def parse_feed_time(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` (or with ``T``) naming a real time, as a zone-less timestamp, else null.

    The pattern check makes the accepted forms exact; the cast then rejects
    impossible dates and times (month 13, hour 25, 30 February).
    """
    return F.when(text.rlike(_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def parsed_elements(body: Column) -> Column:
    """The elements of a body, each read once."""
    return F.transform(body_elements(body), read_element)


def sport_unexpected(element: Column, valid_ids=VALID_SPORT_IDS) -> Column:
    return element["has_sport"] & (element["id_sport"].isNull() | ~element["id_sport"].isin(*valid_ids))


def bad_time(element: Column, field: str) -> Column:
    return element[field].isNotNull() & parse_feed_time(element[field]).isNull()


def activity_feed_fetch(feed: DataFrame) -> DataFrame:
    """One row per element of each 200 reply whose body is a JSON array; ``pos`` from 0.

    Failed replies give no rows here; :func:`perkflow.operators.quality.validate_replies`
    keeps them for the rejection report.
    """
    elements = (feed.where(F.col("http_status") == 200)
                .select(F.col("id_employee").alias("requested_id_employee"), "fetched_at",
                        F.posexplode(parsed_elements(F.col("body"))).alias("pos", "_el")))
    return elements.select("requested_id_employee", "fetched_at", "pos", F.col("_el.id_employee").alias("el_id_employee"),
                           *[F.col(f"_el.{f}").alias(f) for f in ("id_sport", "distance", "start_date", "end_date", "comment")])


def conform_types(elements: DataFrame) -> DataFrame:
    """Element dates parsed to zone-less timestamps (null when not a real time)."""
    return (elements.withColumn("start_date", parse_feed_time(F.col("start_date")))
            .withColumn("end_date", parse_feed_time(F.col("end_date"))))


def fetch_replies(employee_ids: DataFrame, fetch: Callable[[int], tuple[int, str | None]],
                  fetched_at: Column | None = None) -> DataFrame:
    """Call the feed for each employee on the executors: ``id_employee, fetched_at, http_status, body``.

    ``fetch(id_employee) -> (http_status, body)``; an exception becomes status
    599 with a null body so one failure never stops the others. Store the
    result before using it, since calls are not repeatable.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            statuses, bodies = [], []
            for emp in pdf["id_employee"].tolist():
                try:
                    status, body = fetch(int(emp))
                except Exception:
                    status, body = 599, None
                statuses.append(int(status))
                bodies.append(body)
            yield pd.DataFrame({"id_employee": pdf["id_employee"], "http_status": statuses, "body": bodies})

    out = employee_ids.select("id_employee").mapInPandas(run, "id_employee long, http_status int, body string")
    stamp = fetched_at if fetched_at is not None else F.localtimestamp()
    return out.select("id_employee", stamp.alias("fetched_at"), "http_status", "body")
