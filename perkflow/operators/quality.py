"""Table checks: reply validation suites, key, reference and not-null constraints.

Reply checks run as array expressions on each reply row, so validating a
reply needs no shuffle however many elements it holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perkflow.functions.strictjson import with_computed
from perkflow.sources import feed as FD

# Reply rules in the order they are checked; the first broken one is reported.
REPLY_RULES = ("status", "body", "sport", "date")

# Load constraints in the order they are checked.
LOAD_CONSTRAINTS = ("not_null", "employee", "sport")


def distinct_replies(feed: DataFrame) -> DataFrame:
    """One row per ``(id_employee, fetched_at)``; rows equal on that key are copies."""
    return feed.dropDuplicates(FD.REPLY_KEY)


def reply_checks(feed: DataFrame) -> DataFrame:
    """Distinct replies with their elements and, for each rule, the number of elements that break it."""
    replies = with_computed(distinct_replies(feed), "elements", FD.parsed_elements(F.col("body")))

    def count(broken) -> Column:
        return F.size(F.filter("elements", broken)).cast("bigint")

    return replies.select(
        "*", (F.col("http_status") == 200).alias("status_ok"), F.col("elements").isNotNull().alias("body_ok"),
        count(lambda e: FD.sport_unexpected(e)).alias("unexpected_count"),
        count(lambda e: FD.bad_time(e, "start_date")).alias("bad_start"),
        count(lambda e: FD.bad_time(e, "end_date")).alias("bad_end"),
        count(lambda e: e["start_date"].isNull() | e["end_date"].isNull()).alias("null_dates"))


def expect_values_in_set(feed: DataFrame) -> DataFrame:
    """Per 200 reply with an array body: sport ids outside 1..15 (nulls ignored)."""
    c = reply_checks(feed).where(F.col("status_ok") & F.col("body_ok"))
    return c.select(*FD.REPLY_KEY, "unexpected_count", (F.col("unexpected_count") == 0).alias("success"))


def expect_column_type(feed: DataFrame) -> DataFrame:
    """Per 200 reply with an array body: non-null date texts that are not valid timestamps."""
    c = reply_checks(feed).where(F.col("status_ok") & F.col("body_ok"))
    return c.select(*FD.REPLY_KEY, "bad_start", "bad_end",
                    ((F.col("bad_start") + F.col("bad_end")) == 0).alias("success"))


def judged_replies(feed: DataFrame) -> DataFrame:
    """Distinct replies as they came, with their parsed ``elements`` and ``reason``, the first rule that each breaks."""
    reason = (F.when(~F.coalesce(F.col("status_ok"), F.lit(False)), F.lit("status"))
              .when(~F.col("body_ok"), F.lit("body"))
              .when(F.col("unexpected_count") > 0, F.lit("sport"))
              .when((F.col("bad_start") + F.col("bad_end") + F.col("null_dates")) > 0, F.lit("date")))
    return with_computed(reply_checks(feed), "reason", reason).select(*feed.columns, "elements", "reason")


def verdicts(judged: DataFrame) -> DataFrame:
    """``id_employee, fetched_at, accepted, reason`` of judged replies."""
    return judged.select(*FD.REPLY_KEY, F.col("reason").isNull().alias("accepted"), "reason")


def validate_replies(feed: DataFrame) -> DataFrame:
    """Every distinct reply with ``accepted`` and ``reason``, the first rule it breaks."""
    return verdicts(judged_replies(feed))


def rejected_replies(judged: DataFrame) -> DataFrame:
    """The replies that break a rule, as they came, with the reason."""
    return judged.where(F.col("reason").isNotNull()).drop("elements")


def check_not_null(feed: DataFrame) -> DataFrame:
    """One row per element and date column whose value is null."""
    el = FD.activity_feed_fetch(distinct_replies(feed))
    cols = [F.struct(F.lit(c).alias("column_name"), F.col(c).isNull().alias("missing")) for c in ("start_date", "end_date")]
    return (el.select(F.col("requested_id_employee").alias("id_employee"), "fetched_at", "pos",
                      F.explode(F.array(*cols)).alias("_c"))
            .where("_c.missing").select("id_employee", "fetched_at", "pos", F.col("_c.column_name").alias("column_name")))


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_key: str, reference: str) -> DataFrame:
    """Non-null child values without a parent row, counted per value.

    Child rows are counted per value before the anti-join, so a value held by
    many rows is a single row when it meets the parent.
    """
    counts = (child.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value"))
              .agg(F.count(F.lit(1)).alias("n_rows")))
    keys = parent.select(F.col(parent_key).alias("value")).where(F.col("value").isNotNull()).distinct()
    return (counts.join(keys, "value", "left_anti")
            .select(F.lit(reference).alias("reference"), F.col("value").cast("bigint").alias("value"), "n_rows"))
