"""Daily feed ingest: validate whole replies, keep activities not stored yet, give them serial ids.

Replies load in order (``fetched_at``, requested employee), and an element is new
unless it is stored or an earlier reply has loaded it. A reply with a new row that
breaks a constraint loads nothing, so whether a reply loads can depend on the ones
before it: a row with an unknown sport does no harm once an earlier reply has
loaded that activity. Only replies that hold such rows are in question. They are
settled in rounds: a reply joins the loaded ones when each of its bad rows was
loaded before it, until no reply joins any more. That gives what taking the
replies one by one gives, since a reply depends on earlier ones only and never
loses its place by more of them loading.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkflow.functions.calendar import ntz_literal
from perkflow.operators import ids as I
from perkflow.operators import quality as Q
from perkflow.session import ensure_checkpoint_dir
from perkflow.sources import feed as FD

ORDER = ["fetched_at", "requested_id_employee", "pos"]
ACTIVITY_COLUMNS = ["id", "id_employee", "id_sport", "distance", "start_date", "end_date", "comment"]
PAIR = ["id_employee", "start_date"]


REPLY = ["fetched_at", "requested_id_employee"]


@dataclass
class IngestResult:
    rows: DataFrame          # new activities with ids
    loads: DataFrame         # per accepted reply: loaded, n_loaded, violation
    rejected: DataFrame      # rejected replies with reason
    gate: DataFrame          # every reply: accepted, reason
    cached: tuple = ()       # inputs kept in memory while the outputs are used

    def release(self) -> None:
        for df in self.cached:
            df.unpersist()


def accepted_elements(judged: DataFrame) -> DataFrame:
    """Elements of the accepted replies, with their dates as timestamps."""
    elements = judged.where("reason is null").select(
        F.col("id_employee").alias("requested_id_employee"), "fetched_at", F.posexplode("elements").alias("pos", "_el"))
    fields = [F.col(f"_el.{f}").alias(f) for f in ("id_employee", "id_sport", "distance", "start_date", "end_date", "comment")]
    return FD.conform_types(elements.select("requested_id_employee", "fetched_at", "pos", *fields))


def stored_pairs(stored: DataFrame, candidates: DataFrame) -> DataFrame:
    """Stored ``(id_employee, start_date)`` from the months in which candidates start.

    The months are worked out first and become ranges of start times, so the scan of
    the stored table skips whatever its statistics place outside them. A candidate with
    an odd date, years away from the others, adds its own month and nothing in between.
    """
    month = F.date_trunc("month", "start_date").cast("timestamp_ntz")
    first_day = ntz_literal(datetime.min)
    months = [r[0] for r in candidates.where(F.col("start_date") >= first_day).select(month).distinct().orderBy(month).collect()]
    ranges: list[list[datetime]] = []
    for start in months:
        end = (start.replace(day=1) + timedelta(days=32)).replace(day=1) if start.year < 9999 else datetime.max
        if ranges and ranges[-1][1] == start:
            ranges[-1][1] = end
        else:
            ranges.append([start, end])
    within = F.col("start_date") < first_day
    for start, end in ranges:
        within = within | ((F.col("start_date") >= ntz_literal(start)) & (F.col("start_date") <= ntz_literal(end)))
    return stored.select(*PAIR).where(within)


def not_stored(candidates: DataFrame, stored: DataFrame) -> DataFrame:
    """Candidates whose ``(id_employee, start_date)`` is not in ``stored``."""
    known = stored_pairs(stored, candidates).toDF("_employee", "_start")
    same = candidates["id_employee"].eqNullSafe(known["_employee"]) & (candidates["start_date"] == known["_start"])
    return candidates.join(known, same, "left_anti")


def new_activities_only(feed: DataFrame, stored: DataFrame) -> DataFrame:
    """Distinct reported keys not stored yet, with how many elements reported each (no validation)."""
    el = FD.conform_types(FD.activity_feed_fetch(feed)).withColumnRenamed("el_id_employee", "id_employee")
    cand = el.where(F.col("id_employee").isNotNull() & F.col("start_date").isNotNull())
    counts = cand.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("n_reports"))
    return not_stored(counts, stored)


def first_per_key(elements: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """The first row of each key in ``order``: one partial aggregate, no per-key sort."""
    others = [c for c in elements.columns if c not in key]
    first = F.min_by(F.struct(*others), F.struct(*order))
    return elements.groupBy(*key).agg(first.alias("_f")).select(*key, "_f.*")


def with_violations(rows: DataFrame, employees: DataFrame, sports: DataFrame, constraints: tuple[str, ...]) -> DataFrame:
    """``rows`` with ``violation``, the first of the ``constraints`` that each breaks."""
    known_employees = employees.select(F.col("id_employee").alias("_e"), F.lit(True).alias("_known_employee"))
    known_sports = sports.select(F.col("id").alias("_s"), F.lit(True).alias("_known_sport"))
    broken = {
        "not_null": F.col("start_date").isNull() | F.col("end_date").isNull(),
        "employee": F.col("id_employee").isNotNull() & F.col("_known_employee").isNull(),
        "sport": F.col("id_sport").isNotNull() & F.col("_known_sport").isNull()}
    violation = F.coalesce(*[F.when(broken[c], F.lit(c)) for c in constraints])
    return (rows.join(known_employees, rows["id_employee"] == F.col("_e"), "left")
            .join(known_sports, rows["id_sport"] == F.col("_s"), "left").select(*rows.columns, violation.alias("violation")))


def discarded_replies(firsts: DataFrame) -> DataFrame:
    """Replies that load nothing, with ``violation``: the first constraint that a new row of theirs breaks.

    ``firsts`` has the first row of each activity in each reply, with ``activity`` and ``violation``.
    """
    ensure_checkpoint_dir(firsts.sparkSession)
    reply = F.struct(*REPLY)
    bad = firsts.where("violation is not null").select(reply.alias("reply"), "activity", "violation").checkpoint()
    if bad.isEmpty():
        return bad.select("reply.*", "violation")
    open_replies = bad.select("reply").distinct()
    # Where the activities in question occur, and which of those replies load in any case.
    seen = firsts.select(reply.alias("reply"), "activity").join(bad.select("activity").distinct(), "activity", "left_semi")
    loaded = seen.join(open_replies, "reply", "left_anti").checkpoint()
    seen = seen.join(open_replies, "reply", "left_semi").checkpoint()
    while not bad.isEmpty():
        since = loaded.groupBy("activity").agg(F.min("reply").alias("since"))
        new = bad.join(since, "activity", "left").where("since is null or since >= reply").drop("since").checkpoint()
        joining = seen.join(new.select("reply").distinct(), "reply", "left_anti").checkpoint()
        bad = new
        if joining.isEmpty():
            break
        loaded = loaded.unionByName(joining).checkpoint()
        seen = seen.join(joining.select("reply").distinct(), "reply", "left_anti").checkpoint()
    order = F.array_position(F.array(*map(F.lit, Q.LOAD_CONSTRAINTS)), F.col("violation"))
    return bad.groupBy("reply").agg(F.min_by("violation", order).alias("violation")).select("reply.*", "violation")


def ingest_activities(feed: DataFrame, stored: DataFrame, employees: DataFrame, sports: DataFrame,
                      constraints: tuple[str, ...] = ("employee",)) -> IngestResult:
    """Load the accepted replies of ``feed`` one after the other, each as a unit under the ``constraints``."""
    judged = Q.judged_replies(feed).persist(StorageLevel.MEMORY_AND_DISK)
    new = not_stored(accepted_elements(judged), stored)
    per_reply = first_per_key(new, [*REPLY, *PAIR], ["pos"])
    firsts = (with_violations(per_reply, employees, sports, constraints).withColumn("activity", F.struct(*PAIR))
              .persist(StorageLevel.MEMORY_AND_DISK))
    discarded = discarded_replies(firsts)

    loadable = firsts.join(discarded, REPLY, "left_anti").drop("activity", "violation")
    numbered = I.assign_serial_ids(first_per_key(loadable, PAIR, ORDER), stored, ORDER)
    rows = numbered.select(*ACTIVITY_COLUMNS, *ORDER)

    n_loaded = rows.groupBy(*REPLY).agg(F.count(F.lit(1)).alias("n"))
    accepted = judged.where("reason is null").select(F.col("id_employee").alias("requested_id_employee"), "fetched_at")
    loads = (accepted.join(discarded, REPLY, "left").join(n_loaded, REPLY, "left")
             .select(F.col("requested_id_employee").alias("id_employee"), "fetched_at", F.col("violation").isNull().alias("loaded"),
                     F.coalesce("n", F.lit(0)).cast("bigint").alias("n_loaded"), "violation"))
    return IngestResult(rows=rows, loads=loads, rejected=Q.rejected_replies(judged), gate=Q.verdicts(judged), cached=(judged, firsts))
