"""Jobs over a folder of input tables: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` holds one Parquet table per input (``hr_sheet.parquet``,
``activities.parquet``, ...). Jobs that write (lake folders, stores, outboxes)
write under a fresh folder below ``spark.checkpoint.dir`` and return what
they read back.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perkflow.config import BenefitsPolicy
from perkflow.functions import rules
from perkflow.operators import dimensions as D
from perkflow.operators import geo
from perkflow.plans import benefits as B
from perkflow.plans.normalize import normalize_hr as _normalize
from perkflow.sources.tables import Tables

AS_OF = datetime(2025, 1, 1, 0, 0, 0)


def _norm(spark: SparkSession, tables_dir: str):
    t = Tables(spark, tables_dir)
    return t, _normalize(t.hr_sheet, t.sport_sheet)


def _stored_hr(spark: SparkSession, tables_dir: str):
    """The inputs and the HR tables written once, for jobs that read them many times or join large tables to them."""
    from perkflow.plans.hr_tables import write_hr_tables
    from perkflow.session import run_folder
    t = Tables(spark, tables_dir)
    return t, write_hr_tables(t.hr_sheet, t.sport_sheet, run_folder(spark, "hr"))


# ---------------------------------------------------------------- dimensions

def build_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct business unit, commute mode and contract labels with first row and row count."""
    hr = Tables(spark, tables_dir).hr_sheet
    parts = [D.label_first_rows(hr, column).select(F.lit(column).alias("dimension"), "name", "first_row", "n_rows")
             for column, _, _ in D.HR_DIMENSIONS]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def build_sport_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-null sport labels with first row and row count."""
    return D.label_first_rows(Tables(spark, tables_dir).sport_sheet, "sport", keep_null=False)


def first_seen_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids of every label of the four dimensions, by order of first appearance."""
    _, norm = _norm(spark, tables_dir)
    names = [("bu", "business_units"), ("movement_means", "movement_means"),
             ("contract_type", "contract_types"), ("sport", "sports")]
    parts = [norm.dimensions[t].select(F.lit(d).alias("dimension"), "id", "name") for d, t in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def encode_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each HR row with its three label ids."""
    t, norm = _norm(spark, tables_dir)
    dims = {column: norm.dimensions[table] for column, _, table in D.HR_DIMENSIONS}
    return D.encode_hr_labels(t.hr_sheet, dims).select("row_no", "id_bu", "id_movement_means", "id_contract_type")


def fill_missing_sport(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sport sheet row with its sport id, 0 for a declared absence of sport."""
    t, norm = _norm(spark, tables_dir)
    return D.fill_missing_sport(t.sport_sheet, norm.dimensions["sports"])


def attach_declared_sport(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HR rows left-joined to their sport declarations."""
    t, norm = _norm(spark, tables_dir)
    declared = D.fill_missing_sport(t.sport_sheet, norm.dimensions["sports"])
    return (D.attach_declared_sport(t.hr_sheet.select("row_no", "id_employee"), declared)
            .select("row_no", "sport_row_no", "id_employee", "id_sport"))


def normalize_hr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the four dimensions, the employees, the quarantine and the label report; returns the employees."""
    from perkflow.plans.hr_tables import write_findings, write_hr_tables
    from perkflow.session import run_folder
    t, root = Tables(spark, tables_dir), run_folder(spark, "hr")
    norm = write_hr_tables(t.hr_sheet, t.sport_sheet, root)
    write_findings(norm, root)
    return norm.employees_table()


def rename_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newer HR workbook with its French headers mapped to column names."""
    return D.rename_headers(Tables(spark, tables_dir).hr_workbook, D.HR_HEADERS)


def refresh_employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the HR tables of both sheets, then bring them up to date with the newer workbooks."""
    from perkflow.plans.hr_tables import refresh_employees as run, write_hr_tables
    from perkflow.session import run_folder
    t, root = Tables(spark, tables_dir), run_folder(spark, "hr")
    write_hr_tables(t.hr_sheet, t.sport_sheet, root)
    return run(rename_headers(spark, tables_dir), D.rename_headers(t.sport_workbook, D.SPORT_HEADERS), root)


def filter_declared_sport(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees declaring a sport, with that sport."""
    _, norm = _norm(spark, tables_dir)
    return norm.employees.where(F.col("id_sport") > 0).select("id_employee", "id_sport")


def ordered_employee_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employee ids in ascending order with their 1-based position."""
    from perkflow.operators.ids import ordered_positions
    _, norm = _norm(spark, tables_dir)
    return ordered_positions(norm.employees.select("id_employee"), ["id_employee"], "position").select(
        "id_employee", F.col("position").cast("int").alias("position"))


def check_primary_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employee key values that are null or held by more than one candidate."""
    _, norm = _norm(spark, tables_dir)
    return norm.key_counts.where(F.col("id_employee").isNull() | (F.col("n_rows") > 1))


# ---------------------------------------------------------------- benefits

def employees_with_commute(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, norm = _norm(spark, tables_dir)
    return B.employees_with_commute(norm.employees, norm.dimensions["movement_means"])


def drop_private_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.drop_private_columns(employees_with_commute(spark, tables_dir))


def geocode_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return geo.geocode_addresses(t.hr_sheet, t.geocodes)


def route_km(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geo.route_table_km(Tables(spark, tables_dir).routes)


def commute_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, norm = _norm(spark, tables_dir)
    return geo.commute_distance(norm.employees, t.geocodes, t.routes, BenefitsPolicy().office_address)


def trailing_year_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.trailing_year(Tables(spark, tables_dir).activities, AS_OF)


def activity_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, norm = _norm(spark, tables_dir)
    return B.activity_count(norm.employees, t.activities, AS_OF)


def commute_bonus(spark: SparkSession, tables_dir: str) -> DataFrame:
    e = employees_with_commute(spark, tables_dir)
    return e.select("id_employee", rules.commute_bonus(F.col("income"), F.col("id_movement_means")).alias("bonus"))


def commute_anomaly(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, norm = _norm(spark, tables_dir)
    km = geo.commute_distance(norm.employees, t.geocodes, t.routes, BenefitsPolicy().office_address)
    return (norm.employees.select("id_employee", "id_movement_means").join(km, "id_employee", "left")
            .select("id_employee", rules.commute_anomaly(F.col("id_movement_means"),
                                                         F.col("home_office_distance_km")).alias("movement_means_anomaly")))


def extra_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity_count(spark, tables_dir).select(
        "id_employee", rules.extra_days(F.col("n_activities")).alias("extra_days"))


def benefits_frame(spark: SparkSession, tables_dir: str, keep_mode_id: bool = False, as_of: datetime = AS_OF) -> DataFrame:
    t, norm = _norm(spark, tables_dir)
    return B.employee_benefits(norm.employees, norm.dimensions["movement_means"], t.activities, t.geocodes,
                               t.routes, BenefitsPolicy(as_of=as_of), keep_mode_id=keep_mode_id,
                               addresses=t.hr_sheet)


def employee_benefits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benefits table, published by replacing the lake folder, then read back."""
    from perkflow.sources import lake
    from perkflow.session import run_folder
    path = run_folder(spark, "benefits")
    lake.overwrite(benefits_frame(spark, tables_dir), path)
    return lake.read(spark, path)


# ---------------------------------------------------------------- feed and ingest

def _ingested(spark: SparkSession, tables_dir: str, output: str, constraints: tuple[str, ...]) -> DataFrame:
    """One output of an ingest of the whole feed, written so that the ingest can let go of its inputs."""
    from perkflow.plans.ingest import ingest_activities as run
    from perkflow.session import run_folder
    t, norm = _stored_hr(spark, tables_dir)
    result, folder = run(t.feed_responses, t.activities, norm.employees, norm.dimensions["sports"], constraints), run_folder(spark, output)
    try:
        getattr(result, output).write.parquet(folder)
    finally:
        result.release()
    return spark.read.parquet(folder)


def activity_feed_fetch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per element of each 200 reply with an array body."""
    from perkflow.sources.feed import activity_feed_fetch as fetch
    return fetch(Tables(spark, tables_dir).feed_responses)


def conform_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed elements with their date texts parsed to zone-less timestamps."""
    from perkflow.sources import feed as FD
    el = FD.conform_types(FD.activity_feed_fetch(Tables(spark, tables_dir).feed_responses))
    return el.select("requested_id_employee", "fetched_at", "pos", "start_date", "end_date")


def first_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first element of each distinct reply."""
    from perkflow.sources.feed import activity_feed_fetch as fetch
    el = fetch(Tables(spark, tables_dir).feed_responses).where(F.col("pos") == 0)
    return (el.select("requested_id_employee", "fetched_at", "el_id_employee", "start_date")
            .dropDuplicates(["requested_id_employee", "fetched_at"]))


def expect_values_in_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    from perkflow.operators.quality import expect_values_in_set as check
    return check(Tables(spark, tables_dir).feed_responses)


def expect_column_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    from perkflow.operators.quality import expect_column_type as check
    return check(Tables(spark, tables_dir).feed_responses)


def validate_and_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct reply, accepted or rejected with the first rule it breaks.

    The rejected replies are also written, with their reason, to a quarantine folder.
    """
    from perkflow.operators import quality as Q
    from perkflow.session import run_folder
    judged = Q.judged_replies(Tables(spark, tables_dir).feed_responses).persist()
    folder = run_folder(spark, "replies")
    try:
        Q.rejected_replies(judged).write.parquet(f"{folder}/rejected")
        Q.verdicts(judged).write.parquet(f"{folder}/verdicts")
    finally:
        judged.unpersist()
    return spark.read.parquet(f"{folder}/verdicts")


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    from perkflow.operators.quality import check_not_null as check
    return check(Tables(spark, tables_dir).feed_responses)


def guarded_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per accepted reply: whether it loaded, how many new rows, and the first violated constraint."""
    from perkflow.operators.quality import LOAD_CONSTRAINTS
    return _ingested(spark, tables_dir, "loads", LOAD_CONSTRAINTS)


def ingest_activities(spark: SparkSession, tables_dir: str, store_path: str | None = None) -> DataFrame:
    """Append the new activities of the feed to the store at ``store_path`` (a new one by default); returns them."""
    from perkflow.plans.activity_store import ActivityStore, ingest
    from perkflow.session import run_folder
    t, norm = _stored_hr(spark, tables_dir)
    store = ActivityStore(t.activities, store_path or run_folder(spark, "store"))
    run = ingest(store, t.feed_responses, norm.employees, norm.dimensions["sports"])
    return store.appended().where(F.col("run") == run).drop("run")


def nightly_store_runs(spark: SparkSession, tables_dir: str, store_path: str | None = None) -> DataFrame:
    """Backfill and each night's ingest on one store; returns the rows with the run that appended them."""
    from perkflow.plans.activity_store import ActivityStore, nightly_runs
    from perkflow.session import run_folder
    t, norm = _stored_hr(spark, tables_dir)
    store = ActivityStore(t.activities, store_path or run_folder(spark, "store"))
    nightly_runs(store, t.feed_responses, norm.employees, norm.dimensions["sports"])
    return store.appended()


def assign_activity_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ingested(spark, tables_dir, "rows", ("employee",)).select("id", "id_employee", "start_date")


def new_activities_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    from perkflow.plans.ingest import new_activities_only as run
    t = Tables(spark, tables_dir)
    return run(t.feed_responses, t.activities)


def feed_rejection_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    from perkflow.operators.quality import validate_replies
    from perkflow.plans.reports import feed_rejection_report as report
    return report(validate_replies(Tables(spark, tables_dir).feed_responses))


# ---------------------------------------------------------------- change messages

def _decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    from perkflow.operators.cdc import cdc_decode as decode
    return decode(Tables(spark, tables_dir).activity_changes)


def cdc_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _decoded(spark, tables_dir).select("msg_partition", "msg_offset", "op", "ts_ms", "before", "after")


def cdc_after_image(spark: SparkSession, tables_dir: str) -> DataFrame:
    from perkflow.operators.cdc import cdc_after_image as after
    return after(_decoded(spark, tables_dir))


def cdc_live_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    from perkflow.operators.cdc import cdc_live_rows as live
    return live(_decoded(spark, tables_dir)).select("msg_partition", "msg_offset", "op", "ts_ms")


def current_activities(spark: SparkSession, tables_dir: str) -> DataFrame:
    from perkflow.operators.cdc import current_activities as current
    return current(_decoded(spark, tables_dir))


CHANGE_FEED_CUTOFF_MS = 1719792000000  # 2024-07-01 00:00 UTC


def change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events between the replayed table as of mid-2024 and the stored table; envelopes are written too."""
    from perkflow.operators import cdc
    from perkflow.session import run_folder
    folder = run_folder(spark, "change-feed")
    old = cdc.current_activities(_decoded(spark, tables_dir).where(F.col("ts_ms") < CHANGE_FEED_CUTOFF_MS))
    old.write.parquet(f"{folder}/old")
    old = spark.read.schema(old.schema).parquet(f"{folder}/old")
    cdc.change_feed(old, Tables(spark, tables_dir).activities).write.parquet(f"{folder}/events")
    events = spark.read.parquet(f"{folder}/events")
    cdc.to_envelope(events, F.lit(CHANGE_FEED_CUTOFF_MS)).write.parquet(f"{folder}/messages")
    return events


def change_log_daily_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    from perkflow.plans.reports import change_log_daily_stats as report
    return report(Tables(spark, tables_dir).activity_changes)


def late_declarations(spark: SparkSession, tables_dir: str) -> DataFrame:
    from perkflow.plans.reports import late_declarations as report
    return report(_decoded(spark, tables_dir))


def _live(spark: SparkSession, tables_dir: str) -> DataFrame:
    from perkflow.plans.notifications import live_images
    return live_images(_decoded(spark, tables_dir))


def duration_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    from perkflow.functions.timefmt import duration_hours as hours
    return _live(spark, tables_dir).select("msg_partition", "msg_offset",
                                           hours(F.col("start_date"), F.col("end_date")).alias("hours"))


def micros_to_local_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    from perkflow.functions.timefmt import micros_to_local_time as local
    return _live(spark, tables_dir).select("msg_partition", "msg_offset", local(F.col("start_date")).alias("start_local"))


def french_long_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    from perkflow.functions.timefmt import french_long_date as long_date, micros_to_local_time as local
    return _live(spark, tables_dir).select("msg_partition", "msg_offset",
                                           long_date(local(F.col("start_date"))).alias("long_date"))


def _lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    from perkflow.plans.notifications import notification_lookup as lookup
    _, norm = _norm(spark, tables_dir)
    return lookup(_live(spark, tables_dir), norm.employees, norm.dimensions["sports"])


def notification_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _lookup(spark, tables_dir).select("msg_partition", "msg_offset", "first_name", "last_name", "sport", "matched")


def congratulation_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    from perkflow.plans.notifications import with_text
    return with_text(_lookup(spark, tables_dir).where("matched")).select("msg_partition", "msg_offset", "text")


def activity_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the notifier stream over the topic; returns the texts it built and posted."""
    from perkflow.sources import lake
    from perkflow.session import run_folder
    from perkflow.streaming.notifier import run_notifier
    _, norm = _stored_hr(spark, tables_dir)
    root = run_folder(spark, "notifications")
    run_notifier(_changes_stream(spark, tables_dir), norm.employees, norm.dimensions["sports"], f"{root}/outbox",
                 f"{root}/rejects", f"{root}/checkpoints/notifier", texts_path=f"{root}/texts")
    return lake.read(spark, f"{root}/texts")


def enrich_activities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored activities with the sport label in place of the sport id."""
    t, norm = _stored_hr(spark, tables_dir)
    return _enrich(t.activities, norm.dimensions["sports"])


def _enrich(activities: DataFrame, sports: DataFrame) -> DataFrame:
    labels = sports.select(F.col("id").alias("_s"), "name")
    return (activities.join(labels, activities["id_sport"] == labels["_s"], "left")
            .select("id", "id_employee", "name", "distance", "start_date", "end_date", "comment"))


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unresolved references of activities and employees, counted per value."""
    from perkflow.operators.quality import orphans
    t, norm = _norm(spark, tables_dir)
    a = t.activities
    e = norm.employees
    parts = [
        orphans(a, "id_employee", e, "id_employee", "activities.id_employee"),
        orphans(a, "id_sport", norm.dimensions["sports"], "id", "activities.id_sport"),
        orphans(e, "id_bu", norm.dimensions["business_units"], "id", "employees.id_bu"),
        orphans(e, "id_contract_type", norm.dimensions["contract_types"], "id", "employees.id_contract_type"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- history backfill and calendar

def expand_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    from perkflow.plans.backfill import declared_subjects, expand_schedule as expand
    _, norm = _norm(spark, tables_dir)
    return expand(declared_subjects(norm.employees)).select("id_employee", "id_sport", "activity_date")


def default_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    from perkflow.plans.backfill import declared_subjects, default_distance as dist
    from perkflow.config import SeedPolicy
    _, norm = _norm(spark, tables_dir)
    s = declared_subjects(norm.employees)
    return s.select("id_employee", "id_sport", dist(F.col("id_sport")).alias("distance"),
                    F.lit(SeedPolicy().comment).alias("comment"))


def backfill_history(spark: SparkSession, tables_dir: str, store_path: str | None = None) -> DataFrame:
    """Append the seeded sessions not stored yet to the store at ``store_path`` (a new one by default); returns them."""
    from perkflow.plans.activity_store import ActivityStore, backfill
    from perkflow.session import run_folder
    t, norm = _stored_hr(spark, tables_dir)
    store = ActivityStore(t.activities, store_path or run_folder(spark, "store"))
    run = backfill(store, norm.employees)
    return store.appended().where(F.col("run") == run).drop("run")


def union_activity_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored activities stacked with the seeded history batch, duplicates kept."""
    from perkflow.plans.backfill import backfill_history as run
    t, norm = _norm(spark, tables_dir)
    return t.activities.unionByName(run(norm.employees, t.activities))


def _feed_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).feed_responses.select(F.col("fetched_at").cast("date").alias("date_ref")).distinct()


def recurring_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    from perkflow.functions.calendar import recurring_dates
    return _feed_dates(spark, tables_dir).select("date_ref", F.explode(recurring_dates(F.col("date_ref"))).alias("activity_date"))


def schedule_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    from perkflow.functions.calendar import session_bounds
    cal = recurring_calendar(spark, tables_dir)
    start, end = session_bounds(F.col("activity_date"))
    return cal.select("date_ref", "activity_date", start.alias("start_date"), end.alias("end_date"))


def nearest_sunday(spark: SparkSession, tables_dir: str) -> DataFrame:
    from perkflow.functions.calendar import nearest_sunday as sunday
    days = Tables(spark, tables_dir).activities.select(F.col("start_date").cast("date").alias("day")).distinct()
    return days.select("day", sunday(F.col("day")).alias("sunday"))


# ---------------------------------------------------------------- reports

def benefits_by_business_unit(spark: SparkSession, tables_dir: str) -> DataFrame:
    from perkflow.plans.reports import benefits_by_business_unit as report
    t, norm = _norm(spark, tables_dir)
    b = B.employee_benefits(norm.employees, norm.dimensions["movement_means"], t.activities, t.geocodes, t.routes,
                            BenefitsPolicy(as_of=AS_OF), addresses=t.hr_sheet)
    return report(b, norm.employees, norm.dimensions["business_units"])


def commute_anomaly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    from perkflow.plans.reports import commute_anomaly_report as report
    return report(benefits_frame(spark, tables_dir, keep_mode_id=True))


def monthly_activity_by_sport(spark: SparkSession, tables_dir: str) -> DataFrame:
    from perkflow.plans.reports import monthly_activity_by_sport as report
    return report(enrich_activities(spark, tables_dir))


def duplicate_activity_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    from perkflow.plans.reports import duplicate_activity_audit as report
    return report(Tables(spark, tables_dir).activities)


def active_employees_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    from perkflow.plans.reports import active_employees_approx as report
    return report(Tables(spark, tables_dir).activities)


# ---------------------------------------------------------------- streams, sinks and the store

def _changes_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    from perkflow.sources.changes import change_stream_source as source
    from perkflow.sources.tables import stream_location
    path, pattern = stream_location(spark, tables_dir, "activity_changes")
    return source(spark, path=path, file_pattern=pattern)


def _run_lake_stream(spark: SparkSession, tables_dir: str, root: str) -> str:
    from perkflow.streaming.lake_stream import activities_to_lake as run
    _, norm = _stored_hr(spark, tables_dir)
    path = f"{root}/lake/activities"
    run(_changes_stream(spark, tables_dir), norm.dimensions["sports"], path, f"{root}/checkpoints/lake")
    return path


def activities_to_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the change topic into the lake activities folder, then read it back."""
    from perkflow.sources import lake
    from perkflow.session import run_folder
    root = run_folder(spark, "lake-stream")
    return lake.read(spark, _run_lake_stream(spark, tables_dir, root))


def change_stream_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message of the topic exactly once, as raw bytes, via a checkpointed stream."""
    from perkflow.sources import lake
    from perkflow.session import run_folder
    from perkflow.streaming.lake_stream import checkpointed_append
    root = run_folder(spark, "topic-copy")
    checkpointed_append(_changes_stream(spark, tables_dir), f"{root}/messages", f"{root}/checkpoints/reader")
    return lake.read(spark, f"{root}/messages")


def lake_current_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the change stream into the keyed current-activities lake table and read it."""
    from perkflow.session import run_folder
    from perkflow.streaming.upsert import lake_current_upsert as run, read_current
    root = run_folder(spark, "upsert")
    run(_changes_stream(spark, tables_dir), f"{root}/current", f"{root}/checkpoints/upsert")
    return read_current(spark, f"{root}/current")


def quiet_period_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bursts of change messages separated by more than 60 s of quiet."""
    from perkflow.operators.bursts import quiet_period_bursts
    return quiet_period_bursts(Tables(spark, tables_dir).activity_changes)


def lake_stream_with_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lake stream with a benefits refresh per quiet period; returns the benefits after the last refresh."""
    from datetime import timedelta

    from perkflow.session import run_folder
    from perkflow.sources import lake
    from perkflow.sources.tables import table_path
    from perkflow.streaming import refresh as R
    root = run_folder(spark, "lake-refresh")
    t, norm = _stored_hr(spark, tables_dir)
    benefits_path = f"{root}/benefits"
    inputs = [table_path(tables_dir, name) for name in ("hr_sheet", "sport_sheet", "activities", "geocodes", "routes")]
    refresh = R.when_changed(spark, inputs, lambda: lake.overwrite(benefits_frame(spark, tables_dir), benefits_path))
    last = t.activity_changes.agg(F.max("arrived_at")).first()[0]
    R.lake_stream_with_refresh(_changes_stream(spark, tables_dir), norm.dimensions["sports"], root, f"{root}/checkpoints",
                               refresh, now=(last or AS_OF) + timedelta(minutes=2))
    return lake.read(spark, benefits_path)


def burst_refresh_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the topic into the lake and log the benefits refresh that follows each burst of messages."""
    from perkflow.session import run_folder
    from perkflow.streaming.burst_log import burst_refresh_log as run
    t, norm = _stored_hr(spark, tables_dir)
    root = run_folder(spark, "burst-log")
    return run(_changes_stream(spark, tables_dir), norm.dimensions["sports"], norm.employees, t.activities,
               f"{root}/lake", f"{root}/checkpoints/lake")


def streaming_feed_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest landed feed replies as a stream; returns the appended activities."""
    from perkflow import schemas
    from perkflow.sources import lake
    from perkflow.session import run_folder
    from perkflow.sources.tables import stream_location
    from perkflow.streaming.feed_stream import streaming_feed_ingest as run
    t, norm = _stored_hr(spark, tables_dir)
    root = run_folder(spark, "feed-stream")
    path, pattern = stream_location(spark, tables_dir, "feed_responses")
    stream = spark.readStream.schema(schemas.FEED_RESPONSES).option("pathGlobFilter", pattern).parquet(path)
    run(stream, t.activities, norm.employees, norm.dimensions["sports"], f"{root}/activities_appended",
        f"{root}/rejected_replies", f"{root}/checkpoints/feed")
    return lake.read(spark, f"{root}/activities_appended")


def notification_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the notifier stream; returns the outbox with one send status per text."""
    from perkflow.sources import lake
    from perkflow.session import run_folder
    from perkflow.streaming.notifier import run_notifier
    _, norm = _stored_hr(spark, tables_dir)
    root = run_folder(spark, "notifier")
    run_notifier(_changes_stream(spark, tables_dir), norm.employees, norm.dimensions["sports"], f"{root}/outbox",
                 f"{root}/rejects", f"{root}/checkpoints/notifier")
    return lake.read(spark, f"{root}/outbox")


def lake_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A lake folder first holding lake activities, replaced by the benefits table."""
    from perkflow.sources import lake
    from perkflow.session import run_folder
    root = run_folder(spark, "overwrite")
    path = _run_lake_stream(spark, tables_dir, root)
    lake.overwrite(benefits_frame(spark, tables_dir), path)
    return lake.read(spark, path)


def publish_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the lake activities and benefits folders as ``activities`` and ``benefits``."""
    from perkflow import schemas
    from perkflow.sources import lake
    from perkflow.session import run_folder
    root = run_folder(spark, "publish")
    acts = _run_lake_stream(spark, tables_dir, root)
    ben = f"{root}/lake/benefits"
    lake.overwrite(benefits_frame(spark, tables_dir), ben)
    lake.publish(spark, "activities", acts, [f.name for f in schemas.LAKE_ACTIVITIES.fields])
    lake.publish(spark, "benefits", ben, [f.name for f in schemas.BENEFITS.fields])
    a = spark.table("activities").agg(F.count(F.lit(1)).alias("row_count")).select(F.lit("activities").alias("name"), "row_count")
    b = spark.table("benefits").agg(F.count(F.lit(1)).alias("row_count")).select(F.lit("benefits").alias("name"), "row_count")
    return a.unionByName(b)


def bootstrap_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First run into an empty store: tables, dimensions, employees, seeded history; row counts after."""
    from perkflow.plans.bootstrap import bootstrap_store as run
    from perkflow.session import run_folder
    t = Tables(spark, tables_dir)
    return run(t.hr_sheet, t.sport_sheet, run_folder(spark, "store"))


def workbook_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HR sheet rows with the declared schema and their sheet position."""
    return Tables(spark, tables_dir).hr_sheet


def overlapping_activities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activities that one employee claims to have done at the same time."""
    from perkflow.plans.entitlements import overlapping_activities as report
    return report(Tables(spark, tables_dir).activities)


def extra_days_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gains and losses of extra leave days per month of the last two years."""
    from datetime import date

    from perkflow.plans.entitlements import extra_days_changes as report
    t, norm = _norm(spark, tables_dir)
    return report(norm.employees, t.activities, date(AS_OF.year - 2, 1, 1), AS_OF.date())


def policy_what_if(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost and reach of the benefits under other policy settings."""
    from perkflow.plans.entitlements import policy_what_if as report
    t, norm = _norm(spark, tables_dir)
    policy = BenefitsPolicy(as_of=AS_OF)
    return report(B.benefit_inputs(norm.employees, norm.dimensions["movement_means"], t.activities, t.geocodes, t.routes,
                                   policy, addresses=t.hr_sheet), policy)


def payroll_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extra leave days decided wrongly at the payroll dates from February 2024 to January 2025."""
    from datetime import date

    from perkflow.plans.payroll import payroll_corrections as report
    _, norm = _stored_hr(spark, tables_dir)
    dates = [date(2024, month, 1) for month in range(2, 13)] + [AS_OF.date()]
    return report(norm.employees, _decoded(spark, tables_dir), dates)


def live_activity_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing-year activities of every employee, counted from the change topic as it arrives."""
    from perkflow.session import run_folder
    from perkflow.streaming.activity_counts import follow_activity_counts, trailing_year_counts
    _, norm = _stored_hr(spark, tables_dir)
    root = run_folder(spark, "activity-counts")
    follow_activity_counts(_changes_stream(spark, tables_dir), f"{root}/counts", f"{root}/checkpoint")
    return trailing_year_counts(norm.employees, f"{root}/counts", AS_OF.date())


def merge_commute_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees whose commute mode was only a second spelling of another, with their benefits before and after."""
    from perkflow.plans.commute_modes import merge_commute_spellings as run
    from perkflow.session import run_folder
    t, norm = _stored_hr(spark, tables_dir)
    return run(norm.employees, norm.dimensions["movement_means"], t.geocodes, t.routes, run_folder(spark, "commute-modes"))
