"""Store bootstrap and history backfill are idempotent: a second run changes nothing."""

import tempfile

from perkflow import jobs
from perkflow.plans.backfill import backfill_history
from perkflow.plans.bootstrap import bootstrap_store
from perkflow.sources.tables import Tables


def test_bootstrap_twice_changes_nothing(spark, small_dir):
    t = Tables(spark, small_dir)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/store"
    first = {r.table_name: r.row_count for r in bootstrap_store(t.hr_sheet, t.sport_sheet, root).collect()}
    second = {r.table_name: r.row_count for r in bootstrap_store(t.hr_sheet, t.sport_sheet, root).collect()}
    assert first == second
    _, norm = jobs._norm(spark, small_dir)
    assert first["employees"] == norm.employees.count()
    assert first["sports"] == norm.dimensions["sports"].count()
    assert first["activities"] == norm.employees.where("id_sport > 0").count() * 22


def test_backfill_second_run_appends_nothing(spark, small_dir):
    t, norm = jobs._norm(spark, small_dir)
    new = backfill_history(norm.employees, t.activities)
    rows = spark.createDataFrame(new.collect(), new.schema)
    ids = [r.id for r in rows.orderBy("id").collect()]
    assert ids == list(range(ids[0], ids[0] + len(ids)))
    assert backfill_history(norm.employees, t.activities.unionByName(rows)).count() == 0
