"""One refresh for each burst of messages, also when the stream restarts within a burst."""

from __future__ import annotations

from datetime import timedelta
from perkflow.functions.calendar import ntz_literal
from perkflow.session import run_folder
from perkflow.streaming import refresh as R


def rows(df) -> list[tuple]:
    return sorted(tuple(r) for r in df.collect())


def test_a_refresh_waits_for_changed_inputs(spark):
    folder, calls = run_folder(spark, "inputs"), []
    spark.range(3).write.parquet(folder)
    refresh = R.when_changed(spark, [folder], lambda: calls.append(1))
    refresh(), refresh()
    spark.range(1).write.mode("append").parquet(folder)
    refresh(), refresh()
    assert calls == [1, 1]
