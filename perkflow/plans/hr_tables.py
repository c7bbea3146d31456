"""Stored HR tables: the four label dimensions and the employees, and their update from newer workbooks.

The dimensions are written before anything is joined to them. Spark then knows
how small they are and broadcasts them, so no sheet row or activity is shuffled
on a handful of labels.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkflow.operators import dimensions as D
from perkflow.operators.ids import max_id
from perkflow.plans.normalize import (EMPLOYEE_COLUMNS, NormalizedHR, label_dimensions, normalize_hr,
                                      unresolved_employee_labels)
from perkflow.sources import lake

# Dimension table, label column, and whether a missing label is an entry of its own.
LABELS = [(table, column, True) for column, _, table in D.HR_DIMENSIONS] + [("sports", "sport", False)]


def _store(rows: DataFrame, path: str) -> DataFrame:
    lake.overwrite(rows, path)
    return lake.read(rows.sparkSession, path)


def write_hr_tables(hr: DataFrame, sport_sheet: DataFrame, root: str) -> NormalizedHR:
    """Normalise both sheets into tables under ``root``; the result reads the stored tables."""
    dims = {table: _store(D.as_id_name(dim), f"{root}/{table}")
            for table, dim in label_dimensions(hr, sport_sheet).items()}
    norm = normalize_hr(hr, sport_sheet, dims)
    return replace(norm, employees=_store(norm.employees, f"{root}/employees"))


def write_findings(norm: NormalizedHR, root: str) -> None:
    """Quarantined candidates with the reason, and employees whose labels have no dimension row.

    A candidate is an HR row with one of its sport declarations. Both sides are
    stored as they are, since a key repeated in both sheets would multiply.
    """
    lake.overwrite(norm.quarantine, f"{root}/quarantine/hr_rows")
    lake.overwrite(norm.quarantined_sports, f"{root}/quarantine/sport_declarations")
    lake.overwrite(unresolved_employee_labels(norm), f"{root}/unresolved_labels")


def extend_dimension(stored: DataFrame, rows: DataFrame, column: str, keep_null: bool) -> DataFrame:
    """Stored labels with their ids, then the labels only ``rows`` has, by first row, with the next ids."""
    known = stored.select(F.col("name").alias("_known"))
    labels = D.label_first_rows(rows, column, keep_null)
    new = labels.join(known, labels["name"].eqNullSafe(known["_known"]), "left_anti")
    added = D.number_by_first_row(new).withColumn("id", F.col("id") + F.lit(max_id(stored)))
    return D.as_id_name(stored).unionByName(D.as_id_name(added))


def refresh_employees(hr: DataFrame, sport_sheet: DataFrame, root: str) -> DataFrame:
    """Bring the HR tables under ``root`` up to date with newer sheets; returns every employee and its ``change``.

    ``joined`` employees are new. ``left`` ones are not in the sheet any more and
    ``held`` ones are quarantined in it; both keep their stored values. The others
    are ``changed`` or the ``same``. Labels never change their ids, since the
    benefit rules name some of them. A second run changes no stored value.
    """
    spark = hr.sparkSession
    dims = {}
    for table, column, keep_null in LABELS:
        source = sport_sheet if table == "sports" else hr
        path = f"{root}/{table}"
        dims[table] = _store(extend_dimension(lake.read(spark, path), source, column, keep_null), path)
    norm = normalize_hr(hr, sport_sheet, dims)
    write_findings(norm, root)

    stored = lake.read(spark, f"{root}/employees")
    values = [c for c in EMPLOYEE_COLUMNS if c != "id_employee"]
    old = stored.select("id_employee", F.col("row_no").alias("_old_row"), F.struct(*values).alias("_old"))
    new = norm.employees.select("id_employee", F.col("row_no").alias("_new_row"), F.struct(*values).alias("_new"))
    listed = hr.select("id_employee").distinct().withColumn("_listed", F.lit(True))
    change = (F.when(F.col("_old_row").isNull(), "joined").when(F.col("_listed").isNull(), "left")
              .when(F.col("_new_row").isNull(), "held").when(F.col("_old").eqNullSafe(F.col("_new")), "same")
              .otherwise("changed"))
    kept = F.when(F.col("change").isin("left", "held"), F.col("_old")).otherwise(F.col("_new"))
    # New employees come after all stored ones in order-dependent steps.
    row_no = F.coalesce(F.col("_old_row"), F.col("_new_row") + F.lit(max_id(stored, "row_no")))
    merged = (old.join(new, "id_employee", "full").join(listed, "id_employee", "left").withColumn("change", change)
              .select("id_employee", row_no.alias("row_no"), kept.alias("_kept"), "change")
              .select("row_no", "id_employee", "_kept.*", "change"))
    changes = _store(merged, f"{root}/employee_changes")
    lake.overwrite(changes.drop("change"), f"{root}/employees")
    return changes.select(*EMPLOYEE_COLUMNS, "change")
