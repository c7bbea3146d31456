"""HR normalisation: two sheets become four label dimensions and ``employees``.

Employee candidates are HR rows joined to every sport declaration of the same
id. A key that is null, or held by more than one candidate, is quarantined
with all its candidates. Key counts are aggregated first and only keys with a
single candidate are joined, so a key repeated many times never fans out.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perkflow.operators import dimensions as D

EMPLOYEE_COLUMNS = [
    "id_employee", "last_name", "first_name", "birth_date", "hire_date", "income", "vacation_days",
    "address", "id_bu", "id_movement_means", "id_contract_type", "id_sport",
]


@dataclass
class NormalizedHR:
    """Outputs of :func:`normalize_hr`.

    ``employees`` keeps ``row_no`` (the HR sheet position) for order-dependent
    steps downstream; :meth:`employees_table` gives the stored columns.
    """

    dimensions: dict[str, DataFrame]   # business_units, movement_means, contract_types, sports: id, name
    employees: DataFrame
    quarantine: DataFrame              # rejected HR rows with reason and candidate count
    key_counts: DataFrame              # candidates per id_employee value
    quarantined_sports: DataFrame      # sport declarations of the rejected keys

    def employees_table(self) -> DataFrame:
        return self.employees.select(*EMPLOYEE_COLUMNS)

    def dimension_table(self, name: str) -> DataFrame:
        return D.as_id_name(self.dimensions[name])


def label_dimensions(hr: DataFrame, sport_sheet: DataFrame) -> dict[str, DataFrame]:
    """The four dimensions by table name, labels numbered by first row."""
    dims = {table: D.label_dimension(hr, column, keep_null=True) for column, _, table in D.HR_DIMENSIONS}
    return dims | {"sports": D.sport_dimension(sport_sheet)}


def candidate_counts(hr: DataFrame, declared: DataFrame) -> DataFrame:
    """Number of employee candidates per ``id_employee`` value, null being one value.

    A candidate is an HR row times each declaration of its id (or the row alone
    without one), so the count is a product of two per-key counts.
    """
    h = hr.groupBy("id_employee").agg(F.count(F.lit(1)).alias("n_hr"))
    s = declared.groupBy(F.col("id_employee").alias("_sid")).agg(F.count(F.lit(1)).alias("n_sport"))
    j = h.join(s, h["id_employee"].eqNullSafe(s["_sid"]), "left")
    return j.select("id_employee",
                    (F.col("n_hr") * F.greatest(F.coalesce(F.col("n_sport"), F.lit(0)), F.lit(1))).alias("n_rows"))


def normalize_hr(hr: DataFrame, sport_sheet: DataFrame, dimensions: dict[str, DataFrame] | None = None) -> NormalizedHR:
    """Normalise both sheets, with the ids of ``dimensions`` where the labels are numbered already."""
    named = dimensions or label_dimensions(hr, sport_sheet)
    dims = {column: named[table] for column, _, table in D.HR_DIMENSIONS}
    declared = D.fill_missing_sport(sport_sheet, named["sports"])

    counts = candidate_counts(hr, declared)
    single = counts.where(F.col("id_employee").isNotNull() & (F.col("n_rows") == 1)).select("id_employee")

    encoded = D.encode_hr_labels(hr, dims)
    kept = encoded.join(single, "id_employee", "left_semi")
    decl = declared.select(F.col("id_employee"), F.col("id_sport")).join(single, "id_employee", "left_semi")
    employees = kept.join(decl, "id_employee", "left").select("row_no", *EMPLOYEE_COLUMNS)

    bad = counts.where(F.col("id_employee").isNull() | (F.col("n_rows") > 1))
    quarantine = (hr.join(bad.withColumnRenamed("id_employee", "_bid"),
                          hr["id_employee"].eqNullSafe(F.col("_bid")), "inner")
                  .drop("_bid")
                  .withColumn("reason", F.when(F.col("id_employee").isNull(), F.lit("null_id"))
                              .otherwise(F.lit("repeated_id"))))

    keys = bad.select(F.col("id_employee").alias("_bid"))
    bad_sports = declared.join(keys, declared["id_employee"].eqNullSafe(keys["_bid"]), "left_semi")
    return NormalizedHR(dimensions=named, employees=employees, quarantine=quarantine, key_counts=counts,
                        quarantined_sports=bad_sports)


def unresolved_employee_labels(norm: NormalizedHR) -> DataFrame:
    """Employees whose business unit or contract id has no dimension row."""
    out = None
    for id_column, table in (("id_bu", "business_units"), ("id_contract_type", "contract_types")):
        ids = norm.dimensions[table].select(F.col("id").alias(id_column))
        miss = (norm.employees.where(F.col(id_column).isNotNull())
                .join(ids, id_column, "left_anti")
                .select("id_employee", F.lit(id_column).alias("reference"), F.col(id_column).alias("value")))
        out = miss if out is None else out.unionByName(miss)
    return out
